"""Evaluate filters pushed down by Spark, using SQL three-valued logic for comparisons with null."""

import operator
from collections.abc import Container, Mapping

from pyspark.sql import datasource as source

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringContains: operator.contains,
    source.StringEndsWith: str.endswith,
    source.StringStartsWith: str.startswith,
}
_SUPPORTED = (
    *_COMPARISONS,
    source.EqualNullSafe,
    source.In,
    source.IsNotNull,
    source.IsNull,
)


def can_evaluate(predicate: source.Filter, columns: Container[str]) -> bool:
    if isinstance(predicate, source.Not):
        return can_evaluate(predicate.child, columns)
    return (
        isinstance(predicate, _SUPPORTED)
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in columns
    )


def evaluate(predicate: source.Filter, row: Mapping[str, object]) -> bool | None:
    if isinstance(predicate, source.Not):
        child_result = evaluate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.IsNull):
        return value is None
    if isinstance(predicate, source.IsNotNull):
        return value is not None
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, source.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
