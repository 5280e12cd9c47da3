"""Named data-quality rules. Each rule is a predicate that valid rows satisfy; a null result counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules that the row fails."""
    return F.array_compact(F.array(*_build_failure_columns(rules)))


def get_first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that the row fails, or null if the row is valid."""
    return F.coalesce(*_build_failure_columns(rules))


def _build_failure_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [
        F.when(~predicate.eqNullSafe(True), name) for name, predicate in rules.items()
    ]
