"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Spark inlines a projected expression into every filter it pushes below the projection, so a message would be parsed
    once per predicate. Filters on a generator's output can't be pushed below it, so this uses a single-row generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
