"""Column expressions that use only Spark built-in functions and work on both batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
