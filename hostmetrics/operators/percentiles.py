"""Exact percentiles by nearest rank, without gathering a group's values in one place as ``percentile`` does."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column
from hostmetrics.operators.scans import overall_count, running_count
from hostmetrics.operators.series import Series


def with_rank(by_value: Series, counted: ColumnOrName | None = None) -> Series:
    """Add ``rank`` and ``size`` to series that are ordered by value, counting only rows that meet ``counted``."""
    return by_value.annotate(rank=running_count(counted), size=overall_count(counted))


def value_at_or_above_percentile(value: ColumnOrName, percent: int) -> Column:
    """The value in rows whose ``rank`` has reached ceil(percent * size / 100), and null in the rows before."""
    return F.when(F.expr(f"rank * 100 >= size * {percent}"), as_column(value))


def percentile(value: ColumnOrName, percent: int) -> Column:
    """Aggregate over rows with ``rank`` and ``size``: the value at position ceil(percent * size / 100)."""
    return F.min(value_at_or_above_percentile(value, percent))
