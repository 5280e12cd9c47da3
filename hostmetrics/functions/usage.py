"""Compute usage percentages from raw counters and map them to alert levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column
from hostmetrics.wire import LEVELS, RESOURCES, THRESHOLDS, Thresholds


def busy_percent(ratio: ColumnOrName) -> Column:
    return as_column(ratio) * 100


def used_percent(total: ColumnOrName, free: ColumnOrName) -> Column:
    """Return the percentage of ``total`` bytes in use, or null if ``total`` is zero. The result is not clamped."""
    total, free = as_column(total), as_column(free)
    # Integer subtraction is exact, so fall back to doubles only if the difference overflows.
    used = F.coalesce(
        F.try_subtract(total, free).cast("double"), total.cast("double") - free
    )
    return F.try_divide(used, total) * 100


def round_percent(percent: ColumnOrName) -> Column:
    """Round to three decimals as consumers expect: scale in binary floating point, round ties up, and map NaN to 0.

    Spark's ``round`` uses the decimal representation and differs on some ties: it rounds 0.5005 to 0.501, not 0.5.
    """
    return to_thousandths(percent) / 1000.0


def to_thousandths(usage: ColumnOrName) -> Column:
    """Round usage to an integer number of thousandths, so that sums are exact regardless of aggregation order."""
    return F.floor(as_column(usage) * 1000.0 + 0.5)


def alert_level(usage: ColumnOrName, thresholds: Thresholds = THRESHOLDS) -> Column:
    """Map usage to an alert level. Null usage returns null, so missing data is never reported as healthy."""
    usage = as_column(usage)
    # Spark orders NaN above every number, so it would be classified as critical without the explicit check.
    return (
        F.when(F.isnan(usage) | (usage < thresholds.info), "normal")
        .when(usage < thresholds.warning, "info")
        .when(usage < thresholds.critical, "warning")
        .when(usage >= thresholds.critical, "critical")
    )


def level_rank(level: ColumnOrName) -> Column:
    """Return the severity rank of an alert level, from 0 (normal) to 3 (critical)."""
    return _index_in(level, LEVELS)


def resource_rank(resource: ColumnOrName) -> Column:
    """Return the publishing order within a sample: 0 for CPU, 1 for Memory, 2 for Disk and 3 for any other name."""
    return _index_in(resource, RESOURCES).otherwise(len(RESOURCES))


def _index_in(value: ColumnOrName, names: tuple[str, ...]) -> Column:
    value = as_column(value)
    index = F.when(value == names[0], 0)
    for position, name in enumerate(names[1:], start=1):
        index = index.when(value == name, position)
    return index
