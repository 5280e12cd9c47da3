"""Validation filters and ordering for the samples and archived records used in analyses.

Both tables contain duplicates from redelivery. The filters here keep them; deduplication happens when a ``Series`` is
built, reusing the shuffle that it already requires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.usage import busy_percent, round_percent, used_percent
from hostmetrics.operators.metrics import unpivot_resources
from hostmetrics.operators.series import Series
from hostmetrics.wire import THRESHOLDS

SAMPLE_COLUMNS = ("host_id", "sampled_at", "sample_id")
SAMPLE_ORDER = ("sampled_at", "sample_id")
SERIES_KEYS = ("server_name", "resource_name")
READING_ORDER = ("published_at", "trace_id")

# Range checks for a sample's counters.
VALID_CPU = "cpu_ratio BETWEEN 0 AND 1"
VALID_MEMORY = "mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes"
VALID_DISK = "disk_total_bytes > 0 AND disk_usable_bytes BETWEEN 0 AND disk_total_bytes"


def located_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a non-null ``host_id`` and ``sampled_at``."""
    return samples.where("host_id IS NOT NULL AND sampled_at IS NOT NULL")


def cpu_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a host, a timestamp and a valid ``cpu_ratio``."""
    return (
        located_samples(samples).where(VALID_CPU).select(*SAMPLE_COLUMNS, "cpu_ratio")
    )


def _valid_percentages() -> dict[str, Column]:
    percentages = {
        "CPU": busy_percent("cpu_ratio"),
        "Memory": F.when(
            F.expr("mem_total_bytes > 0"),
            used_percent("mem_total_bytes", "mem_free_bytes"),
        ),
        "Disk": F.when(
            F.expr("disk_total_bytes > 0"),
            used_percent("disk_total_bytes", "disk_usable_bytes"),
        ),
    }
    return {
        resource: F.when(percent.between(0, 100), percent)
        for resource, percent in percentages.items()
    }


def sample_usage(samples: DataFrame) -> DataFrame:
    """Return rounded ``CPU``, ``Memory`` and ``Disk`` usage for samples with a host and timestamp.

    Percentages outside [0, 100] become null.
    """
    usages = (
        round_percent(percent).alias(resource)
        for resource, percent in _valid_percentages().items()
    )
    return located_samples(samples).select(*SAMPLE_COLUMNS, *usages)


def complete_usage(samples: DataFrame) -> DataFrame:
    """Return unrounded ``cpu_usage``, ``memory_usage`` and ``disk_usage`` for samples with a host and timestamp.

    Samples are dropped unless all three percentages are in [0, 100].
    """
    usages = (
        percent.alias(f"{resource.lower()}_usage")
        for resource, percent in _valid_percentages().items()
    )
    return located_samples(samples).select(*SAMPLE_COLUMNS, *usages).dropna()


def host_series(samples: DataFrame) -> Series:
    """Build a deduplicated time series of samples for each host."""
    return Series.of(samples, ["host_id"], SAMPLE_ORDER, drop_copies=True)


def as_readings(usage: DataFrame) -> DataFrame:
    """Unpivot the output of ``sample_usage`` to one row per non-null usage value."""
    id_columns = [
        name for name in usage.columns if name not in ("CPU", "Memory", "Disk")
    ]
    return unpivot_resources(usage, id_columns).where("usage_percent IS NOT NULL")


def sample_readings(samples: DataFrame) -> DataFrame:
    """Return one row per resource with valid usage for each distinct sample that has a host and timestamp."""
    return as_readings(host_series(sample_usage(samples)).rows)


def archive_readings(
    history: DataFrame, *extra_columns: str, at_least: float = 0.0
) -> DataFrame:
    """Return archived records with a server name and usage in [``at_least``, 100], ignoring the stored alert level."""
    valid_df = history.where(
        f"server_name IS NOT NULL AND usage_percent BETWEEN {float(at_least)}D AND 100"
    )
    return valid_df.select(
        "trace_id", *SERIES_KEYS, "published_at", "usage_percent", *extra_columns
    )


def alert_readings(history: DataFrame) -> DataFrame:
    """Return the ``archive_readings`` with usage at or above the warning threshold."""
    return archive_readings(history, at_least=THRESHOLDS.warning)


def reading_series(history: DataFrame) -> Series:
    """Build a deduplicated time series of readings for each server and resource."""
    return Series.of(
        archive_readings(history), SERIES_KEYS, READING_ORDER, drop_copies=True
    )
