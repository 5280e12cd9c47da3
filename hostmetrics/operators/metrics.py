"""Convert host samples to metric records with alert levels.

Every step is a shuffle-free projection that supports batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hostmetrics.functions.identifiers import ip_address, server_name
from hostmetrics.functions.usage import (
    alert_level,
    busy_percent,
    round_percent,
    used_percent,
)
from hostmetrics.wire import (
    IP_ADDRESS_FORMAT,
    METRIC_COLUMNS,
    RESOURCES,
    SERVER_NAME_FORMAT,
    THRESHOLDS,
    Thresholds,
)


def label_hosts(
    samples: DataFrame,
    name_format: str = SERVER_NAME_FORMAT,
    ip_format: str = IP_ADDRESS_FORMAT,
) -> DataFrame:
    """Derive ``server_name`` from ``host_id`` and ``ip_address`` from ``subnet``, unless the column already exists."""
    labels = {
        "server_name": server_name("host_id", name_format),
        "ip_address": ip_address("subnet", ip_format),
    }
    missing = {
        name: label for name, label in labels.items() if name not in samples.columns
    }
    return samples.withColumns(missing) if missing else samples


def cpu_usage(samples: DataFrame, ratio_col: str = "cpu_ratio") -> DataFrame:
    """Add ``CPU``: CPU utilization as a rounded percentage."""
    return samples.withColumn("CPU", round_percent(busy_percent(ratio_col)))


def memory_usage(
    samples: DataFrame,
    total_col: str = "mem_total_bytes",
    free_col: str = "mem_free_bytes",
) -> DataFrame:
    """Add ``Memory``: used memory (total minus free) as a rounded percentage."""
    return samples.withColumn(
        "Memory", round_percent(used_percent(total_col, free_col))
    )


def disk_usage(
    samples: DataFrame,
    total_col: str = "disk_total_bytes",
    usable_col: str = "disk_usable_bytes",
) -> DataFrame:
    """Add ``Disk``: used disk space (total minus usable) as a rounded percentage."""
    return samples.withColumn(
        "Disk", round_percent(used_percent(total_col, usable_col))
    )


def round_usage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round precomputed percentages to the three decimal places used in metric records."""
    return df.withColumns({name: round_percent(name) for name in columns})


def unpivot_resources(
    samples: DataFrame, id_cols: Sequence[str], resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Unpivot each sample's resource columns, in the given order, into ``resource_name`` and ``usage_percent``."""
    return samples.unpivot(
        list(id_cols), list(resources), "resource_name", "usage_percent"
    )


def classify_alerts(
    df: DataFrame, usage_col: str = "usage_percent", thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Add ``alert_level``."""
    return df.withColumn("alert_level", alert_level(usage_col, thresholds))


def metric_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the five metric record fields in wire format order."""
    return df.select(*keep, *METRIC_COLUMNS)


def add_usage_metrics(samples: DataFrame) -> DataFrame:
    """Add host labels and CPU, memory and disk usage."""
    return disk_usage(memory_usage(cpu_usage(label_hosts(samples))))


def to_metrics(
    samples: DataFrame,
    keep: Sequence[str] = ("sample_id", "sampled_at"),
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return three metric records with alert levels for every sample, regardless of its values."""
    readings = unpivot_resources(
        add_usage_metrics(samples), [*keep, "server_name", "ip_address"]
    )
    return metric_records(classify_alerts(readings, thresholds=thresholds), keep)
