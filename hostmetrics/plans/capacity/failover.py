"""Failover analysis: check whether the remaining hosts could absorb the load of a failed rack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import HOUR, floor_time
from hostmetrics.operators.readings import (
    SAMPLE_ORDER,
    VALID_CPU,
    VALID_MEMORY,
    located_samples,
)
from hostmetrics.plans.capacity.inventory import with_placement
from hostmetrics.sources.scratch import checkpoint

_ROLE_KEYS = ["hour_start", "host_role"]
_PLACEMENT_COLUMNS = ("host_role", "site", "rack")
_METRIC_COLUMNS = ("hosts", "busy", "used", "installed")


def rack_failover(samples: DataFrame, placements: DataFrame) -> DataFrame:
    """Estimate, per hour, role and rack, the CPU and memory usage of the role's remaining hosts if that rack failed.

    Uses each host's last valid sample of the hour and its placement at that time. Usage is null if no hosts remain.
    """
    last_sample = F.max(
        F.struct(*SAMPLE_ORDER, "cpu_ratio", "mem_total_bytes", "mem_free_bytes")
    ).alias("last")
    valid_samples = located_samples(samples).where(VALID_CPU).where(VALID_MEMORY)
    hourly_samples = valid_samples.groupBy(
        "host_id", floor_time("sampled_at", HOUR).alias("hour_start")
    ).agg(last_sample)
    samples_with_placement = with_placement(
        checkpoint(hourly_samples.select("host_id", "hour_start", "last.*")),
        placements,
        *_PLACEMENT_COLUMNS,
    )
    rack_totals = checkpoint(
        samples_with_placement.groupBy(
            "hour_start", *(f"entry.{name}" for name in _PLACEMENT_COLUMNS)
        )
        .agg(
            F.count("*").alias("hosts"),
            F.sum("cpu_ratio").alias("busy"),
            F.expr(
                "sum(CAST(mem_total_bytes - mem_free_bytes AS decimal(27))) AS used"
            ),
            F.expr("sum(CAST(mem_total_bytes AS decimal(27))) AS installed"),
        )
        .dropna()
    )
    role_totals = rack_totals.groupBy(_ROLE_KEYS).agg(
        *(F.sum(name).alias(f"all_{name}") for name in _METRIC_COLUMNS)
    )
    return rack_totals.join(role_totals, _ROLE_KEYS).selectExpr(
        "hour_start",
        *_PLACEMENT_COLUMNS,
        "hosts AS lost_hosts",
        "all_hosts - hosts AS surviving_hosts",
        "try_divide(100 * all_busy, all_hosts - hosts) AS cpu_percent",
        "try_divide(100 * double(all_used), double(all_installed - installed)) AS memory_percent",
    )
