"""Memory and disk sizing in bytes: installed capacity, rightsizing and leak detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import HOUR, MINUTE, floor_time
from hostmetrics.operators.percentiles import percentile, with_rank
from hostmetrics.operators.readings import (
    SAMPLE_COLUMNS,
    SAMPLE_ORDER,
    VALID_MEMORY,
    host_series,
    located_samples,
)
from hostmetrics.operators.scans import following, previous, run_start, running_count
from hostmetrics.operators.series import Series
from hostmetrics.wire import THRESHOLDS

GIB = 2**30


def hourly_capacity(samples: DataFrame) -> DataFrame:
    """Sum the fleet's installed and used bytes per hour, using each host's latest valid sample in that hour."""
    counters = located_samples(samples).selectExpr(
        *SAMPLE_COLUMNS,
        """stack(2, 'Memory', mem_total_bytes, mem_free_bytes, 'Disk', disk_total_bytes, disk_usable_bytes)
           AS (resource_name, total, free)""",
    )
    # Duplicates don't affect which sample is the latest, so no deduplication is needed.
    latest = (
        counters.where("total > 0 AND free BETWEEN 0 AND total")
        .groupBy(
            floor_time("sampled_at", HOUR).alias("hour_start"),
            "resource_name",
            "host_id",
        )
        .agg(F.max(F.struct(*SAMPLE_ORDER, "total", "free")).alias("last"))
    )
    return (
        latest.groupBy("hour_start", "resource_name")
        .agg(
            F.count("*").alias("hosts"),
            F.sum(F.col("last.total").cast("decimal(38, 0)")).alias("total_bytes"),
            F.sum(F.expr("last.total - last.free").cast("decimal(38, 0)")).alias(
                "used_bytes"
            ),
        )
        .withColumn(
            "used_percent", F.expr("100 * double(used_bytes) / double(total_bytes)")
        )
    )


def _memory_samples(samples: DataFrame) -> DataFrame:
    return (
        located_samples(samples)
        .where(VALID_MEMORY)
        .select(*SAMPLE_COLUMNS, "mem_total_bytes", "mem_free_bytes")
    )


def rightsize_memory(samples: DataFrame, min_samples: int = 60) -> DataFrame:
    """Recommend the smallest power-of-two size in GiB that keeps each host's p95 memory usage at the normal level."""
    usage = _memory_samples(samples).withColumn(
        "used", F.expr("mem_total_bytes - mem_free_bytes")
    )
    usage_series = Series.of(
        usage.drop("mem_free_bytes"),
        ["host_id"],
        ["used", "sample_id"],
        drop_copies=True,
    )
    host_stats = (
        with_rank(usage_series)
        .rows.groupBy("host_id")
        .agg(
            F.count("*").alias("samples"),
            percentile("used", 95).alias("p95_used_bytes"),
            F.max_by("mem_total_bytes", F.struct(*SAMPLE_ORDER)).alias("current_bytes"),
        )
    )
    # The largest whole number of GiB that is still too small. The next power of two is 1 << its bit length.
    max_insufficient_gib = f"(p95_used_bytes * 100BD) div ({THRESHOLDS.info}BD * {GIB})"
    recommended_gib = f"if({max_insufficient_gib} = 0, 1L, shiftleft(1L, length(bin({max_insufficient_gib}))))"
    advice = f"""
        CASE sign(recommended_gib * {GIB}BD - current_bytes) WHEN 1 THEN 'grow' WHEN -1 THEN 'shrink' ELSE 'keep' END
    """
    return (
        host_stats.where(F.col("samples") >= min_samples)
        .withColumn("recommended_gib", F.expr(recommended_gib))
        .withColumn("advice", F.expr(advice))
    )


def capacity_versions(samples: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each host's memory and disk size. Reverting to an earlier size starts a new version."""
    capacity_columns = ("mem_total_bytes", "disk_total_bytes")
    valid_samples = located_samples(samples).where(
        "mem_total_bytes > 0 AND disk_total_bytes > 0"
    )
    capacity = F.struct(*capacity_columns)
    return (
        host_series(valid_samples.select(*SAMPLE_COLUMNS, *capacity_columns))
        .annotate(previous_size=previous(capacity), next_at=following("sampled_at"))
        .annotate(
            version_no=running_count(~capacity.eqNullSafe(F.col("previous_size")))
        )
        .rows.groupBy("host_id", "version_no", *capacity_columns)
        .agg(
            F.min("sampled_at").alias("valid_from"),
            F.expr("if(every(next_at IS NOT NULL), max(next_at), NULL)").alias(
                "valid_to"
            ),
            F.count("*").alias("samples"),
        )
    )


def detect_memory_leaks(
    samples: DataFrame, min_samples: int = 20, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find runs of at least ``min_samples`` samples in which a host's free memory strictly decreases."""
    continues_run = (
        (F.col("mem_free_bytes") < F.col("before.mem_free_bytes"))
        & (F.col("mem_total_bytes") == F.col("before.mem_total_bytes"))
        & (F.col("sampled_at") <= F.col("before.sampled_at") + max_gap)
    )
    return (
        host_series(_memory_samples(samples))
        .annotate(
            before=previous(F.struct("sampled_at", "mem_total_bytes", "mem_free_bytes"))
        )
        .annotate(first_sample_id=run_start("sample_id", continues_run))
        .rows.groupBy("first_sample_id", "host_id")
        .agg(
            F.min("sampled_at").alias("started_at"),
            F.max("sampled_at").alias("ended_at"),
            F.count("*").alias("samples"),
            (F.max("mem_free_bytes") - F.min("mem_free_bytes")).alias("leaked_bytes"),
            F.min("mem_free_bytes").alias("remaining_bytes"),
        )
        .where(F.col("samples") >= min_samples)
    )
