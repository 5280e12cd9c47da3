"""Approximate aggregations over alerting servers, using sketches whose size is bounded regardless of fleet size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import HOUR, floor_time
from hostmetrics.operators.readings import archive_readings
from hostmetrics.wire import THRESHOLDS

# 2^15 HyperLogLog registers: at most 32 KB per sketch, and a standard error of 0.6%.
_LOG_REGISTERS = 15

# Frequent-items counters per reportable server. Keeps the count error below a tenth of the reporting threshold.
_COUNTERS_PER_SERVER = 40


def hourly_alert_sketches(history: DataFrame) -> DataFrame:
    """Count ``alerts`` and build a HyperLogLog sketch of the alerting ``servers`` per resource and hour."""
    alerts = (
        archive_readings(history, at_least=THRESHOLDS.info)
        .drop("usage_percent")
        .distinct()
    )
    # Hash server names because the sketch ignores empty strings.
    return alerts.groupBy(
        "resource_name", floor_time("published_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("alerts"),
        F.hll_sketch_agg(F.xxhash64("server_name"), _LOG_REGISTERS).alias("servers"),
    )


def alerting_servers(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct alerting servers per hour and trailing 24 hours from ``hourly_alert_sketches`` output."""
    is_current_hour = F.col("hours_ago") == 0
    return (
        hourly_sketches.withColumn("hours_ago", F.expr("explode(sequence(0, 23))"))
        .groupBy(
            "resource_name",
            (F.col("hour_start") + F.lit(HOUR) * F.col("hours_ago")).alias(
                "hour_start"
            ),
        )
        .agg(
            F.sum(F.when(is_current_hour, F.col("alerts"))).alias("alerts"),
            F.max(F.when(is_current_hour, F.hll_sketch_estimate("servers"))).alias(
                "servers_1h"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("servers")).alias("servers_24h"),
        )
        .where("alerts IS NOT NULL")
    )


def noisy_servers(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find servers with at least ``min_share`` of a resource's warning and critical readings (frequent-items sketch).

    The cutoff is 75% of ``min_share``: every server at or above ``min_share`` is reported, and none below half of it.
    """
    top_k = round(2 / min_share)
    alerts = (
        archive_readings(history, at_least=THRESHOLDS.warning)
        .drop("published_at", "usage_percent")
        .distinct()
    )
    heavy_hitters = F.expr(
        f"approx_top_k(server_name, {top_k}, {top_k * _COUNTERS_PER_SERVER})"
    )
    return (
        alerts.groupBy("resource_name")
        .agg(F.count("*").alias("total_alerts"), heavy_hitters.alias("leaders"))
        .selectExpr(
            "resource_name",
            "inline(leaders) AS (server_name, estimated_alerts)",
            "total_alerts",
        )
        .where(F.col("estimated_alerts") >= F.col("total_alerts") * (0.75 * min_share))
    )
