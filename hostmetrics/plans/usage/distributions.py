"""Usage distributions across the fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.usage import alert_level
from hostmetrics.operators.percentiles import percentile
from hostmetrics.operators.readings import (
    archive_readings,
    as_readings,
    host_series,
    sample_readings,
    sample_usage,
)
from hostmetrics.operators.scans import SUM, overall, running
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import RESOURCES

PERCENTILES = (50, 95, 99)

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
_SKETCH_SIZE = 4096


def compute_daily_percentiles(samples: DataFrame) -> DataFrame:
    """Compute exact usage percentiles per day and resource, for each host and for the whole fleet."""
    readings = sample_readings(samples).withColumn(
        "sample_day", F.to_date("sampled_at")
    )
    host_counts = readings.groupBy(
        "sample_day", "resource_name", "host_id", "usage_percent"
    ).count()
    fleet_counts = host_counts.groupBy(
        "sample_day", "resource_name", "usage_percent"
    ).agg(F.sum("count").alias("count"))
    host_percentiles = _percentiles_from_counts(host_counts).selectExpr(
        "'host' AS scope", "*"
    )
    fleet_percentiles = _percentiles_from_counts(fleet_counts).selectExpr(
        "'fleet' AS scope", "*"
    )
    return host_percentiles.unionByName(fleet_percentiles, allowMissingColumns=True)


def _percentiles_from_counts(counts: DataFrame) -> DataFrame:
    group_keys = [
        name for name in counts.columns if name not in ("usage_percent", "count")
    ]
    # Usage has three decimal places, so a window has at most 100,001 rows regardless of the number of readings.
    group_window = Window.partitionBy(*group_keys)
    rank_columns = {
        "rank": F.sum("count").over(group_window.orderBy("usage_percent")),
        "size": F.sum("count").over(group_window),
    }
    percentiles = (
        percentile("usage_percent", percent).alias(f"p{percent}")
        for percent in PERCENTILES
    )
    return (
        counts.withColumns(rank_columns)
        .groupBy(group_keys)
        .agg(F.sum("count").alias("readings"), *percentiles)
    )


def build_daily_usage_sketches(samples: DataFrame) -> DataFrame:
    """Build a mergeable quantile ``sketch`` of fleet-wide usage for each resource and day."""
    return (
        as_readings(sample_usage(samples).distinct())
        .groupBy("resource_name", F.to_date("sampled_at").alias("sample_day"))
        .agg(F.kll_sketch_agg_double("usage_percent", _SKETCH_SIZE).alias("sketch"))
    )


def estimate_percentiles(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Estimate percentiles over trailing windows ending on each day, from ``build_daily_usage_sketches`` output."""
    merged_sketches = (
        sketches.withColumn("span_days", F.explode(F.lit(list(window_days))))
        .withColumn("days_ago", F.expr("explode(sequence(0, span_days - 1))"))
        .groupBy(
            "resource_name",
            F.date_add("sample_day", "days_ago").alias("sample_day"),
            "span_days",
        )
        .agg(
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
            F.min("days_ago").alias("newest"),
        )
    )
    return merged_sketches.where("newest = 0").select(
        "resource_name",
        "sample_day",
        "span_days",
        F.kll_sketch_get_n_double("sketch").alias("readings"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
            for p in PERCENTILES
        ),
    )


def build_usage_heatmap(samples: DataFrame) -> DataFrame:
    """Count readings and hosts per resource, hour of day and 10% usage band, including empty cells."""
    cell_keys = ["resource_name", "hour_of_day", "band_start"]
    cell_counts = (
        sample_readings(samples)
        .selectExpr(
            "*",
            "hour(sampled_at) AS hour_of_day",
            "least(int(usage_percent / 10), 9) * 10 AS band_start",
        )
        .groupBy(cell_keys)
        .agg(F.count("*").alias("readings"), F.count_distinct("host_id").alias("hosts"))
    )
    grid = (
        samples.sparkSession.range(24, numPartitions=1)
        .selectExpr(
            "int(id) AS hour_of_day", "explode(sequence(0, 90, 10)) AS band_start"
        )
        .withColumn("resource_name", F.explode(F.lit(list(RESOURCES))))
    )
    hour_window = Window.partitionBy("resource_name", "hour_of_day")
    share = F.try_divide("readings", F.sum("readings").over(hour_window))
    return (
        grid.join(cell_counts, cell_keys, "left")
        .fillna(0, ["readings", "hosts"])
        .withColumn("share", share)
    )


def count_saturation_levels(samples: DataFrame) -> DataFrame:
    """Count samples per combination of CPU, memory and disk alert levels. Missing usage maps to 'unknown'."""
    levels = {
        f"{name.lower()}_level": F.coalesce(alert_level(name), F.lit("unknown"))
        for name in RESOURCES
    }
    host_counts = (
        host_series(sample_usage(samples))
        .rows.withColumns(levels)
        .groupBy(*levels, "host_id")
        .count()
    )
    return host_counts.groupBy(*levels).agg(
        sum(
            F.expr(f"int({level} IN ('warning', 'critical'))") for level in levels
        ).alias("pressed_resources"),
        F.sum("count").alias("samples"),
        F.count("*").alias("hosts"),
        F.expr("min_by(host_id, struct(-count, host_id))").alias("top_host_id"),
    )


def compute_distribution_drift(history: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each resource's usage on consecutive days."""
    day_keys = ["resource_name", "reading_day"]
    counts = (
        archive_readings(history)
        .selectExpr(
            "trace_id", "resource_name", "date(published_at) AS day", "usage_percent"
        )
        .distinct()
        .groupBy("resource_name", "day", "usage_percent")
        .count()
        .selectExpr(
            "*",
            "stack(2, day, count, 0L, date_add(day, 1), 0L, count) AS (reading_day, now, before)",
        )
        .groupBy(*day_keys, "usage_percent")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cumulative_counts = Series.of(
        checkpoint(counts), day_keys, ["usage_percent"]
    ).annotate(
        up_to_now=running(SUM, "now"),
        up_to_before=running(SUM, "before"),
        readings=overall(SUM, "now"),
        previous_readings=overall(SUM, "before"),
    )
    return (
        cumulative_counts.rows.where("readings > 0 AND previous_readings > 0")
        .groupBy(*day_keys, "readings", "previous_readings")
        .agg(
            F.expr("sum(usage_percent * now) / readings").alias("mean_usage"),
            F.expr("sum(usage_percent * before) / previous_readings").alias(
                "previous_mean_usage"
            ),
            F.expr(
                "max(abs(up_to_now / readings - up_to_before / previous_readings))"
            ).alias("distance"),
        )
    )
