"""Alert summaries: counts by level, threshold comparisons and server rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.usage import alert_level
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS, reading_series
from hostmetrics.operators.series import Series
from hostmetrics.wire import THRESHOLDS, Thresholds

THRESHOLD_SETS = {
    "strict": Thresholds(60, 75, 85),
    "relaxed": Thresholds(75, 85, 95),
    "quiet": Thresholds(85, 92, 98),
}


def _distinct_records(history: DataFrame, column: str) -> DataFrame:
    """Deduplicate within each series so that downstream per-server counts shuffle very little data."""
    records = history.select(*SERIES_KEYS, *READING_ORDER, column)
    return Series.of(records, SERIES_KEYS, READING_ORDER, drop_copies=True).rows


def level_summary(history: DataFrame) -> DataFrame:
    """Count readings and servers by day, resource and producer-reported level, including all subtotals."""
    dimensions = {
        "by_day": "reading_day",
        "by_resource": "resource_name",
        "by_level": "alert_level",
    }
    records = _distinct_records(history, "alert_level").withColumn(
        "reading_day", F.to_date("published_at")
    )
    return (
        records.groupBy(*dimensions.values(), "server_name")
        .count()
        .cube(*dimensions.values())
        .agg(
            *(
                (F.grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            F.sum("count").alias("readings"),
            F.count_distinct("server_name").alias("servers"),
        )
        .select(*dimensions, *dimensions.values(), "readings", "servers")
    )


def reclassify_readings(
    history: DataFrame, threshold_sets: Mapping[str, Thresholds] = THRESHOLD_SETS
) -> DataFrame:
    """Count readings by their default level and their new level under each named threshold set."""
    new_levels = (
        F.struct(
            F.lit(name).alias("threshold_set"),
            alert_level("usage_percent", thresholds).alias("new_level"),
        )
        for name, thresholds in threshold_sets.items()
    )
    reclassified = _distinct_records(
        history.where("usage_percent IS NOT NULL"), "usage_percent"
    ).select(
        *SERIES_KEYS,
        alert_level("usage_percent").alias("default_level"),
        F.inline(F.array(*new_levels)),
    )
    return reclassified.groupBy(
        "threshold_set", "resource_name", "default_level", "new_level"
    ).agg(
        F.count("*").alias("readings"), F.count_distinct("server_name").alias("servers")
    )


def top_servers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top servers per day and resource by critical count, then peak usage, with their previous-day rank."""
    daily_stats = (
        reading_series(history)
        .rows.groupBy(F.to_date("published_at").alias("reading_day"), *SERIES_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("usage_percent") >= THRESHOLDS.critical).alias(
                "criticals"
            ),
            F.max("usage_percent").alias("peak_usage"),
        )
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives all of a day's servers.
    rank_window = Window.partitionBy("reading_day", "resource_name").orderBy(
        F.desc("criticals"), F.desc("peak_usage"), "server_name"
    )
    top_ranked = daily_stats.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    previous_day_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("reading_day"))
        .rangeBetween(-1, -1)
    )
    return top_ranked.select(
        "reading_day",
        "resource_name",
        "place",
        "server_name",
        "readings",
        "criticals",
        "peak_usage",
        F.max("place").over(previous_day_window).alias("previous_place"),
    )
