"""Incrementally maintained usage aggregates per time window.

Each batch appends partial aggregates of its new readings without reading existing ones. A window's partial aggregates
are merged during table compaction, and the few that remain are merged on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.times import HOUR, MICROSECOND, MINUTE, floor_time
from hostmetrics.functions.usage import alert_level, to_thousandths
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.readings import (
    SERIES_KEYS,
    archive_readings,
    as_readings,
    sample_usage,
)
from hostmetrics.sources.table import Table
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import LEVELS, THRESHOLDS


def track_sliding_usage(
    records: DataFrame,
    table_path: str,
    run: StreamRun,
    length: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain reading counts and mean and max usage per server, resource and sliding window from topic records."""
    window = F.window(
        "published_at",
        f"{length // MICROSECOND} microseconds",
        f"{slide // MICROSECOND} microseconds",
    )
    usage = F.col("usage_percent")

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        partials = batch_df.select(
            *SERIES_KEYS,
            window["start"].alias("window_start"),
            F.lit(1).alias("readings"),
            (usage >= THRESHOLDS.critical).cast("int").alias("criticals"),
            usage.alias("max_usage"),
            usage.alias("usage_sum"),
        )
        Table(batch_df.sparkSession, table_path, "window_start").append(
            _merge_window_aggregates(partials), batch_key, _merge_window_aggregates
        )

    readings = archive_readings(decode_messages(records)).dropna(
        subset=["resource_name", "published_at"]
    )
    return run.start_on_new_rows(readings, process_batch)


def read_sliding_usage(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the output of ``track_sliding_usage`` as one row per server, resource and window."""
    return _merge_window_aggregates(Table(spark, table_path).read()).drop("usage_sum")


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SERIES_KEYS, "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("criticals").alias("criticals"),
        F.expr("sum(usage_sum) / sum(readings)").alias("mean_usage"),
        F.max("max_usage").alias("max_usage"),
        F.sum("usage_sum").alias("usage_sum"),
    )


def track_hourly_usage(
    samples: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain usage and alert level counts per host, resource and hour. Late samples update their event-time hour."""

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        classified = as_readings(batch_df).withColumn(
            "level", alert_level("usage_percent")
        )
        partials = classified.select(
            "host_id",
            "resource_name",
            floor_time("sampled_at", HOUR).alias("hour_start"),
            *(
                F.expr(f"int(level = '{level}')").alias(f"{level}_readings")
                for level in LEVELS
            ),
            F.col("usage_percent").alias("max_usage"),
            to_thousandths("usage_percent").alias("usage_thousandths"),
        )
        Table(batch_df.sparkSession, table_path, "hour_start").append(
            _merge_hourly_aggregates(partials), batch_key, _merge_hourly_aggregates
        )

    return run.start_on_new_rows(sample_usage(samples), process_batch, ["sample_id"])


def read_hourly_usage(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the output of ``track_hourly_usage`` as one row per host, resource and hour."""
    return _merge_hourly_aggregates(Table(spark, table_path).read()).drop(
        "usage_thousandths"
    )


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    count_columns = [f"{level}_readings" for level in LEVELS]
    return parts.groupBy("host_id", "resource_name", "hour_start").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.expr(
            f"sum(usage_thousandths) / (1000 * sum({' + '.join(count_columns)}))"
        ).alias("mean_usage"),
        F.max("max_usage").alias("max_usage"),
        F.sum("usage_thousandths").alias("usage_thousandths"),
    )
