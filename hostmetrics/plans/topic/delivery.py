"""Message delivery metrics: partition statistics, duplicates, ordering and publish lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.json_text import decode_utf8
from hostmetrics.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    micros_between,
)
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.percentiles import percentile
from hostmetrics.operators.scans import MAX, SUM, overall, running
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint
from hostmetrics.wire import METRIC_COLUMNS


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Compute the size, offset gaps and most frequent key of each partition. Keys are compared as raw bytes."""
    key_stats = records.groupBy("partition_no", "msg_key").agg(
        F.count("*").alias("key_records"),
        F.min("log_offset").alias("lowest"),
        F.max("log_offset").alias("highest"),
        F.expr("sum(coalesce(length(msg_value), 0))").alias("bytes"),
    )
    top_key = F.expr(
        "min_by(msg_key, struct(-key_records, msg_key)) FILTER (WHERE msg_key IS NOT NULL)"
    )
    return key_stats.groupBy("partition_no").agg(
        F.sum("key_records").alias("records"),
        F.min("lowest").alias("first_offset"),
        F.max("highest").alias("last_offset"),
        F.expr("max(highest) - (sum(key_records) - 1) - min(lowest)").alias(
            "missing_offsets"
        ),
        F.sum("bytes").alias("value_bytes"),
        F.expr("sum(if(msg_key IS NULL, key_records, 0))").alias("null_keys"),
        F.count("msg_key").alias("distinct_keys"),
        decode_utf8(top_key).alias("top_key"),
        F.expr("max(if(msg_key IS NULL, 0, key_records))").alias("top_key_records"),
    )


def find_duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Find trace ids delivered more than once. Identical bodies are harmless retries; different ones are a conflict."""
    traced_messages = decode_messages(records).where("trace_id != ''")
    deliveries = checkpoint(
        traced_messages.select(
            "trace_id",
            "partition_no",
            "appended_at",
            F.struct(*METRIC_COLUMNS).alias("body"),
        )
    )
    # Two distinct counts triple the shuffled rows, so filter out ids that occur only once first.
    duplicate_ids = checkpoint(
        deliveries.groupBy("trace_id").count().where("count > 1").select("trace_id")
    )
    return (
        deliveries.join(broadcast_if_small(duplicate_ids), "trace_id", "left_semi")
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("partition_no").alias("partitions"),
            F.min("appended_at").alias("first_appended_at"),
            F.max("appended_at").alias("last_appended_at"),
            F.count_distinct("body").alias("bodies"),
        )
        .withColumn("is_conflict", F.col("bodies") > 1)
    )


def find_out_of_order_messages(records: DataFrame) -> DataFrame:
    """Find records appended to their partition after a newer message from the same server."""
    messages = (
        decode_messages(records)
        .select("partition_no", "log_offset", "server_name", "published_at")
        .dropna()
    )
    series_by_offset = Series.of(
        checkpoint(messages), ["partition_no", "server_name"], ["log_offset"]
    )
    return (
        series_by_offset.annotate(newest_before=running(MAX, "published_at"))
        .rows.where("published_at < newest_before")
        .withColumn("behind_micros", micros_between("published_at", "newest_before"))
    )


def compute_publish_lag(
    records: DataFrame, late_threshold: timedelta = MINUTE
) -> DataFrame:
    """Compute exact producer-to-broker lag percentiles per arrival hour. Negative lag means a fast producer clock."""
    lag_counts = (
        decode_messages(records)
        .where("published_at IS NOT NULL")
        .groupBy(
            floor_time("appended_at", HOUR).alias("hour_start"),
            micros_between("published_at", "appended_at").alias("lag"),
        )
        .count()
    )
    series_by_lag = Series.of(checkpoint(lag_counts), ["hour_start"], ["lag"])
    return (
        series_by_lag.annotate(rank=running(SUM, "count"), size=overall(SUM, "count"))
        .rows.groupBy("hour_start")
        .agg(
            F.sum("count").alias("messages"),
            F.expr("sum(if(lag < 0, count, 0))").alias("ahead"),
            F.expr(f"sum(if(lag > {late_threshold // MICROSECOND}, count, 0))").alias(
                "late"
            ),
            percentile("lag", 50).alias("p50_micros"),
            percentile("lag", 99).alias("p99_micros"),
            F.max("lag").alias("max_micros"),
        )
    )
