"""Queries that run the publishing jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.functions.times import format_iso_timestamp, time_text
from hostmetrics.plans.publishing import migration, publisher, series_files
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.topic import TopicFolder


def sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each sample's CPU, memory and disk records with their alert levels."""
    samples = load_table(spark, data_dir, "host_samples")
    return publisher.store_metrics(samples, new_scratch_path(spark, "metrics")).read()


def publish_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored samples with their sample time and deterministic trace ids, and return the messages."""
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    publisher.publish_samples(
        load_table(spark, data_dir, "host_samples"),
        topic,
        keep=["sample_id", "resource_name"],
    )
    return topic.read_sent(spark).select(
        "sample_id", "resource_name", "topic", "msg_key", "msg_value"
    )


def publish_capacity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish host byte counters as a second message type in the shared envelope."""
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    publisher.publish_counters(load_table(spark, data_dir, "host_samples"), topic)
    return topic.read_sent(spark).select("sample_id", "topic", "msg_key", "msg_value")


def republish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic, in order per server."""
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    publisher.republish_archive(load_table(spark, data_dir, "metric_history"), topic)
    return topic.read_sent(spark).select(
        "trace_id", "topic", "msg_key", "send_order", "msg_value"
    )


def reencode_topic_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the topic to plain JSON and return each message with its source partition and offset."""
    target = TopicFolder(new_scratch_path(spark, "topic"))
    migration.reencode_plain(
        load_table(spark, data_dir, "topic_records"),
        target,
        new_scratch_path(spark, "quarantine"),
    )
    return target.read_sent(spark).selectExpr(
        "source_partition AS partition_no",
        "source_offset AS log_offset",
        "was_wrapped",
        "msg_key AS new_key",
        "msg_value AS plain_value",
    )


def repartition_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the topic to twelve partitions and return each migrated record with its source partition and offset."""
    target = TopicFolder(new_scratch_path(spark, "topic"))
    records = load_table(spark, data_dir, "topic_records")
    offset_map = migration.repartition(
        records, target, 12, new_scratch_path(spark, "positions")
    ).read()
    migrated = target.read(spark).withColumnsRenamed(
        {"partition_no": "new_partition", "log_offset": "new_offset"}
    )
    return migrated.join(offset_map, ["new_partition", "new_offset"]).selectExpr(
        *offset_map.columns, "hex(msg_key) AS key_hex", "hex(msg_value) AS value_hex"
    )


def export_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive for a time-series database and return the exported labelled data points."""
    output_dir = new_scratch_path(spark, "series")
    series_files.export_series(
        load_table(spark, data_dir, "metric_history"), output_dir
    )
    return series_files.read_series(spark, output_dir)


def format_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sample's timestamp in the default, millisecond and message-header formats."""
    timestamps = (
        load_table(spark, data_dir, "host_samples")
        .select("sample_id", "sampled_at")
        .distinct()
    )
    return timestamps.select(
        "sample_id",
        time_text("sampled_at").alias("default_text"),
        time_text("sampled_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("millis_text"),
        format_iso_timestamp("sampled_at").alias("iso_text"),
    )
