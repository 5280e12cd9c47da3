"""Entry points that run the topic checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.plans.topic import completeness, conformance, delivery
from hostmetrics.sources import topic
from hostmetrics.sources.inputs import load_table


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode plain or double-encoded messages into a typed table, flagging those that fail to decode."""
    return topic.read_metrics(
        spark, topic.TopicFolder(f"{data_dir}/topic_records.parquet")
    )


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, offset gaps and most frequent key of each partition."""
    return delivery.compute_partition_stats(
        load_table(spark, data_dir, "topic_records")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trace ids published more than once, either as retries or as conflicting messages."""
    return delivery.find_duplicate_deliveries(
        load_table(spark, data_dir, "topic_records")
    )


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages appended to the log after a newer message from the same server."""
    return delivery.find_out_of_order_messages(
        load_table(spark, data_dir, "topic_records")
    )


def publish_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly producer-to-broker lag."""
    return delivery.compute_publish_lag(load_table(spark, data_dir, "topic_records"))


def message_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every violation of the message contract."""
    return conformance.audit_messages(load_table(spark, data_dir, "topic_records"))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers actually send, per version."""
    return conformance.profile_envelope_schema(
        load_table(spark, data_dir, "topic_records")
    )


def reassemble_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine archived messages into one row per tick, flagging incomplete ticks."""
    return completeness.reassemble_ticks(load_table(spark, data_dir, "metric_history"))


def reconcile_samples_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile collected samples with the CPU messages from each host's own producer, per host and day."""
    samples = load_table(spark, data_dir, "host_samples")
    records = load_table(spark, data_dir, "topic_records")
    return completeness.reconcile_samples(samples, records)
