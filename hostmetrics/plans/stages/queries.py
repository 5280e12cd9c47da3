"""One query per stage of the monitoring pipeline, in processing order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.functions.usage import busy_percent, used_percent
from hostmetrics.operators import messages, metrics
from hostmetrics.sources import inputs, topic
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.wire import METRIC_MESSAGE


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples with their declared schema, as the monitor does."""
    return inputs.read_samples(spark, f"{data_dir}/host_samples.parquet")


def label_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's server name and IP address."""
    return metrics.label_hosts(read_samples(spark, data_dir)).select(
        "sample_id", "server_name", "ip_address"
    )


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's CPU usage in percent."""
    return metrics.cpu_usage(read_samples(spark, data_dir)).selectExpr(
        "sample_id", "CPU AS cpu_percent"
    )


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's memory usage in percent."""
    return metrics.memory_usage(read_samples(spark, data_dir)).selectExpr(
        "sample_id", "Memory AS memory_percent"
    )


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's disk usage in percent."""
    return metrics.disk_usage(read_samples(spark, data_dir)).selectExpr(
        "sample_id", "Disk AS disk_percent"
    )


def round_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each sample's three raw usage percentages to three decimal places."""
    raw = {
        "cpu_percent": busy_percent("cpu_ratio"),
        "memory_percent": used_percent("mem_total_bytes", "mem_free_bytes"),
        "disk_percent": used_percent("disk_total_bytes", "disk_usable_bytes"),
    }
    return metrics.round_usage(
        read_samples(spark, data_dir).withColumns(raw), list(raw)
    ).select("sample_id", *raw)


def unpivot_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each sample into one row per resource."""
    with_usage = metrics.add_usage_metrics(read_samples(spark, data_dir))
    return metrics.unpivot_resources(
        with_usage, ["sample_id", "server_name", "ip_address"]
    )


def classify_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert level of each reading."""
    classified = metrics.classify_alerts(unpivot_resources(spark, data_dir))
    return classified.select(
        "sample_id", "resource_name", "usage_percent", "alert_level"
    )


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-field metric records with their sample id and timestamp."""
    return metrics.to_metrics(read_samples(spark, data_dir))


def add_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic trace id of each metric record."""
    return _load_records_with_headers(spark, data_dir).select(
        "sample_id", "resource_name", "trace_id"
    )


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp in the message-header format."""
    return messages.add_header_time(read_samples(spark, data_dir), "sampled_at").select(
        "sample_id", "header_time"
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp in the default format."""
    return messages.format_time(read_samples(spark, data_dir), "sampled_at").select(
        "sample_id", "time_text"
    )


def wrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's header and body fields under their wire-format names."""
    return messages.wrap_envelope(_load_records_with_headers(spark, data_dir)).select(
        "header.*", "body.*"
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each envelope to the double-encoded JSON that consumers receive."""
    encoded = messages.encode_messages(
        messages.wrap_envelope(_load_records_with_headers(spark, data_dir))
    )
    return encoded.select("sample_id", "resource_name", "msg_value")


def key_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic and message key of each metric record."""
    keyed = messages.key_by_server(metric_records(spark, data_dir))
    return keyed.select("sample_id", "resource_name", "topic", "msg_key")


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in the cheapest mode (plain JSON, unordered, no shuffle) and return the topic's messages."""
    sink = topic.TopicFolder(new_scratch_path(spark, "topic"))
    plain_kind = replace(METRIC_MESSAGE, double_encode=False)

    def encode(records: DataFrame) -> DataFrame:
        return messages.to_messages(_add_header_columns(records), kind=plain_kind)

    topic.publish(
        read_samples(spark, data_dir), sink, encode=encode, expand=metrics.to_metrics
    )
    return sink.read_sent(spark).select("topic", "msg_key", "msg_value")


def _load_records_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _add_header_columns(metric_records(spark, data_dir))


def _add_header_columns(records: DataFrame) -> DataFrame:
    with_trace_ids = messages.add_trace_ids(records, ["sample_id", "resource_name"])
    return messages.add_header_time(with_trace_ids, "sampled_at")
