"""Replay a directory of input tables through the streaming jobs in several batches, restarting between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.times import epoch_micros
from hostmetrics.operators.decoding import decode_messages, distinct_messages
from hostmetrics.operators.readings import alert_readings
from hostmetrics.sources.folders import SharedPath
from hostmetrics.sources.inputs import input_path, load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import TopicFolder
from hostmetrics.streaming import landing, pressure, resequencing, rollups, routing
from hostmetrics.streaming.monitor import monitor_lines, monitor_samples
from hostmetrics.streaming.replay import Replay, Selection, assign_delivery_numbers
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import HEADER_COLUMNS, METRIC_COLUMNS

_MANY_DELIVERIES = 8


def _run_monitor(
    spark: SparkSession, data_dir: str, repeatable: bool, crash_in: int | None = None
) -> TopicFolder:
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    replay = Replay.of_rows(load_table(spark, data_dir, "host_samples"))
    replay.run(
        lambda samples, run: monitor_samples(samples, topic, run, repeatable), crash_in
    )
    return topic


def _read_decoded_messages(spark: SparkSession, topic: TopicFolder) -> DataFrame:
    return decode_messages(topic.read(spark)).withColumn(
        "msg_key", F.col("msg_key").cast("string")
    )


def _run_tracker(
    df: DataFrame,
    tracker: Callable[[DataFrame, str, StreamRun], StreamingQuery],
    in_state: Selection | None = None,
) -> str:
    table_path = new_scratch_path(df.sparkSession, "table")
    Replay.of_rows(df, in_state=in_state).run(
        lambda stream, run: tracker(stream, table_path, run)
    )
    return table_path


def monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact payloads that the monitor publishes in deterministic (``repeatable``) mode."""
    return (
        _run_monitor(spark, data_dir, repeatable=True)
        .read_sent(spark)
        .select("topic", "msg_key", "msg_value")
    )


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monitor's decoded messages, each with a newly generated trace ID and its publish timestamp."""
    topic = _run_monitor(spark, data_dir, repeatable=False)
    return _read_decoded_messages(spark, topic).select(
        "topic", "msg_key", *HEADER_COLUMNS, *METRIC_COLUMNS
    )


def monitor_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages, deduplicated by trace ID, after a crash makes the monitor send a batch twice."""
    topic = _run_monitor(spark, data_dir, repeatable=True, crash_in=1)
    # Messages with the same trace ID are identical, and deduplicating on all columns avoids a sort.
    return distinct_messages(
        _read_decoded_messages(spark, topic).select(
            "trace_id", "published_at", *METRIC_COLUMNS
        )
    )


def monitor_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages that the monitor publishes from a landing directory of CSV and JSON files."""
    topic = TopicFolder(new_scratch_path(spark, "topic"))
    quarantine_path = new_scratch_path(spark, "quarantine")
    replay = Replay.of_lines(load_table(spark, data_dir, "sample_lines"))
    replay.run(lambda lines, run: monitor_lines(lines, topic, quarantine_path, run))
    return (
        _read_decoded_messages(spark, topic)
        .select("msg_key", "trace_id", "published_at", *METRIC_COLUMNS)
        .drop("server_name")
    )


def land_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed, deduplicated table and return its rows."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    table_path = _run_tracker(
        load_table(spark, data_dir, "topic_records"),
        lambda records, path, run: landing.land_topic(
            records, path, quarantine_path, run
        ),
    )
    return Table(spark, table_path).read().drop("appended_at")


def server_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usage and alert level per server and resource, upserted from the topic."""
    table_path = _run_tracker(
        load_table(spark, data_dir, "topic_records"), landing.track_server_status
    )
    return Table(spark, table_path).read().drop("partition_no", "log_offset")


def stream_sliding_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage from the topic per server and resource over 15-minute windows that slide every 5 minutes."""
    table_path = _run_tracker(
        load_table(spark, data_dir, "topic_records"), rollups.track_sliding_usage
    )
    return rollups.read_sliding_usage(spark, table_path)


def stream_hourly_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streamed samples into hourly usage and alert level counts, merging late samples into past hours."""
    table_path = _run_tracker(
        load_table(spark, data_dir, "host_samples"), rollups.track_hourly_usage
    )
    return rollups.read_hourly_usage(spark, table_path)


def stream_cpu_memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical CPU readings that coincide with memory pressure on the same server."""
    history = load_table(spark, data_dir, "metric_history")
    table_path = _run_tracker(
        history, pressure.track_pressure, in_state=pressure.pressure_readings
    )
    return pressure.read_pressure(spark, table_path)


def route_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated warning and critical alerts routed to per-level topics, enriched with host placement."""
    target = TopicFolder(new_scratch_path(spark, "alerts"))
    placements_path = input_path(data_dir, "host_placements")
    SharedPath(spark, target.path).make_folder()
    replay = Replay.of_rows(
        load_table(spark, data_dir, "topic_records"), deliveries=_MANY_DELIVERIES
    )
    replay.run(
        lambda records, run: routing.route_alerts(records, placements_path, target, run)
    )
    return routing.decode_alerts(target.read(spark))


def resequence_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the topic in event-time order per server and return the outcome for each record."""
    target = TopicFolder(new_scratch_path(spark, "topic"))
    quarantine_path = new_scratch_path(spark, "quarantine")
    resequencer = resequencing.Resequencer(
        target, new_scratch_path(spark, "waiting"), quarantine_path
    )
    records = load_table(spark, data_dir, "topic_records")
    delivery_numbers = assign_delivery_numbers(
        records, epoch_micros("appended_at"), _MANY_DELIVERIES
    )
    Replay.of_rows(records, delivery_numbers, _MANY_DELIVERIES).run(resequencer.start)
    resequencer.finish(spark)
    return resequencing.read_outcomes(spark, target, quarantine_path)
