"""Stream the topic into tables of deduplicated metric messages and of the latest reading per series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.times import HOUR, MICROSECOND, floor_time
from hostmetrics.operators.decoding import (
    DELIVERY_ORDER,
    decode_messages,
    rejection_reason,
)
from hostmetrics.operators.readings import SERIES_KEYS
from hostmetrics.sources.scratch import broadcast_if_small
from hostmetrics.sources.table import Table
from hostmetrics.streaming.runner import StreamRun, hourly_table
from hostmetrics.wire import METRIC_COLUMNS

# Columns stored per series in the status table. The maximum by the first three columns is the current status.
_STATUS_COLUMNS = (
    "published_at",
    "partition_no",
    "log_offset",
    "usage_percent",
    "alert_level",
    "ip_address",
)


def land_topic(
    records: DataFrame, table_path: str, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a typed table deduplicated by trace ID, and quarantine each rejected record with its reason.

    The record that the broker appended first is kept, even if its retry is read earlier. The state store holds the
    earliest record seen for each ID, so the table is only read where an existing row may need to be replaced.

    Setting ``run.remember`` bounds the state, but a retry that arrives after its ID has expired is written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        updates_df = batch_df.where("winner.read_at = last_read_at").select(
            "*", "winner.*"
        )
        if run.remember is not None:
            updates_df = updates_df.where(
                F.col("memory.start") + run.remember <= F.col("last_read_at")
            )
        rejected_df = updates_df.where("trace_id IS NULL").select("rejected.*")
        Table(spark, quarantine_path, "appended_at").append(rejected_df, batch_id)
        _upsert_earliest_records(
            hourly_table(spark, table_path, "published_at"),
            updates_df.where("trace_id IS NOT NULL"),
            batch_id,
        )

    return run.start_on_changes(
        _aggregate_deliveries(records, run.remember), process_batch
    )


def _aggregate_deliveries(records: DataFrame, retention: timedelta | None) -> DataFrame:
    """Aggregate by trace ID: the earliest record (``winner``), event-time ``hours``, and first and last read times.

    Each rejected record forms its own group. In a stream, the current time is the batch timestamp, even on replay.

    With ``retention``, each record falls into two overlapping processing-time windows (``memory``), each of which
    expires as a unit. The older window covers enough history to decide whether the record is a duplicate.
    """
    is_rejected = F.col("reason").isNotNull()
    validated_df = decode_messages(records).withColumns(
        {"reason": rejection_reason(), "read_at": F.current_timestamp()}
    )
    rejected_col = F.when(is_rejected, F.struct(*records.columns, "reason")).alias(
        "rejected"
    )
    group_keys = [
        F.when(~is_rejected, F.col("trace_id")).alias("trace_id"),
        F.when(is_rejected, F.struct("partition_no", "log_offset")).alias("position"),
    ]
    if retention is not None:
        slide_duration, window_duration = (
            f"{factor * retention // MICROSECOND} microseconds" for factor in (1, 2)
        )
        # The watermark delay keeps records from being dropped as late if the clock is slightly behind after a restart.
        validated_df = validated_df.withWatermark("read_at", slide_duration)
        group_keys.append(
            F.window("read_at", window_duration, slide_duration).alias("memory")
        )
    return validated_df.groupBy(group_keys).agg(
        F.min(
            F.struct(
                *DELIVERY_ORDER,
                "read_at",
                "published_at",
                *METRIC_COLUMNS,
                rejected_col,
            )
        ).alias("winner"),
        F.collect_set(floor_time("published_at", HOUR)).alias("hours"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )


def _upsert_earliest_records(
    table: Table, updates_df: DataFrame, batch_id: str
) -> None:
    df = updates_df.select("trace_id", "published_at", *METRIC_COLUMNS, *DELIVERY_ORDER)
    replacements_df = updates_df.where("first_read_at < last_read_at")
    periods = table.periods & table.periods_of(
        replacements_df.select(F.explode("hours").alias("published_at"))
    )
    if periods:
        existing_df = table.read(periods)
        conflict_keys_df = broadcast_if_small(replacements_df.select("trace_id"))
        df = _deduplicate_by_trace_id(
            df.unionByName(existing_df.join(conflict_keys_df, "trace_id", "left_semi"))
        )
        df = df.unionByName(existing_df.join(conflict_keys_df, "trace_id", "left_anti"))
    table.replace(periods, df, batch_id)


def _deduplicate_by_trace_id(df: DataFrame) -> DataFrame:
    """Keep the earliest row per trace ID. A stored row whose state has expired may predate those still in state."""
    earliest = F.min_by(F.struct(*df.columns), F.struct(*DELIVERY_ORDER))
    return df.groupBy("trace_id").agg(earliest.alias("first")).select("first.*")


def track_server_status(
    records: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest reading per server and resource into a table. An older message never replaces a newer one."""

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        latest_df = readings.groupBy(*SERIES_KEYS).agg(
            F.max(F.struct(*_STATUS_COLUMNS)).alias("latest")
        )
        return latest_df.select(*SERIES_KEYS, "latest.*")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = decode_messages(batch_df).dropna(
            subset=[*SERIES_KEYS, "published_at", "usage_percent"]
        )
        readings = valid_df.select(*SERIES_KEYS, *_STATUS_COLUMNS)
        table = Table(batch_df.sparkSession, table_path)
        table.replace(
            table.periods,
            get_latest_readings(
                readings.unionByName(table.read()) if table.exists else readings
            ),
            batch_id,
        )

    return run.start(records, process_batch)
