"""Topic migrations: re-encoding as plain JSON and changing the partition count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.envelopes import is_wrapped, unwrap_text
from hostmetrics.functions.partitioning import partition_for_key
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.scans import MAX, running, running_count
from hostmetrics.operators.series import Series
from hostmetrics.sources.merging import insert_missing
from hostmetrics.sources.scratch import cached, checkpoint, materialize
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import Topic, publish
from hostmetrics.wire import METRIC_MESSAGE

PLAIN_TOPIC = f"{METRIC_MESSAGE.topic}-plain"

_POSITION = ("partition_no", "log_offset")


def reencode_plain(
    records: DataFrame,
    target: Topic,
    quarantine_path: str,
    topic_name: str = PLAIN_TOPIC,
) -> None:
    """Copy valid records to a new topic as plain JSON, keyed by the server name in their body.

    The payload is unwrapped rather than re-serialized, which preserves unknown fields and formatting. Message order is
    preserved per key and source partition. Invalid records are written to the quarantine table unchanged.
    """

    def encode(sorted_df: DataFrame) -> DataFrame:
        return sorted_df.select(
            F.col("partition_no").alias("source_partition"),
            F.col("log_offset").alias("source_offset"),
            is_wrapped("msg_value").alias("was_wrapped"),
            F.lit(topic_name).alias("topic"),
            F.col("server_name").alias("msg_key"),
            unwrap_text("msg_value").alias("msg_value"),
        )

    with cached(
        decode_messages(records).select(*records.columns, "is_valid", "server_name")
    ) as decoded:
        invalid = decoded.where("NOT is_valid").select(records.columns)
        insert_missing(
            Table(records.sparkSession, quarantine_path), invalid, ["topic", *_POSITION]
        )
        publish(decoded.where("is_valid"), target, _POSITION, "server_name", encode)


def repartition(
    records: DataFrame, target: Topic, num_partitions: int, offset_map_path: str
) -> Table:
    """Copy all records to an empty topic, assigning each key to the partition that producers will use for it.

    Records with a null key are assigned by source partition number. Each target partition is ordered by log time, the
    running maximum of ``appended_at`` in the source partition, so records that share a source and target partition keep
    their order even if the broker's clock moved backwards. Returns a table that maps source partitions and offsets to
    ``new_partition`` and ``new_offset``.
    """
    target.start_empty(records.sparkSession, num_partitions)
    new_partition = F.coalesce(
        partition_for_key("msg_key", num_partitions),
        F.pmod("partition_no", F.lit(num_partitions)),
    )
    positions = records.select(
        *_POSITION, "appended_at", new_partition.alias("new_partition")
    )
    with_log_time = (
        Series.of(positions, ["partition_no"], ["log_offset"])
        .annotate(log_time=running(MAX, "appended_at"))
        .rows
    )
    ranked = Series.of(
        checkpoint(with_log_time), ["new_partition"], ["log_time", *_POSITION]
    ).annotate(place=running_count())
    offset_map = ranked.rows.selectExpr(
        *_POSITION, "new_partition", "place - 1 AS new_offset"
    )
    table = Table(records.sparkSession, offset_map_path).overwrite(offset_map)

    reassigned = records.join(table.read(), list(_POSITION)).withColumnRenamed(
        "new_partition", "partition"
    )
    messages = materialize(
        reassigned.select("topic", "msg_key", "msg_value", "partition", "new_offset")
    )
    publish(
        messages,
        target,
        ["new_offset"],
        "partition",
        lambda sorted_df: sorted_df.drop("new_offset"),
    )
    return table
