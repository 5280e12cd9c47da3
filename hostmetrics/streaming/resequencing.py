"""Republish the topic with each server's messages in timestamp order and retries deduplicated.

A record is accepted only if its broker append time is within ``hold`` of its event time. Once broker time is more than
``hold`` past an event time, no older message or retry can be accepted, so the message is published and evicted. The
state therefore holds only pending messages, buffered in a table partitioned by minute. Each batch reads only the
partitions that are due.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.rules import get_first_failed_rule
from hostmetrics.functions.times import MICROSECOND, MINUTE, bucket_number, epoch_micros
from hostmetrics.functions.usage import resource_rank
from hostmetrics.operators.decoding import DELIVERY_ORDER, decode_messages
from hostmetrics.operators.scans import running_count
from hostmetrics.operators.series import Series
from hostmetrics.schemas import TOPIC_RECORDS
from hostmetrics.sources.scratch import cached, materialize
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import Topic, TopicFolder, publish
from hostmetrics.sources.upkeep import Upkeep
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import METRIC_MESSAGE

ORDERED_TOPIC = f"{METRIC_MESSAGE.topic}-ordered"

_SEND_ORDER = ("stamp", "resource_rank", *DELIVERY_ORDER)
_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class Resequencer:
    """Forwards accepted values unchanged, keyed by server name, and quarantines other records with an ``outcome``:

    - ``unusable``: invalid, or missing the server name or timestamp.
    - ``untimely``: event time differs from the broker append time by more than ``hold``.
    - ``retry``: a byte-identical duplicate of a forwarded record that arrived earlier.
    - ``overtaken``: read after the watermark passed it. This cannot happen if records are read in arrival order.

    Delivery to a folder is exactly-once, even across restarts and crashes. Delivery to a broker is at-least-once: the
    last batch may be resent after a crash.
    """

    target: Topic
    waiting_path: str
    quarantine_path: str
    hold: timedelta = 10 * MINUTE
    topic_name: str = ORDERED_TOPIC

    def start(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the streaming query. Stopping or draining it does not flush messages that are not yet due."""

        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            with cached(batch_df):
                (broker_time,) = batch_df.select(
                    F.max(epoch_micros("appended_at"))
                ).first()
                self._release(
                    batch_df,
                    (
                        _MIN_TIMESTAMP
                        if broker_time is None
                        else broker_time - self.hold // MICROSECOND
                    ),
                    batch_key,
                )

        return run.start(self._screened(records), process_batch)

    def finish(self, spark: SparkSession) -> None:
        """Mark the end of a drained stream by flushing all buffered messages."""
        buffer = Table(spark, self.waiting_path)
        if minutes := buffer.periods - {None}:
            (max_event_time,) = (
                buffer.read([max(minutes)]).select(F.max("stamp")).first()
            )
            self._release(buffer.read([]), max_event_time + 1, f"end/{max_event_time}")

    def _screened(self, records: DataFrame) -> DataFrame:
        """Validate the records and add their sort keys. ``stamp`` is the event time in epoch microseconds."""
        event_time = epoch_micros("published_at")
        rules = {
            "unusable": F.col("server_name").isNotNull() & event_time.isNotNull(),
            "untimely": F.abs(event_time - epoch_micros("appended_at"))
            <= self.hold // MICROSECOND,
        }
        return decode_messages(records).select(
            *TOPIC_RECORDS.names,
            "server_name",
            resource_rank("resource_name").alias("resource_rank"),
            event_time.alias("stamp"),
            bucket_number("published_at", MINUTE).alias("minute"),
            get_first_failed_rule(rules).alias("outcome"),
        )

    def _release(self, batch_df: DataFrame, watermark: int, batch_key: str) -> None:
        """Publish messages older than ``watermark``. State is updated last, so batch retries are deterministic."""
        spark = batch_df.sparkSession
        buffer = Upkeep(spark, self.waiting_path, "minute")
        if buffer.has_applied(batch_key):
            return
        # The single row with a null minute stores the previous watermark.
        previous_watermark = (
            buffer.read([None]).first()["stamp"] if buffer.exists else _MIN_TIMESTAMP
        )
        watermark = max(watermark, previous_watermark)
        batch_df = _mark_rejected(
            batch_df, F.col("stamp") < previous_watermark, "overtaken"
        )
        due_minutes = {
            minute
            for minute in buffer.periods - {None}
            if minute * (MINUTE // MICROSECOND) < watermark
        }
        candidates = (
            batch_df.unionByName(buffer.read(due_minutes)) if due_minutes else batch_df
        )
        valid = candidates.where("outcome IS NULL")

        with cached(
            _deduplicate_retries(valid.where(F.col("stamp") < watermark))
        ) as due:
            publish(
                due.where("outcome IS NULL"),
                self.target,
                _SEND_ORDER,
                "server_name",
                self._encode,
                batch=batch_key,
            )
            rejected = (
                batch_df.unionByName(due)
                .where("outcome IS NOT NULL")
                .select(*TOPIC_RECORDS.names, "outcome")
            )
            Table(spark, self.quarantine_path).append(rejected, batch_key)

        watermark_df = spark.range(1, numPartitions=1).select(
            F.lit(watermark).cast("long").alias("stamp")
        )
        pending = valid.where(F.col("stamp") >= watermark).unionByName(
            watermark_df, allowMissingColumns=True
        )
        buffer.replace({*due_minutes, None}, pending, batch_key)
        # This table has no other readers, so obsolete files can be deleted immediately.
        buffer.reclaim(grace=timedelta(0))

    def _encode(self, sorted_records: DataFrame) -> DataFrame:
        return sorted_records.select(
            F.col("partition_no").alias("source_partition"),
            F.col("log_offset").alias("source_offset"),
            F.lit(self.topic_name).alias("topic"),
            F.col("server_name").alias("msg_key"),
            "msg_value",
        )


def read_outcomes(
    spark: SparkSession, target: TopicFolder, quarantine_path: str
) -> DataFrame:
    """Return each record's outcome by source partition and offset. ``send_order`` is a per-server sequence number."""
    fields = ("trace_id", "server_name", "resource_name", "published_at")
    sent = decode_messages(target.read_sent(spark)).selectExpr(
        "source_partition AS partition_no",
        "source_offset AS log_offset",
        *fields,
        "log_offset AS new_offset",
    )
    numbered = (
        Series.of(materialize(sent), ["server_name"], ["new_offset"])
        .annotate(send_order=running_count())
        .rows
    )
    forwarded = numbered.drop("new_offset").withColumn("outcome", F.lit("forwarded"))
    rejected = decode_messages(Table(spark, quarantine_path).read())
    return rejected.select(
        "partition_no", "log_offset", "outcome", *fields
    ).unionByName(forwarded, True)


def _deduplicate_retries(records: DataFrame) -> DataFrame:
    """Mark all but the first arrival of each payload as a retry.

    Identical payloads share a timestamp, so they become due in the same batch. Partial aggregation collapses large
    numbers of duplicates before the shuffle.
    """
    arrival_order = F.struct(*DELIVERY_ORDER)
    hashed = records.withColumn("digest", F.sha2("msg_value", 256))
    digest_stats = hashed.groupBy("digest").agg(
        F.min(arrival_order).alias("first"), F.count("*").alias("count")
    )
    joined = hashed.join(digest_stats.where("count > 1"), "digest", "left")
    return _mark_rejected(joined, arrival_order > F.col("first"), "retry").select(
        records.columns
    )


def _mark_rejected(records: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return records.withColumn(
        "outcome", F.coalesce("outcome", F.when(condition, outcome))
    )
