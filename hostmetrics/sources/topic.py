"""Topic backends: a Kafka cluster, or a directory that emulates one.

Both accept messages (``topic``, ``msg_key``, ``msg_value`` and an optional ``partition`` that overrides key-based
partitioning) and return ``schemas.TOPIC_RECORDS``. Both provide at-least-once delivery: retries after a failure can
produce duplicates, so consumers deduplicate by trace ID.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.json_text import decode_utf8
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.series import Series
from hostmetrics.schemas import TOPIC_RECORDS
from hostmetrics.session import get_slice_rows
from hostmetrics.sources.folders import SharedPath
from hostmetrics.sources.inputs import read_files
from hostmetrics.sources.offsets import OffsetAssigner
from hostmetrics.sources.outbox import (
    COPY_COLUMN,
    MAX_TASKS,
    TaskAssignment,
    Outbox,
    Transform,
    unchanged,
)
from hostmetrics.wire import HEADER_COLUMNS, METRIC_COLUMNS, METRIC_MESSAGE

_END_OFFSETS_FILE = "_offsets/{:010d}.json"
# Encoding cost scales with the message count, but by default Spark sizes tasks by compressed bytes.
_MIN_MESSAGES_PER_TASK = 15_000
# Messages differ mostly in digits, which Spark's default codec doesn't compress. On those, zstd level 1 beats level 3.
_COMPRESSION_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector.

    If ``name`` is unset, writes use each message's ``topic`` column and reads subscribe to the metrics topic.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    name: str | None = None
    connector: str = "kafka"

    def send(self, outbox: Outbox, batch: str | None = None) -> None:
        """Publish the outbox. Kafka only guarantees order per producer, so hot keys are sent in sequential slices."""
        if not outbox.order:
            return self._produce(outbox.encode(outbox.expand(outbox.rows)))
        assignment = TaskAssignment(
            outbox,
            _MIN_MESSAGES_PER_TASK,
            get_slice_rows(outbox.rows.sparkSession),
            F.lit(0),
            partitions=1,
        )
        self._produce(outbox.encode(assignment.ordinary()))
        if assignment.has_busy:
            for slice_df in Series.of(
                assignment.busy(), [outbox.key], [*outbox.order, COPY_COLUMN]
            ).waves():
                self._produce(outbox.encode(slice_df.drop(COPY_COLUMN)))

    def _produce(self, messages: DataFrame) -> None:
        # Require acks from all in-sync replicas, and prevent producer retries from duplicating or reordering messages.
        delivery_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        topic_options = {"topic": self.name} if self.name else {}
        options = {
            "kafka.bootstrap.servers": self.servers,
            **delivery_options,
            **topic_options,
            **self.options,
        }
        partition_exprs = (
            ["int(partition) AS partition"] if "partition" in messages.columns else []
        )
        records = messages.selectExpr(
            "topic",
            "binary(msg_key) AS key",
            "binary(msg_value) AS value",
            *partition_exprs,
        )
        records.write.format(self.connector).options(**options).mode("append").save()

    def start_empty(self, spark: SparkSession, partitions: int) -> None:
        """Check that the topic is empty. Its partitions must be created by the Kafka administrator."""
        if not self.read(spark).isEmpty():
            raise ValueError(f"the topic at {self.servers} is not empty")

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        name = self.name or METRIC_MESSAGE.topic
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        reader = spark.readStream if streaming else spark.read
        return reader.load(
            format=self.connector, **{**options, **self.options}
        ).selectExpr(
            "offset AS log_offset",
            "bigint(partition) AS partition_no",
            "topic",
            "CAST(timestamp AS timestamp_ntz) AS appended_at",
            "key AS msg_key",
            "value AS msg_value",
        )


@dataclass(frozen=True)
class TopicFolder:
    """A topic stored as Parquet, Zstandard-compressed by default; ``options`` are passed to the reader and writer.

    The directory is a single log, regardless of each message's ``topic``. As in Kafka, a key always maps to the same
    partition and offsets continue across sends; only a failed send leaves a gap. There is one partition unless
    ``start_empty`` creates more. The directory supports one writer at a time and retains all records.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    min_rows_per_task: int = _MIN_MESSAGES_PER_TASK

    def send(self, outbox: Outbox, batch: str | None = None) -> None:
        """Append the messages as a log segment. Unlike Kafka, this preserves any extra columns."""
        topic_dir = SharedPath(outbox.rows.sparkSession, self.path)
        last_segment = topic_dir.last_number(_END_OFFSETS_FILE)
        if (
            batch
            and (topic_dir / f"{_segment_name(last_segment, batch)}/_SUCCESS").exists()
        ):
            return
        end_offsets = (
            json.loads((topic_dir / _END_OFFSETS_FILE.format(last_segment)).read_text())
            if last_segment
            else [0]
        )
        with OffsetAssigner(end_offsets, self.min_rows_per_task) as assigner:
            binary_columns = {
                name: F.col(name).cast("binary") for name in ("msg_key", "msg_value")
            }
            records = assigner.records(outbox).withColumns(
                {**binary_columns, "appended_at": F.localtimestamp()}
            )
            (topic_dir / _END_OFFSETS_FILE.format(last_segment + 1)).create_text(
                json.dumps(assigner.ends)
            )
            records.write.options(**{**_COMPRESSION_OPTIONS, **self.options}).parquet(
                str(topic_dir / _segment_name(last_segment + 1, batch))
            )

    def start_empty(self, spark: SparkSession, partitions: int) -> None:
        """Create the topic with the given number of partitions. Fails if it already exists."""
        if not 0 < partitions <= MAX_TASKS:
            raise ValueError(
                f"a topic has from 1 to {MAX_TASKS} partitions, not {partitions}"
            )
        (SharedPath(spark, self.path) / _END_OFFSETS_FILE.format(1)).create_text(
            json.dumps([0] * partitions)
        )

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        options = {"recursiveFileLookup": "true", **self.options}
        return read_files(
            spark, self.path, TOPIC_RECORDS, streaming=streaming, options=options
        )

    def read_sent(self, spark: SparkSession) -> DataFrame:
        """Read the records with key and value cast to strings, including any extra columns they were sent with."""
        records = spark.read.parquet(self.path, recursiveFileLookup=True)
        return records.withColumns(
            {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
        )


def _segment_name(number: int, batch: str | None) -> str:
    return f"segment-{number:010d}" + (
        f"-{sha256(batch.encode()).hexdigest()[:16]}" if batch else ""
    )


Topic = Broker | TopicFolder


def resolve_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a ``Broker`` for ``kafka://host:port[,host:port][/topic]``, or a ``TopicFolder`` otherwise."""
    if not location.startswith("kafka://"):
        return TopicFolder(location, options or {})
    servers, _, name = location.removeprefix("kafka://").partition("/")
    return Broker(servers, options or {}, name or None)


def publish(
    df: DataFrame,
    topic: Topic,
    order_by: Sequence[str] = (),
    key: str = "msg_key",
    encode: Transform = unchanged,
    expand: Transform = unchanged,
    batch: str | None = None,
) -> None:
    """Publish messages to the topic. ``order_by`` orders the messages within each ``key``, which requires a shuffle.

    ``expand`` and ``encode`` convert the rows to messages after that shuffle (see ``Outbox``). ``df`` must be
    deterministic because it is read once to count and again to send; only hot keys need further passes.
    ``TopicFolder`` skips a replay of the latest ``batch``. ``Broker`` cannot detect a replay and sends it again.
    """
    topic.send(Outbox(df, key, order_by, expand, encode), batch)


def read_metrics(
    spark: SparkSession, topic: Topic, streaming: bool = False
) -> DataFrame:
    """Read all topic records into typed columns. Malformed records are flagged and keep their raw text."""
    return decode_messages(topic.read(spark, streaming)).select(
        "partition_no",
        "log_offset",
        "is_valid",
        *HEADER_COLUMNS,
        *METRIC_COLUMNS,
        F.when(~F.col("is_valid"), decode_utf8("msg_value")).alias("raw_text"),
    )
