"""Run a handler on each micro-batch of a stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.session import configured
from hostmetrics.sources.scratch import interim_phase
from hostmetrics.sources.table import Table

# Takes a micro-batch and its idempotency key, which stays the same when the batch is retried after a failure.
BatchHandler = Callable[[DataFrame, str], None]

# State without a watermark outgrows the heap. RocksDB keeps it on disk, and a batch checkpoints only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Eviction of expired state can wait until the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Spark disables AQE for stateful streams, including the batch jobs that their handlers run. Without it, those jobs
# would ignore a table's hint to rebalance by period and write one file per task and period.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def hourly_table(spark: SparkSession, path: str, time_column: str) -> Table:
    """Return a table partitioned hourly by default. Partitions are small as batches read or rewrite them in full."""
    return Table(spark, path, time_column, default_hours=1)


@dataclass(frozen=True)
class StreamRun:
    """Streaming query settings: trigger every ``interval``, or with ``drain`` process the available data and stop.

    Progress is stored in the ``checkpoint`` directory; a run with the same directory resumes where the last one ended.

    By default, deduplication state never expires, so it grows with the input. ``remember`` sets a TTL: a row stays in
    state for at least that long after it is read and at most about twice as long, after which a duplicate is treated
    as new. An existing checkpoint cannot switch between the two modes.
    """

    checkpoint: str
    interval: str = "60 seconds"
    drain: bool = False
    remember: timedelta | None = None

    def __post_init__(self):
        if self.remember is not None and self.remember <= timedelta(0):
            raise ValueError(
                f"a stream must remember its rows for some time, not for {self.remember}"
            )

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with every new checkpoint, so include the query id to keep the key unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}/{batch_id}")

        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_on_changes(
        self, aggregated: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start an aggregated stream in update mode, so each batch contains only the groups that changed."""

        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            # State advances only if every row is consumed, which the handler doesn't do for a retried batch. Writing
            # the rows out, unlike caching, also keeps the metrics of all state partitions out of later task results.
            with interim_phase(batch_df) as updates, configured(
                batch_df.sparkSession, _AQE_SETTINGS
            ):
                handler(updates, batch_key)

        with configured(aggregated.sparkSession, _STATE_STORE_SETTINGS):
            return self.start(aggregated, process_batch, "update")

    def start_on_new_rows(
        self, stream: DataFrame, handler: BatchHandler, keys: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start the stream, deduplicating rows by ``keys`` (default: all columns) within and across batches.

        Unlike ``dropDuplicates``, an aggregation collapses large numbers of duplicates before the shuffle. In a stream,
        ``current_timestamp`` is the batch timestamp, which stays the same when the batch is retried.
        """
        keys, timestamped = list(keys or stream.columns), stream.withColumn(
            "_read_at", F.current_timestamp()
        )
        if self.remember is not None:
            watermarked = timestamped.withWatermark(
                "_read_at", f"{self.remember.total_seconds():f} seconds"
            )
            return self.start_on_changes(
                watermarked.dropDuplicatesWithinWatermark(keys).drop("_read_at"),
                handler,
            )
        non_key_aggs = (
            F.min(name).alias(name) for name in stream.columns if name not in keys
        )
        is_new = (F.min("_read_at") == F.max("_read_at")).alias("_is_new")
        aggregated = timestamped.groupBy(keys).agg(is_new, *non_key_aggs)

        def process_batch(updates: DataFrame, batch_key: str) -> None:
            handler(updates.where("_is_new").select(stream.columns), batch_key)

        return self.start_on_changes(aggregated, process_batch)
