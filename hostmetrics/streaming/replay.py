"""Replay stored data through a streaming job, with restarts and injected failures, to test it before production."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.session import configured
from hostmetrics.sources.folders import SharedPath
from hostmetrics.sources.inputs import read_files, read_sample_lines
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.streaming.runner import BatchHandler, StreamRun

DELIVERIES = 3

_MIN_ROWS_PER_TASK = 8_000
_TARGET_ROWS_PER_TASK = 100_000
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Starts a streaming job on the given stream.
Job = Callable[[DataFrame, StreamRun], StreamingQuery]

# Filters a DataFrame to a subset of its rows.
Selection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Replay:
    """A table split into deliveries: groups of files that are moved one at a time into a stream's input directory."""

    folder: SharedPath
    stream: DataFrame
    settings: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        delivery: Column | None = None,
        deliveries: int = DELIVERIES,
        in_state: Selection | None = None,
    ) -> "Replay":
        """Create a Parquet replay, split by the ``delivery`` number or, by default, into ``deliveries`` in row order.

        ``in_state`` selects the rows that the job keeps in its state (default: all). It is only used to choose the
        number of state partitions; the job still receives every row.
        """
        spark = df.sparkSession
        replay_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
        assigned = (
            _split_into_deliveries(df, deliveries)
            if delivery is None
            else df.withColumn("delivery", delivery)
        )
        # Split even a small delivery into several files so that all cores can read it in parallel.
        rows_per_delivery = df.count() // deliveries
        rows_per_file = max(
            rows_per_delivery // spark.sparkContext.defaultParallelism,
            _MIN_ROWS_PER_TASK,
        )
        writer = assigned.write.partitionBy("delivery").option(
            "maxRecordsPerFile", rows_per_file
        )
        # Allow one open file per delivery in each task; otherwise Spark first sorts the task's rows by delivery.
        with configured(spark, {_MAX_FILE_WRITERS_CONF: deliveries + 1}):
            _stage_deliveries(
                replay_dir, writer.format("parquet"), df.write.format("parquet")
            )
        options = {"recursiveFileLookup": "true"}
        stream = read_files(
            spark, f"{replay_dir}/inbox", df.schema, streaming=True, options=options
        )
        state_rows = (
            rows_per_delivery
            if in_state is None
            else in_state(df).count() // deliveries
        )
        return cls(
            replay_dir,
            stream,
            {
                _SHUFFLE_PARTITIONS_CONF: _choose_state_partition_count(
                    spark, state_rows
                )
            },
        )

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Replay":
        """Create a text-file replay from collector lines. All parts of a source file go into the same delivery."""
        spark = lines.sparkSession
        replay_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
        assigned = lines.withColumn("delivery", F.pmod(F.hash("file_name"), DELIVERIES))
        # Range partitioning keeps the lines of a small file together and spreads a large one over several tasks.
        by_file = assigned.repartitionByRange("file_name", "line_id").drop("line_id")
        writer = by_file.write.partitionBy("delivery", "file_name")
        _stage_deliveries(
            replay_dir,
            writer.format("text"),
            lines.select("line_text").write.format("text"),
        )
        return cls(
            replay_dir,
            read_sample_lines(
                spark, f"{replay_dir}/inbox", streaming=True, options={"lineSep": "\n"}
            ),
        )

    def run(self, job: Job, crash_in: int | None = None) -> None:
        """After each delivery, restart the job from its checkpoint and run it until all available data is processed.

        In delivery ``crash_in`` (zero-based), inject one failure after a batch is processed but before it is committed.
        """
        checkpoint = f"{self.folder}/checkpoint"
        for index, name in enumerate(_list_deliveries(self.folder)):
            (self.folder / f"waiting/{name}").rename(self.folder / f"inbox/{name}")
            if index == crash_in:
                self._crash(job, _CrashingRun(checkpoint, drain=True))
            self._start(job, StreamRun(checkpoint, drain=True)).awaitTermination()

    def _start(self, job: Job, run: StreamRun) -> StreamingQuery:
        with configured(self.stream.sparkSession, self.settings):
            return job(self.stream, run)

    def _crash(self, job: Job, run: "_CrashingRun") -> None:
        try:
            self._start(job, run).awaitTermination()
        except StreamingQueryException:
            if not run.crashed_batches:
                raise


def assign_delivery_numbers(df: DataFrame, sort_key: Column, deliveries: int) -> Column:
    """Return delivery numbers that split the rows into roughly equal, ascending ranges of the numeric ``sort_key``."""
    probabilities = [index / deliveries for index in range(1, deliveries)]
    bounds = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, relativeError=0.01
    )
    return sum(((sort_key > bound).cast("int") for bound in bounds), start=F.lit(0))


def _choose_state_partition_count(spark: SparkSession, batch_rows: int) -> int:
    """Choose the number of state partitions, capped at the core count until tasks exceed their target size.

    Spark never coalesces streaming state partitions. Each costs a commit in every batch, and each task reports a
    metric for every partition, so the data sent to the driver grows quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    task_waves = max(math.ceil(batch_rows / (cores * _TARGET_ROWS_PER_TASK)), 1)
    return min(
        batch_rows // _MIN_ROWS_PER_TASK + 2,
        task_waves * cores,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
    )


def _split_into_deliveries(df: DataFrame, deliveries: int) -> DataFrame:
    indexed = df.withColumn("place", F.monotonically_increasing_id())
    return indexed.withColumn(
        "delivery", assign_delivery_numbers(indexed, F.col("place"), deliveries)
    ).drop("place")


def _stage_deliveries(
    replay_dir: SharedPath, writer: DataFrameWriter, fallback_writer: DataFrameWriter
) -> None:
    """Write deliveries to the staging directory. An empty table still gets one, so the job creates its outputs."""
    writer.save(f"{replay_dir}/waiting")
    if not _list_deliveries(replay_dir):
        fallback_writer.save(f"{replay_dir}/waiting/delivery=0")
    (replay_dir / "inbox").make_folder()


def _list_deliveries(replay_dir: SharedPath) -> list[str]:
    names = (
        name
        for name in (replay_dir / "waiting").names()
        if name.startswith("delivery=")
    )
    return sorted(names, key=lambda name: int(name.partition("=")[2]))


@dataclass(frozen=True)
class _CrashingRun(StreamRun):
    crashed_batches: list[str] = field(default_factory=list)

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch_and_crash(batch_df: DataFrame, batch_key: str) -> None:
            handler(batch_df, batch_key)
            self.crashed_batches.append(batch_key)
            raise RuntimeError(f"rehearsed crash after batch {batch_key}")

        return super().start(stream, process_batch_and_crash, output_mode)
