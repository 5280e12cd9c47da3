"""Parallel assignment of topic partitions and contiguous offsets to messages, as a broker would assign them.

Each task numbers its own messages, and a joined lookup table supplies the shift from those numbers to each partition's
offsets. That table is built from message counts per (task, partition) pair, of which there are at most ``MAX_CELLS``.
"""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.partitioning import partition_for_key
from hostmetrics.sources.outbox import (
    COPY_COLUMN,
    ROWS_CHANGED_ERROR_SQL,
    TaskAssignment,
    Outbox,
    broadcast_numbers,
    get_max_tasks,
)
from hostmetrics.sources.scratch import cached

MAX_CELLS = 500_000

# Splitting a hot key takes two extra passes over its rows, which only pays off if it would fill this many small tasks.
_SMALL_TASKS_PER_BUSY_KEY = 50
# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Message counts keyed by (task, partition).
_MessageCounts = Mapping[tuple[int, int], int]


class OffsetAssigner(ExitStack):
    """Assigns offsets starting at the partition end offsets in ``ends``, and advances them.

    Write the resulting records inside the ``with`` block.
    """

    def __init__(self, end_offsets: list[int], min_rows_per_task: int):
        super().__init__()
        self.ends = list(end_offsets)
        self._min_per_task = min_rows_per_task
        # Like a producer's sticky partitioner, route all null-key messages in a send to one partition.
        self._keyless = self.ends.index(min(self.ends))

    def records(self, outbox: Outbox) -> DataFrame:
        """Return the messages with ``partition_no`` and ``log_offset`` assigned."""
        return self._in_order(outbox) if outbox.order else self._as_they_lie(outbox)

    def _in_order(self, outbox: Outbox) -> DataFrame:
        partition = self._partition(outbox.rows, outbox.key)
        hot_key_threshold = _SMALL_TASKS_PER_BUSY_KEY * self._min_per_task
        assignment = TaskAssignment(
            outbox, self._min_per_task, hot_key_threshold, partition, len(self.ends)
        )
        records = self._numbered(
            self._in_partitions(outbox.encode(assignment.ordinary())), assignment.counts
        )
        if not assignment.has_busy:
            return records
        hot_key_df = self._in_ranges(
            assignment.busy(), partition, outbox.key, *outbox.order, COPY_COLUMN
        )
        messages = self._in_partitions(outbox.encode(hot_key_df.drop(COPY_COLUMN)))
        return records.unionByName(self._numbered(messages, _count_messages(messages)))

    def _as_they_lie(self, outbox: Outbox) -> DataFrame:
        """Assign offsets without a shuffle, unless there are more than ``MAX_CELLS`` (task, partition) pairs."""
        encoded_df = outbox.encode(
            outbox.expand(self.enter_context(cached(outbox.rows)))
        )
        counts = _count_messages(messages := self._in_partitions(encoded_df))
        if len(counts) > MAX_CELLS:
            repartitioned_df = self._in_ranges(
                encoded_df,
                self._partition(encoded_df, "msg_key"),
                F.xxhash64("msg_value"),
            )
            counts = _count_messages(messages := self._in_partitions(repartitioned_df))
        return self._numbered(messages, counts)

    def _in_ranges(
        self, df: DataFrame, partition: Column, *order_by: Column | str
    ) -> DataFrame:
        """Range-partition, sort and cache the rows.

        A topic partition or key can then span tasks, with no more (task, partition) pairs than tasks plus partitions.
        """
        df = df.withColumn("_partition", partition)
        repartitioned_df = df.repartitionByRange(
            get_max_tasks(df.sparkSession), "_partition", *order_by
        )
        return self.enter_context(
            cached(
                repartitioned_df.sortWithinPartitions("_partition", *order_by).drop(
                    "_partition"
                )
            )
        )

    def _partition(self, df: DataFrame, key: str) -> Column:
        if "partition" in df.columns:
            return F.col("partition").cast("long")
        key_partition = (
            partition_for_key(key, len(self.ends)) if len(self.ends) > 1 else F.lit(0)
        )
        return F.coalesce(key_partition, F.lit(self._keyless)).cast("long")

    def _in_partitions(self, messages: DataFrame) -> DataFrame:
        """Add ``partition_no`` and ``_task``, and stably sort each task's messages by topic partition."""
        assigned_df = messages.withColumn(
            "partition_no", self._partition(messages, "msg_key")
        ).drop("partition")
        if len(self.ends) > 1:
            assigned_df = assigned_df.withColumn(
                "_place", F.monotonically_increasing_id()
            )
            assigned_df = assigned_df.sortWithinPartitions(
                "partition_no", "_place"
            ).drop("_place")
        return assigned_df.withColumn("_task", F.spark_partition_id().cast("long"))

    def _numbered(self, messages: DataFrame, counts: _MessageCounts) -> DataFrame:
        shifts, task_row_counts = [], {}
        for (task, partition), count in sorted(counts.items()):
            if not 0 <= partition < len(self.ends):
                raise ValueError(f"the topic has no partition {partition}")
            task_row_counts[task] = task_row_counts.get(task, 0) + count
            self.ends[partition] += count
            shifts.append(
                (
                    task,
                    partition,
                    task_row_counts[task],
                    self.ends[partition] - task_row_counts[task],
                )
            )
        shifts_df = broadcast_numbers(
            messages.sparkSession, shifts, "_task", "partition_no", "_end", "_shift"
        )
        indexed_df = messages.withColumn(
            "_place", F.monotonically_increasing_id() % _ROWS_PER_TASK
        )
        joined_df = indexed_df.join(shifts_df, ["_task", "partition_no"], "left")
        offset = F.expr(f"if(_place < _end, _place + _shift, {ROWS_CHANGED_ERROR_SQL})")
        return joined_df.select(*messages.columns, offset.alias("log_offset")).drop(
            "_task"
        )


def _count_messages(messages: DataFrame) -> _MessageCounts:
    """Count messages per (task, partition) pair, collecting at most ``MAX_CELLS + 1`` pairs."""
    count_rows = messages.groupBy("_task", "partition_no").count().take(MAX_CELLS + 1)
    return {(task, partition): count for task, partition, count in count_rows}
