"""Distribute messages across tasks while preserving per-key order.

Ordering only matters within a key, so no global sort is needed. Keys are hashed into buckets, and the bucket counts
are enough to plan a send: the number of tasks, a balanced assignment of buckets to tasks, the message count per task,
and whether any hot key is too large for a single task.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A transformation that preserves row order and partitioning.
Transform = Callable[[DataFrame], DataFrame]

# Tiebreaker column that distinguishes the messages of a hot key, even if they are exact duplicates.
COPY_COLUMN = "_copy"
# Caps the task count so the counts that the driver collects and broadcasts stay within tens of megabytes.
MAX_TASKS = 50_000
# Fails a send that would otherwise lose messages or assign duplicate offsets.
ROWS_CHANGED_ERROR_SQL = "raise_error('the rows changed after they had been counted')"

_BUCKETS_PER_TASK = 16
_HOT_KEY_MARKER = -1


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Outbox:
    """Rows to publish as messages. Rows are shuffled before encoding because messages are several times larger.

    Attributes:
        key: the message key column, or the ``partition`` column.
        order: columns of the expanded rows that order the messages within a key. If empty, there is no shuffle.
        expand: expands each row into one row per message, preserving the key.
        encode: serializes each expanded row into a message.
    """

    rows: DataFrame
    key: str = "msg_key"
    order: Sequence[str] = ()
    expand: Transform = unchanged
    encode: Transform = unchanged


class TaskAssignment:
    """Assign the messages of an outbox to tasks, based on a single counting pass.

    Attributes:
        counts: the number of ``ordinary`` messages per (task, partition) pair.
        has_busy: whether any bucket is hot, i.e. exceeds both an even per-task share and ``min_hot_bucket_size``.
    """

    def __init__(
        self,
        outbox: Outbox,
        min_per_task: int,
        min_hot_bucket_size: int,
        partition: Column,
        partitions: int,
    ):
        self._outbox = outbox
        max_tasks = get_max_tasks(outbox.rows.sparkSession)
        buckets_per_partition = math.ceil(max_tasks * _BUCKETS_PER_TASK / partitions)
        bucket_expr = partition * buckets_per_partition + F.pmod(
            F.xxhash64(outbox.key), F.lit(buckets_per_partition)
        )
        bucket_sizes = dict(
            outbox.expand(outbox.rows).groupBy(bucket_expr).count().collect()
        )
        hot_threshold = max(sum(bucket_sizes.values()) / max_tasks, min_hot_bucket_size)
        regular_sizes = {
            bucket: size
            for bucket, size in sorted(bucket_sizes.items())
            if size <= hot_threshold
        }
        self.has_busy = len(regular_sizes) < len(bucket_sizes)

        total_count = sum(regular_sizes.values())
        assigned_count = 0
        self._tasks = min(total_count // min_per_task + 1, max_tasks)
        self.counts = Counter()
        assignments = [
            (bucket, _HOT_KEY_MARKER) for bucket in bucket_sizes.keys() - regular_sizes
        ]
        for bucket, size in regular_sizes.items():
            # Assign each bucket to the task whose range contains the bucket's midpoint.
            task = (assigned_count + size // 2) * self._tasks // total_count
            assignments.append((bucket, task))
            self.counts[task, bucket // buckets_per_partition] += size
            assigned_count += size
        lookup_df = broadcast_numbers(
            outbox.rows.sparkSession, assignments, "_lane", "_seat"
        )
        assigned_df = (
            outbox.rows.withColumn("_lane", bucket_expr)
            .join(lookup_df, "_lane", "left")
            .drop("_lane")
        )
        self._seated = assigned_df.withColumn(
            "_seat", F.expr(f"int(coalesce(_seat, {ROWS_CHANGED_ERROR_SQL}))")
        )

    def ordinary(self) -> DataFrame:
        """Return the expanded rows of all non-hot buckets, with each key's rows sorted within a single task."""
        outbox = self._outbox
        partitioned_df = (
            self._seated.where(F.col("_seat") != _HOT_KEY_MARKER)
            .repartitionById(self._tasks, "_seat")
            .drop("_seat")
        )
        return outbox.expand(partitioned_df).sortWithinPartitions(
            outbox.key, *outbox.order
        )

    def busy(self) -> DataFrame:
        """Return the hot buckets' expanded rows, unshuffled. A unique ``COPY_COLUMN`` lets even duplicates be split."""
        hot_df = self._seated.where(F.col("_seat") == _HOT_KEY_MARKER).drop("_seat")
        # Sort within partitions so that a retried task assigns the same ID to each row.
        expanded_df = self._outbox.expand(hot_df.sortWithinPartitions(*hot_df.columns))
        return expanded_df.withColumn(COPY_COLUMN, F.monotonically_increasing_id())


def get_max_tasks(spark: SparkSession) -> int:
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_TASKS)


def broadcast_numbers(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *column_names: str
) -> DataFrame:
    """Build a DataFrame for a broadcast join from a bounded, driver-side list of integer tuples."""
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
