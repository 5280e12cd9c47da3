"""Compact the metric archive into a few sorted files per day, allowing concurrent reads and appends.

Appending every minute spreads each server's readings across thousands of small files. Sorted files compress better,
and their statistics let a query for one server skip nearly all of them.
"""

import math
from datetime import timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS
from hostmetrics.operators.slicing import SLICE, Cuts
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint
from hostmetrics.sources.table import PERIOD_COLUMN, Table
from hostmetrics.sources.upkeep import Upkeep

FILE_ROWS = 500_000
FILE_ORDER = (*SERIES_KEYS, *READING_ORDER)

# This sample size keeps each file within about 5% of its target size.
_SAMPLES_PER_FILE = 512


def compact_archive(
    spark: SparkSession,
    path: str,
    file_rows: int = FILE_ROWS,
    grace: timedelta = DAY,
    days_per_step: int = 16,
) -> list[str]:
    """Rewrite daily partitions that have new rows, and vacuum files that have been unused for ``grace``.

    A day with n rows becomes ceil(n / file_rows) files of roughly equal size, each with at most twice ``file_rows``.
    Rows are sorted by ``FILE_ORDER`` within and across those files. Each step commits atomically, so an interrupted run
    loses one step's work but no data. Returns the expired paths left for the owner to handle (see ``Upkeep.reclaim``).
    """
    if file_rows < 1:
        raise ValueError(f"a file must hold at least one row, not {file_rows}")
    archive = Upkeep(spark, path)
    if not archive.exists:
        raise FileNotFoundError(f"no table at {path}")
    days = sorted(archive.untidy_periods - {None})
    repartition_and_sort = partial(_in_sorted_files, file_rows)
    for start in range(0, len(days), days_per_step):
        archive.lay_out(
            days[start : start + days_per_step],
            repartition_and_sort,
            maxRecordsPerFile=2 * file_rows,
        )
    return archive.reclaim(grace)


def with_file_positions(archive: Table) -> DataFrame:
    """Return each row with its ``reading_day``, its ``file_no`` within that day and its ``row_no`` within that file."""
    rows = archive.read().selectExpr(
        "*",
        "date(published_at) AS reading_day",
        "_metadata.file_path AS file",
        "_metadata.row_index + 1 AS row_no",
    )
    partition_id = F.regexp_extract("file", r"/part-(\d+)[^/]*\z", 1).cast("long")
    file_no = (
        F.row_number()
        .over(Window.partitionBy("reading_day").orderBy(partition_id, "file"))
        .cast("long")
    )
    files = checkpoint(
        rows.select("reading_day", "file")
        .distinct()
        .select("file", file_no.alias("file_no"))
    )
    return rows.join(broadcast_if_small(files), "file").selectExpr(
        "* EXCEPT (file, row_no)", "row_no"
    )


def _in_sorted_files(file_rows: int, rows: DataFrame) -> DataFrame:
    """Shuffle once into one sorted partition per output file. Hot keys and heavily duplicated rows can span files."""
    file_counts = {
        day: math.ceil(size / file_rows)
        for day, size in sorted(rows.groupBy(PERIOD_COLUMN).count().collect())
    }
    partition_id = _lookup_by_day(
        dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    )
    sliced = rows
    if max(file_counts.values()) > 1:
        with_ids = rows.withColumn("copy", F.monotonically_increasing_id())
        bounds = Cuts.into(
            with_ids,
            [PERIOD_COLUMN],
            [*FILE_ORDER, "copy"],
            _lookup_by_day(file_counts),
            _SAMPLES_PER_FILE / file_rows,
        )
        sliced = bounds.apply(with_ids)
        partition_id = partition_id + F.coalesce(SLICE, F.lit(0))
    partitioned = sliced.select(
        *rows.columns, partition_id.alias("task")
    ).repartitionById(sum(file_counts.values()), "task")
    return partitioned.drop("task").sortWithinPartitions(PERIOD_COLUMN, *FILE_ORDER)


def _lookup_by_day(mapping: dict[int, int]) -> Column:
    return F.map_from_arrays(
        F.lit(list(mapping)).cast("array<long>"), F.lit(list(mapping.values()))
    )[F.col(PERIOD_COLUMN)]
