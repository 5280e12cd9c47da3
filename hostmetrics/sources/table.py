"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway, and the job cannot read the data it replaces. A ``Table``
writes every change to a new directory and then commits a small manifest that lists the active directories::

    <path>/versions/0000000007.json
    <path>/data/<write>/period=20150/part-*.parquet

Incomplete writes are never visible, and readers keep the snapshot they started with. A table supports one writer at a
time, although ``Upkeep`` may run concurrently.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hostmetrics.functions.times import (
    HOUR,
    MICROSECOND,
    bucket_number,
    datetime_to_bucket_number,
    timestamp_ntz_literal,
)
from hostmetrics.session import period_hours
from hostmetrics.sources.folders import SharedPath

# Index of a time partition. None is used for null timestamps and for all rows of an unpartitioned table.
Period = int | None

# Reduces rows to an equivalent, smaller set, for example by merging partial sums into totals.
Combiner = Callable[[DataFrame], DataFrame]

FOLDERS_PER_MERGE = 8

_VERSION_FILE = "{:010d}.json"
PERIOD_COLUMN = "period"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    time_column: str | None
    period_hours: int
    number: int = 0
    schema: dict | None = None
    folders: dict[str, Period] = field(default_factory=dict)
    last_written: list[str] = field(default_factory=list)
    last_batch: str | None = None
    times_merged: dict[str, int] = field(default_factory=dict)
    # Incremented by commits that change data, but not by compaction.
    edition: int = 0


class Table:
    """A versioned table, optionally partitioned into periods of ``time_column``.

    The values of a bigint column are used directly as period numbers. An existing table keeps the partitioning that it
    was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        default_hours: int = 24,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        table_dir = SharedPath(spark, self.path)
        self._versions = table_dir / "versions"
        self._version = _Version(time_column, period_hours(spark, default_hours))
        self._unpublished: SharedPath | None = None
        if table_dir.is_folder():
            self._version = self._latest()

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def periods(self) -> set[Period]:
        """The periods that contain data."""
        return set(self._version.folders.values())

    @property
    def period_length(self) -> timedelta:
        return self._version.period_hours * HOUR

    def period_at(self, timestamp: datetime) -> int:
        return datetime_to_bucket_number(timestamp, self.period_length)

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Return the distinct periods of the rows in ``df``."""
        if self._version.time_column is None:
            return set() if df.isEmpty() else {None}
        return {
            period for (period,) in df.select(self._period(df)).distinct().collect()
        }

    def periods_between(self, df: DataFrame, start: Column, end: Column) -> set[Period]:
        """Return the table's periods that overlap the ``start`` to ``end`` range of any row in ``df``."""
        ranges = self.period_ranges(df, start, end)
        return {
            period
            for period in self.periods - {None}
            if any(first <= period <= last for first, last in ranges)
        }

    def period_ranges(
        self, df: DataFrame, start: Column, end: Column
    ) -> list[tuple[int, int]]:
        """Return the distinct (start period, end period) pairs in ``df``."""
        return (
            df.select(
                *(bucket_number(bound, self.period_length) for bound in (start, end))
            )
            .distinct()
            .collect()
        )

    def has_applied(self, batch: str) -> bool:
        """Return whether this micro-batch is already committed. A stream only ever replays its latest batch."""
        return self._version.last_batch == batch

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given periods."""
        return self._read(self._folders(self.periods if periods is None else periods))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the current rows in ``[start, end)``, pruning partitions outside that range."""
        time_col = F.col(self._version.time_column)
        periods = range(self.period_at(start), self.period_at(end - MICROSECOND) + 1)
        df = self.read(
            {period for period in self.periods - {None} if period in periods}
        )
        return df.where(
            (time_col >= timestamp_ntz_literal(start))
            & (time_col < timestamp_ntz_literal(end))
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._read(self._version.last_written)

    def append(
        self, df: DataFrame, batch: str | None = None, combine: Combiner | None = None
    ) -> "Table":
        """Append rows. ``combine`` is applied whenever earlier appends are compacted."""
        return self.replace((), df, batch, combine)

    def overwrite(self, df: DataFrame) -> "Table":
        return self.replace(self.periods, df)

    def overwrite_periods(self, df: DataFrame) -> "Table":
        """Overwrite only the periods present in ``df`` (dynamic partition overwrite)."""
        added_folders = self._write(df)
        return self._publish(
            self._folders(set(added_folders.values())), added_folders, df.schema
        )

    def replace(
        self,
        periods: Collection[Period],
        df: DataFrame,
        batch: str | None = None,
        combine: Combiner | None = None,
    ) -> "Table":
        """Atomically drop the given periods and add the rows of ``df``, which may belong to any period.

        Does nothing if ``batch`` is already committed.
        """
        if batch is not None and self.has_applied(batch):
            return self
        self._compact(self.periods - set(periods), combine)
        return self._publish(
            self._folders(periods),
            self._write(df, arrange=batch is not None),
            df.schema,
            batch,
        )

    def retired_folders(self, keep_versions: int = 1) -> list[str]:
        """Return directories that the latest ``keep_versions`` versions don't reference, which the owner may delete."""
        versions = sorted(self._published())
        referenced = (
            self._load(versions[-keep_versions:][0]).folders if versions else {}
        )
        candidates = (
            folder
            for number in versions[:-keep_versions]
            for folder in self._load(number).last_written
        )
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _compact(self, periods: Collection[Period], combine: Combiner | None) -> None:
        """Merge only directories at the same compaction level, so that n appends rewrite a row about log(n) times."""
        folder_groups = defaultdict(list)
        eligible_by_level = defaultdict(list)
        for folder in self._folders(periods):
            folder_groups[
                self._version.folders[folder], self._version.times_merged.get(folder, 0)
            ].append(folder)
        for (_, level), folders in folder_groups.items():
            if len(folders) >= FOLDERS_PER_MERGE:
                eligible_by_level[level] += folders
        for level, folders in eligible_by_level.items():
            df = combine(self._read(folders)) if combine else self._read(folders)
            # A concurrent Upkeep run may already have compacted these directories.
            with suppress(FileExistsError):
                self._publish(
                    folders,
                    self._write(df, arrange=True),
                    df.schema,
                    times_merged=level + 1,
                )

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._version.schema)

    def _folders(self, periods: Collection[Period]) -> list[str]:
        return [
            folder
            for folder, period in self._version.folders.items()
            if period in periods
        ]

    def _period(self, df: DataFrame) -> Column:
        name = self._version.time_column
        return (
            F.col(name)
            if df.schema[name].dataType == LongType()
            else bucket_number(name, self.period_length)
        )

    def _version_file(self, number: int) -> SharedPath:
        return self._versions / _VERSION_FILE.format(number)

    def _published(self) -> dict[int, float]:
        """Return the commit time of each retained version, keyed by version number."""
        mtimes = self._versions.change_times()
        return {
            int(name.removesuffix(".json")): mtime
            for name, mtime in mtimes.items()
            if name.endswith(".json")
        }

    def _load(self, number: int) -> _Version:
        return _Version(**json.loads(self._version_file(number).read_text()))

    def _latest(self) -> _Version:
        number = self._versions.last_number(_VERSION_FILE)
        return self._load(number) if number > self._version.number else self._version

    def _read(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(
        self, df: DataFrame, arrange: bool = False, **options: int
    ) -> dict[str, Period]:
        """Stage data files. ``arrange`` adds a shuffle to write a few evenly sized files per period, not one per task."""
        folder = f"data/{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        self._unpublished = SharedPath(self.spark, output_path)
        if self._version.time_column is None:
            df.write.parquet(output_path)
            return {folder: None}
        df = (
            df
            if PERIOD_COLUMN in df.columns
            else df.withColumn(PERIOD_COLUMN, self._period(df))
        )
        df = df.hint("rebalance", PERIOD_COLUMN) if arrange else df
        df.write.options(**options).partitionBy(PERIOD_COLUMN).parquet(output_path)
        values = [
            name.partition("=")[2] for name in self._unpublished.names() if "=" in name
        ]
        return {
            f"{folder}/{PERIOD_COLUMN}={value}": (
                None if value == _NULL_PARTITION else int(value)
            )
            for value in values
        }

    def _publish(
        self,
        removed_folders: list[str],
        added_folders: dict[str, Period],
        schema: StructType,
        batch: str | None = None,
        times_merged: int = 0,
    ) -> "Table":
        while True:
            base = self._latest()
            if base.edition != self._version.edition or not base.folders.keys() >= set(
                removed_folders
            ):
                raise FileExistsError(
                    f"another job has changed the table at {self.path} meanwhile"
                )
            retained_folders = dict(base.folders)
            compaction_levels = dict(base.times_merged)
            for folder in removed_folders:
                del retained_folders[folder]
                compaction_levels.pop(folder, None)
            if retained_folders and _column_signatures(schema) != _column_signatures(
                self._schema
            ):
                raise ValueError(
                    f"rows with the columns {schema.names} don't fit the table at {self.path}"
                )
            version = replace(
                base,
                number=base.number + 1,
                schema=schema.jsonValue(),
                folders={**retained_folders, **added_folders},
                last_written=list(added_folders),
                last_batch=batch or base.last_batch,
                times_merged={
                    **compaction_levels,
                    **dict.fromkeys(
                        added_folders if times_merged else (), times_merged
                    ),
                },
                edition=base.edition + (not times_merged),
            )
            with suppress(FileExistsError):
                self._version_file(version.number).create_text(
                    json.dumps(asdict(version))
                )
                self._unpublished.note_as_own()
                self._version = version
                return self


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}
