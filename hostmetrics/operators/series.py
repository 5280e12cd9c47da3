"""Window functions that tolerate data skew.

``Window.partitionBy(key)`` sends all rows of a key to one task, and fixed time buckets don't help with a key that is
dense rather than long-lived, such as the default name shared by all unconfigured machines. A ``Series`` splits skewed
keys into slices and evaluates its windows per slice. State is carried between slices through a table with one summary
row per slice. Results don't depend on the slice boundaries.

Non-skewed keys are not split. If no key is skewed, the plan is a plain window: one shuffle and one sort.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostmetrics.operators.scans import Scan
from hostmetrics.operators.slicing import SKEWED_KEY, SLICE, Cuts
from hostmetrics.session import get_slice_rows
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint, new_scratch_path


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` (null is a valid key) and sorted by ``order`` within each group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool
    _rows: DataFrame
    # The same rows before the shuffle, including duplicates. Only available until a window column is added.
    _unshuffled: DataFrame | None
    _had_copies: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
        rows_per_slice: int | None = None,
    ) -> "Series":
        """Build a ``Series`` from a DataFrame, splitting skewed keys into slices.

        Args:
            df: read more than once, so it should be a scan or a checkpoint rather than an expensive plan.
            order: sort columns, which should be unique within a key except for exact duplicates.
            drop_copies: deduplicate on ``keys`` and ``order``, without an extra shuffle or sort.
            rows_per_slice: overrides the session's setting, for rows that are unusually wide.
        """
        cuts = Cuts.find(
            df, keys, order, rows_per_slice or get_slice_rows(df.sparkSession)
        )
        if cuts is not None:
            # distinct() deduplicates heavily repeated rows map-side, before they are shuffled.
            df = cuts.apply(
                checkpoint(df.distinct())
                if drop_copies and cuts.has_mass_copies
                else df
            )
        series = cls(
            tuple(keys),
            tuple(order),
            cuts is not None,
            df,
            df if cuts else None,
            drop_copies,
        )
        shuffled_df = df.repartition(*series._group)
        if drop_copies:
            window = series._window()
            is_first = F.row_number().over(window) == F.rank().over(window)
            shuffled_df = (
                shuffled_df.withColumn("_is_first", is_first)
                .where("_is_first")
                .drop("_is_first")
            )
        return replace(series, _rows=shuffled_df)

    @property
    def rows(self) -> DataFrame:
        """The rows, partitioned so that an aggregation by key does almost all of its work map-side."""
        return self._rows.drop(SKEWED_KEY, SLICE) if self.is_sliced else self._rows

    def with_columns(self, **columns: Column) -> "Series":
        return self._row_by_row(lambda df: df.withColumns(columns))

    def where(self, condition: Column | str) -> "Series":
        return self._row_by_row(lambda df: df.where(condition))

    def annotate(self, **scans: Scan) -> "Series":
        """Add one column per scan. Successive calls reuse the same shuffle."""
        local_columns = {
            name: scan.within(self._window(scan.backward))
            for name, scan in scans.items()
        }
        df = self._rows.withColumns(local_columns)
        if self.is_sliced:
            carry_df = self.long_series()._carried(scans)
            same_slice = (F.col(SLICE) == F.col("_carried_slice")) & (
                F.struct(*self.keys) == F.col("_carried_keys")
            )
            combined = {
                name: scan.combine(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
            df = df.join(broadcast_if_small(carry_df), same_slice, "left")
            df = df.withColumns(combined).drop(*carry_df.columns)
        return replace(self, _rows=df, _unshuffled=None)

    def short_series(self) -> DataFrame:
        """Return the rows of non-skewed keys, with each series contiguous and sorted within one partition."""
        unsliced = self.where(f"{SKEWED_KEY} IS NULL") if self.is_sliced else self
        return unsliced._rows.sortWithinPartitions(*self._group, *self.order).drop(
            SKEWED_KEY, SLICE
        )

    def long_series(self) -> "Series":
        """Return the series of skewed keys. Requires ``is_sliced``."""
        return self.where(f"{SKEWED_KEY} IS NOT NULL")

    def waves(self) -> Iterator[DataFrame]:
        """Yield all rows in batches that preserve the order of every series when processed sequentially.

        A batch contains at most one slice of each series, sorted within a single partition.
        """
        yield self.short_series()
        if not self.is_sliced:
            return
        spark = self._rows.sparkSession
        scratch_path = new_scratch_path(spark, "waves")
        skewed_df = (
            self.long_series()._rows.drop(SKEWED_KEY).withColumnRenamed(SLICE, "wave")
        )
        skewed_df.write.partitionBy("wave").parquet(scratch_path)
        staged_df = spark.read.schema(skewed_df.schema).parquet(scratch_path)
        for batch_index in range(staged_df.select(F.max("wave")).first()[0] + 1):
            batch_df = staged_df.where(F.col("wave") == batch_index).drop("wave")
            yield batch_df.repartition(*self.keys).sortWithinPartitions(
                *self.keys, *self.order
            )

    @property
    def _group(self) -> tuple[str, ...]:
        return (*self.keys, SKEWED_KEY, SLICE) if self.is_sliced else self.keys

    def _window(self, backward: bool = False) -> WindowSpec:
        return _ordered_window(self._group, self.order, backward)

    def _row_by_row(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        unshuffled_df = (
            None if self._unshuffled is None else transform(self._unshuffled)
        )
        return replace(self, _rows=transform(self._rows), _unshuffled=unshuffled_df)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice from the rest of its series: at most two rows per cut point."""
        # Summaries are aggregates, so use the unshuffled rows where possible: only partial aggregates are shuffled.
        needs_dedup = self._had_copies and not all(
            scan.ignores_copies for scan in scans.values()
        )
        df = self._rows if self._unshuffled is None or needs_dedup else self._unshuffled
        contributions = df.select(
            *self._group,
            F.struct(*self.order).alias("_place"),
            *(
                scan.contribution(self._window(scan.backward)).alias(name)
                for name, scan in scans.items()
            ),
        )
        summaries = contributions.groupBy(*self._group).agg(
            *(
                scan.summarize(F.col(name), F.col("_place")).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_columns = (
            scan.carry(
                F.col(name), _ordered_window(self.keys, [SLICE], scan.backward)
            ).alias(name)
            for name, scan in scans.items()
        )
        return checkpoint(
            summaries.select(
                F.struct(*self.keys).alias("_carried_keys"),
                F.col(SLICE).alias("_carried_slice"),
                F.struct(*carry_columns).alias("_carried"),
            )
        )


def _ordered_window(
    partition_keys: Sequence[str], order: Sequence[str], backward: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy(
        *(map(F.desc, order) if backward else order)
    )
