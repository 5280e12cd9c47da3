"""Range-partition the rows of skewed keys into consecutive slices of roughly equal size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.sources.scratch import broadcast_if_small, checkpoint

# Upper bound on the number of cut points, and therefore on the rows broadcast. Larger inputs get larger slices.
MAX_CUTS = 100_000

# Columns added by ``Cuts.apply``: the key hash and the slice index. Both are null for keys that are not split.
SKEWED_KEY = "_long_key"
SLICE = "_slice"

_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Cuts:
    """The cut points (slice boundaries) of skewed keys, numbered from 1 per key.

    Keys are identified by their hash. Hash collisions are harmless: the colliding keys share their cut points.

    Attributes:
        has_mass_copies: whether any sort key has more duplicates than fit in a slice. Such rows cannot be split.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_key: int
    has_mass_copies: bool

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int,
    ) -> "Cuts | None":
        """Estimate cut points from a random sample, in one pass over the rows. Return None if no key is skewed.

        The sample only affects partitioning; every row is still processed.
        """
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.sample(fraction=stride / rows_per_slice, seed=0)
        if len(sample_df.select().take(stride + 1)) <= stride:
            return None
        sample_df = checkpoint(sample_df.select(*_places(keys, order)))
        while (sample_size := sample_df.count()) > MAX_CUTS * stride:
            sample_df = checkpoint(
                sample_df.sample(
                    fraction=0.9 * MAX_CUTS * stride / sample_size, seed=sample_size
                )
            )
        window = Window.partitionBy("_cut_key").orderBy("_cut_place")
        table = checkpoint(
            sample_df.withColumns(
                {
                    "draw": F.row_number().over(window),
                    "first_equal": F.rank().over(window),
                }
            )
            .withColumn("_cut_number", F.expr(f"int(draw div {stride})"))
            .where(F.col("draw") == F.col("_cut_number") * stride)
        )
        max_cut, max_ties = table.selectExpr(
            "max(_cut_number)", "max(draw - first_equal)"
        ).first()
        return (
            cls(
                table.drop("draw", "first_equal"),
                keys,
                order,
                max_cut,
                max_ties >= stride,
            )
            if max_cut
            else None
        )

    @classmethod
    def into(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_slices: Column,
        fraction: float,
    ) -> "Cuts":
        """Estimate cut points that split each key into ``n_slices``. A larger sample ``fraction`` improves balance."""
        sample_df = df.where(n_slices > 1).sample(fraction=min(fraction, 1.0), seed=0)
        window = Window.partitionBy("_cut_key")
        ranks = {
            "draw": F.row_number().over(window.orderBy("_cut_place")),
            "draws": F.count("*").over(window),
        }
        table = checkpoint(
            sample_df.select(
                *_places(keys, order), n_slices.cast("long").alias("slices")
            )
            .withColumns(ranks)
            .where(
                "draw < draws AND draw * slices div draws > (draw - 1) * slices div draws"
            )
            .selectExpr(
                "_cut_key", "_cut_place", "int(draw * slices div draws) AS _cut_number"
            )
        )
        return cls(
            table,
            keys,
            order,
            table.selectExpr("coalesce(max(_cut_number), 0)").first()[0],
            False,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``SKEWED_KEY`` and ``SLICE``, the number of cut points before the row.

        Uses a binary search in which each step is a lookup in the same broadcast table, so no shuffle is needed.
        """
        skewed_keys = self.table.where("_cut_number = 1").select(
            F.col("_cut_key").alias(SKEWED_KEY)
        )
        df = df.join(
            F.broadcast(skewed_keys),
            F.xxhash64(*self.keys) == F.col(SKEWED_KEY),
            "left",
        )
        df = df.withColumn(SLICE, F.when(F.col(SKEWED_KEY).isNotNull(), 0))
        new_slice = F.when(
            F.col("_cut_place") < F.struct(*self.order), F.col("_cut_number")
        ).otherwise(F.col(SLICE))
        table = broadcast_if_small(self.table)
        for bit in reversed(range(self.most_per_key.bit_length())):
            join_condition = F.expr(
                f"_cut_key = {SKEWED_KEY} AND _cut_number = {SLICE} + {2**bit}"
            )
            joined_df = df.join(table, join_condition, "left")
            df = joined_df.withColumn(SLICE, new_slice).drop(*self.table.columns)
        return df


def _places(keys: Sequence[str], order: Sequence[str]) -> tuple[Column, Column]:
    return F.xxhash64(*keys).alias("_cut_key"), F.struct(*order).alias("_cut_place")
