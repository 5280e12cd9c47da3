"""Salted join for skewed keys when neither side is small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on ``join_keys``, salted by a hash of ``spread_by`` to spread hot keys across partitions.

    ``df`` is read twice. Each lookup row is replicated only for the salts that occur with its key, so rare keys need
    few copies.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(num_partitions)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df.hint("shuffle_hash"), list(join_keys))
    )
    return salted_df.join(
        salted_lookup_df.hint("shuffle_hash"), [*join_keys, "_salt"]
    ).drop("_salt")
