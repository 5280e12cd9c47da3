"""Merge operations on a ``Table`` that rewrite only the affected time partitions (periods)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.sources.scratch import broadcast_if_small, checkpoint
from hostmetrics.sources.table import Table


def join_stored_rows(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Left join checkpointed ``df`` to the stored rows on ``key``, adding each match as a ``stored`` struct, or null.

    The table is first filtered to the incoming keys. If those are few enough to broadcast, it is scanned, not shuffled.
    """
    matched_df = stored_df.join(broadcast_if_small(df.select(key)), key, "left_semi")
    return df.join(
        matched_df.select(key, F.struct(*stored_df.columns).alias("stored")),
        key,
        "left",
    )


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of checkpointed ``df`` whose keys are not yet stored, using null-safe equality.

    The table is first filtered to the incoming keys, as in ``join_stored_rows``.
    """
    composite_key = F.struct(*keys)
    stored_keys, incoming_keys = (
        side.select(composite_key.alias("_identity")) for side in (stored_df, df)
    )
    matched_keys = stored_keys.join(
        broadcast_if_small(incoming_keys), "_identity", "left_semi"
    )
    return df.join(matched_keys, composite_key == F.col("_identity"), "left_anti")


def upsert(table: Table, changes_df: DataFrame) -> None:
    """Upsert rows from ``join_stored_rows``: each replaces its stored row, even in another period, or is inserted."""
    changes_df = checkpoint(changes_df)
    outdated_df = changes_df.where("stored IS NOT NULL").select("stored")
    periods = table.periods_of(outdated_df.select("stored.*"))
    merged_df = changes_df.drop("stored")
    if periods:
        stored_df = table.read(periods)
        is_outdated = F.struct(*stored_df.columns) == F.col("stored")
        merged_df = merged_df.unionByName(
            stored_df.join(broadcast_if_small(outdated_df), is_outdated, "left_anti")
        )
    table.replace(periods, merged_df)


def insert_missing(
    table: Table, df: DataFrame, keys: Sequence[str], overwrite: bool = False
) -> Table:
    """Insert rows whose keys are not yet in their period, so loads are idempotent. ``overwrite`` replaces the table."""
    if overwrite or not table.exists:
        return table.overwrite(df)
    df = checkpoint(df)
    return table.append(filter_new_rows(df, table.read(table.periods_of(df)), keys))


def replace_matching(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert rows by ``keys`` and return them. The keys must determine a row's period."""
    if not table.exists:
        return table.append(df).read()
    df = checkpoint(df)
    periods = table.periods_of(df)
    unchanged_df = table.read(periods).join(
        broadcast_if_small(df.select(*keys)), list(keys), "left_anti"
    )
    table.replace(periods, df.unionByName(unchanged_df))
    return df
