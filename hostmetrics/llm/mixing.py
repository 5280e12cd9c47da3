"""Resample sources to target sizes using entropy balancing (Hainmueller, 2012).

Find the per-document sampling rates that meet each source's target word count while minimizing relative entropy to
sampling every document once. The rates have the form ``min(max_copies, exp(tilt * size))`` with one multiplier per
source, so rates deviate further from 1 for longer documents. The multipliers minimize a convex dual whose gradient is
the sampled word count minus the target. Its Hessian is diagonal, so Newton's method runs in Spark for all sources at
once, on cells that group documents by ``(source, size)``. The rates are then rounded to integer copy counts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.llm.corpus import document_key, deduplicate_documents
from hostmetrics.operators.scans import running_count
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import materialize

_SIZE_COLUMNS = ("key", "doc_id", "source", "size")
_DOCUMENTS_PER_BUCKET = 200
_STEPS_PER_PASS = 6
_MAX_PASSES = 20
_CONVERGENCE_CONDITION = "abs(gradient) <= 0.01 + target * 1e-12"


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``source`` and ``size`` (word count, split on ASCII whitespace) per document."""
    word_count = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
        .cast("long")
        .alias("size")
    )
    return materialize(
        deduplicate_documents(docs).select(
            document_key().alias("key"), "doc_id", "source", word_count
        )
    )


def assign_weights_round_robin(
    sizes_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources_df = materialize(sizes_df.select("source").distinct()).selectExpr(
        "*", "true AS all", "isnull(source) AS is_null"
    )
    numbered_df = (
        Series.of(sources_df, ["all"], ["is_null", "source"])
        .annotate(turn=running_count())
        .rows
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("turn") - 1) % len(weights)
    ]
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    sizes_df: DataFrame, weights_df: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute how many copies of each document in ``sizes_df`` to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to ``weight``. Each target
    is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources. Adds
    ``source_size``, ``target``, ``rate``, ``copies`` (the rate rounded up or down) and ``taken`` (word count across
    all copies). The plan is deterministic.

    A null source is treated as a regular source. Sources without a positive weight get a target of 0, and duplicate
    weights for a source are summed. Null or empty texts use no budget and are included once. Documents are never
    split, so a source can miss its target by half the size of its longest document. Ties between documents are broken
    by a hash of their key. Rows with the same id count as one document (see ``deduplicate_documents``). Other columns
    are ignored, and empty input produces empty output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget can't be negative, and at least one copy must be allowed"
        )
    cells = materialize(
        sizes_df.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    targets_df = _compute_source_targets(cells, weights_df, budget, max_copies)
    rates_df = _solve_sampling_rates(
        _join_null_safe(cells, targets_df, "source"), max_copies
    )
    rounded_df = rates_df.groupBy("source").applyInArrow(
        _round_source_counts, f"{rates_df.schema.toDDL()}, rounded_up long"
    )
    joined_df = _join_null_safe(
        sizes_df.select(*_SIZE_COLUMNS), materialize(rounded_df), "source", "size"
    )
    plan_df = joined_df.select(
        *_SIZE_COLUMNS,
        "source_size",
        "target",
        "rate",
        _build_copies_column().alias("copies"),
    )
    return plan_df.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document according to its planned ``copies``, preserving all columns."""
    keyed_df = deduplicate_documents(docs).select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    sampled_df = keyed_df.join(
        plan_df.where("copies > 0").select("key", "copies").hint("shuffle_hash"), "key"
    )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> DataFrame:
    key_aliases = {key: f"other_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), join_conditions).drop(
        *key_aliases.values()
    )


def _compute_source_targets(
    cells: DataFrame, weights_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    word_counts_df = cells.selectExpr(
        "source", "size * documents AS words", "0D AS weight"
    )
    clamped_weights_df = weights_df.selectExpr(
        "source", "0L AS words", "greatest(double(weight), 0D) AS weight"
    )
    source_aggs = F.sum("words").alias("source_size"), F.sum("weight").alias("weight")
    sources_df = materialize(
        word_counts_df.union(clamped_weights_df).groupBy("source").agg(*source_aggs)
    )
    capacity = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * level
        total_aggs = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            total or 0 for total in sources_df.agg(*total_aggs).first()
        )
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.select(
                "source",
                "source_size",
                F.least(capacity, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _solve_sampling_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add each cell's sampling ``rate``. Sources with a capped or zero target are initialized at their solution."""
    initial_tilt = f"CASE WHEN target >= {max_copies} * source_size THEN 1e3 WHEN target = 0 THEN -1e3 ELSE 0D END"
    state_df = cells.selectExpr(
        "*",
        f"{initial_tilt} AS tilt",
        "double('-inf') AS too_low",
        "double('inf') AS too_high",
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            state_df = _newton_step(state_df, max_copies)
        state_df = materialize(
            state_df.withColumn(
                "rate", F.expr(f"least(exp(tilt * size), {max_copies})")
            )
        )
        if state_df.where(f"NOT {_CONVERGENCE_CONDITION}").isEmpty():
            return state_df.select(*cells.columns, "rate")
    raise RuntimeError(
        f"the mix did not balance within {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def _newton_step(state_df: DataFrame, max_copies: int) -> DataFrame:
    """Apply one Newton step, falling back to bisection if it would leave the interval that brackets the solution."""
    source_window = "OVER (PARTITION BY source ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    rate = "exp(tilt * size)"
    word_count = "double(size) * documents"
    gradient = (
        f"sum({word_count} * least({rate}, {max_copies})) {source_window} - target"
    )
    curvature = f"sum(if({rate} <= {max_copies}, {word_count} * size * {rate}, 0)) {source_window}"
    state_df = state_df.withColumns(
        {"gradient": F.expr(gradient), "curvature": F.expr(curvature)}
    )
    state_df = state_df.withColumns(
        {
            "too_low": F.expr("if(gradient < 0, tilt, too_low)"),
            "too_high": F.expr("if(gradient > 0, tilt, too_high)"),
            "proposal": F.expr("tilt - try_divide(gradient, curvature)"),
        }
    )
    next_tilt = f"""CASE WHEN {_CONVERGENCE_CONDITION} THEN tilt
                    WHEN too_low < proposal AND proposal < too_high THEN proposal
                    ELSE (too_low + too_high) / 2 END"""
    return state_df.withColumn("tilt", F.expr(next_tilt))


def _round_source_counts(cells: pa.Table) -> pa.Table:
    """Compute how many documents to round up in each cell. Shorter documents offset the rounding error of longer ones.

    A source has one cell per distinct size, so the cell count is bounded by the size of its longest document.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes = cells["size"].to_numpy()
    fractions = cells["rate"].to_numpy() % 1
    eligible_counts = cells["documents"].to_numpy() * (fractions > 0)
    word_counts = sizes * eligible_counts
    remaining_words = word_counts @ fractions
    rounded_up = np.zeros(len(cells), np.int64)
    suffix_capacity = word_counts.sum() - word_counts.cumsum()
    suffix_expected = remaining_words - (word_counts * fractions).cumsum()
    for i in np.flatnonzero(eligible_counts):
        # Stay as close to the sampling rate as possible while later cells can still absorb the residual.
        ideal_counts = (
            remaining_words - np.array([suffix_expected[i], 0, suffix_capacity[i]])
        ) / sizes[i]
        candidate_counts = np.concatenate(
            [np.floor(ideal_counts), np.ceil(ideal_counts)]
        ).clip(0, eligible_counts[i])
        residuals = remaining_words - candidate_counts * sizes[i]
        unrecoverable_errors = abs(
            residuals - residuals.clip(0, suffix_capacity[i])
        ).round()
        best_index = np.lexsort(
            [abs(candidate_counts - ideal_counts[0]), unrecoverable_errors]
        )[0]
        rounded_up[i], remaining_words = (
            candidate_counts[best_index],
            residuals[best_index],
        )
    return cells.append_column("rounded_up", pa.array(rounded_up))


def _build_copies_column() -> Column:
    """Round each document's rate to a copy count. Large cells are split into buckets that each round up their share."""
    doc_count = F.col("documents")
    key_hash = F.xxhash64("key")
    bucket = F.xxhash64(
        "source", "size", F.pmod(key_hash, F.ceil(doc_count / _DOCUMENTS_PER_BUCKET))
    )
    bucket_window = Window.partitionBy(bucket).orderBy(key_hash, "key")
    bucket_size = F.count("*").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Round fractional shares up or down by the bucket hash, so that rounding errors cancel out across buckets.
    rounds_up = F.row_number().over(bucket_window) * doc_count <= F.col(
        "rounded_up"
    ) * bucket_size + F.pmod(bucket, doc_count)
    return F.floor("rate") + rounds_up.cast("long")
