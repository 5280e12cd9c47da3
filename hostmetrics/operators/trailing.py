"""Aggregates over trailing time windows, computed in linear time regardless of series density."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hostmetrics.functions.times import MICROSECOND, bucket_number, epoch_micros
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.scans import SUM, Reducer, running
from hostmetrics.operators.series import Series
from hostmetrics.session import get_slice_rows
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint, materialize

# The row count per span above which a series is dense, and the sample size per span used to estimate it.
_ROWS_PER_SPAN = 2048
_SAMPLES_PER_SPAN = 16

# Sparse series are windowed in chunks of this many spans.
_SPANS_PER_CHUNK = 24


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate of ``column`` over the interval ``(t - span, t]``, where ``t`` is the current row's timestamp."""

    reducer: Reducer
    column: str
    span: timedelta


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_col: str,
    aggregates: Mapping[str, TrailingAggregate],
    wanted: Column | None = None,
) -> DataFrame:
    """Return the distinct rows matching ``wanted``, with each aggregate computed over all distinct rows of the key.

    Rows with the same ``id_col`` are duplicates, and rows with the same timestamp get the same results. Keys,
    timestamps and ids must not be null, and summed values must be finite. ``df`` is read more than once.

    Spark recomputes the aggregate for every range frame. That is fastest for a series with one reading per minute but
    quadratic for a dense one, so dense series use block-wise running aggregates instead.
    """
    df = df.withColumn("_wanted", F.lit(True) if wanted is None else wanted)
    max_span = max(agg.span for agg in aggregates.values())
    dense_keys = _dense_keys(df, keys, ts_col, max_span)
    if dense_keys is None:
        return _aggregate_by_range_frames(df, keys, ts_col, id_col, aggregates)
    sparse = _aggregate_by_range_frames(
        df.join(dense_keys, list(keys), "left_anti"), keys, ts_col, id_col, aggregates
    )
    dense = _aggregate_by_running_blocks(
        df.join(dense_keys, list(keys), "left_semi"), keys, ts_col, id_col, aggregates
    )
    return sparse.unionByName(dense)


def _dense_keys(
    df: DataFrame, keys: Sequence[str], ts_col: str, span: timedelta
) -> DataFrame | None:
    """Estimate the dense keys from a sample. Misclassifying a key affects performance, not correctness."""
    rows_per_span = min(
        _ROWS_PER_SPAN, math.ceil(get_slice_rows(df.sparkSession) / _SPANS_PER_CHUNK)
    )
    samples_per_span = min(_SAMPLES_PER_SPAN, rows_per_span)
    sample_df = df.select(*keys, ts_col).sample(
        fraction=samples_per_span / rows_per_span, seed=0
    )
    dense_df = (
        sample_df.groupBy(*keys, bucket_number(ts_col, span))
        .count()
        .where(F.col("count") > samples_per_span)
    )
    dense_keys = checkpoint(dense_df.select(*keys).distinct())
    return None if dense_keys.isEmpty() else broadcast_if_small(dense_keys)


def _aggregate_by_range_frames(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_col: str,
    aggregates: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Evaluate range frames per key and time chunk. Rows near the end of a chunk are replicated into the next one."""
    max_span = max(agg.span for agg in aggregates.values())
    width = max_span * _SPANS_PER_CHUNK
    chunk_id = bucket_number(ts_col, width)
    chunked = df.withColumn(
        "_chunk",
        F.explode(F.sequence(chunk_id, bucket_number(F.col(ts_col) + max_span, width))),
    )
    time_window = Window.partitionBy(*keys, "_chunk").orderBy("_micros")
    dedup_window = time_window.orderBy("_micros", id_col)
    agg_columns = {
        name: _aggregate_over_span(agg, time_window) for name, agg in aggregates.items()
    }
    return (
        chunked.withColumn("_micros", epoch_micros(ts_col))
        .withColumn(
            "_is_copy", F.row_number().over(dedup_window) > F.rank().over(dedup_window)
        )
        .where("NOT _is_copy")
        .withColumns(agg_columns)
        .where(F.col("_wanted") & (F.col("_chunk") == chunk_id))
        .drop("_wanted", "_chunk", "_micros", "_is_copy")
    )


def _aggregate_over_span(agg: TrailingAggregate, time_window: WindowSpec) -> Column:
    """Build the window expression for a trailing aggregate.

    Spark evaluates expanding frames incrementally, so a sum is cheapest as the difference of two cumulative sums.
    """
    span = agg.span // MICROSECOND
    value = agg.reducer.aggregate(agg.column)
    if agg.reducer is not SUM:
        return value.over(time_window.rangeBetween(1 - span, 0))
    cumulative, before_span = (
        time_window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -span)
    )
    has_values = F.count(agg.column).over(cumulative) > F.count(agg.column).over(
        before_span
    )
    return F.when(
        has_values,
        value.over(cumulative) - F.coalesce(value.over(before_span), F.lit(0)),
    )


def _aggregate_by_running_blocks(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_col: str,
    aggregates: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Split time into blocks of one span and compute each frame from one block's suffix and the next block's prefix.

    The prefix is a running aggregate up to the row's timestamp. The suffix is a backward running aggregate, read from a
    null-valued probe row inserted one span earlier. This is the van Herk/Gil-Werman algorithm for sliding extrema.
    """
    df = materialize(df.distinct())
    per_timestamp_df = materialize(
        df.groupBy(*keys, ts_col).agg(
            F.max("_wanted").alias("_wanted"),
            *(
                agg.reducer.aggregate(agg.column).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
    partials = None
    for span in sorted({agg.span for agg in aggregates.values()}):
        reducers = {
            name: agg.reducer for name, agg in aggregates.items() if agg.span == span
        }
        span_partials = _prefix_and_suffix_aggregates(
            per_timestamp_df, keys, ts_col, span, reducers
        )
        partials = (
            span_partials
            if partials is None
            else partials.unionByName(span_partials, allowMissingColumns=True)
        )
    totals = partials.groupBy(*keys, ts_col).agg(
        *(agg.reducer.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    selected_df = df.where("_wanted").drop("_wanted")
    joined_df = join_as_of(selected_df, materialize(totals), keys, ts_col, id_col)
    return joined_df.select(
        *selected_df.columns, *(f"entry.{name}" for name in aggregates)
    )


def _prefix_and_suffix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    span: timedelta,
    reducers: Mapping[str, Reducer],
) -> DataFrame:
    values = df.select(
        *keys,
        ts_col,
        "_wanted",
        *reducers,
        F.col(ts_col).alias("_at"),
        F.lit(False).alias("_is_probe"),
    )
    probes = df.where("_wanted").select(
        *keys,
        ts_col,
        "_wanted",
        (F.col(ts_col) - span).alias("_at"),
        F.lit(True).alias("_is_probe"),
    )
    points = values.unionByName(probes, allowMissingColumns=True).withColumn(
        "_block", bucket_number("_at", span)
    )
    blocks = Series.of(points, [*keys, "_block"], ["_at", "_is_probe"]).annotate(
        **{
            f"_head_{name}": running(reducer, name)
            for name, reducer in reducers.items()
        },
        **{
            f"_tail_{name}": running(reducer, name, backward=True)
            for name, reducer in reducers.items()
        },
    )
    return blocks.rows.where("_wanted").selectExpr(
        *keys,
        ts_col,
        *(f"if(_is_probe, _tail_{name}, _head_{name}) AS {name}" for name in reducers),
    )
