"""Moving averages, exponential smoothing, resampling and spike detection for usage series."""

import math
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import MICROSECOND, MINUTE, bucket_number, floor_time
from hostmetrics.operators.columns import with_column_once
from hostmetrics.operators.readings import SERIES_KEYS, archive_readings, reading_series
from hostmetrics.operators.scans import (
    MAX,
    SUM,
    following,
    previous,
    recent,
    run_start,
    running_count,
)
from hostmetrics.operators.trailing import TrailingAggregate, with_trailing_aggregates
from hostmetrics.sources.scratch import materialize

_READING_COLUMNS = ("trace_id", *SERIES_KEYS, "published_at")

# Dividing usage values by this and summing many of them stays well within the range of a double.
_MIN_DECAY_POWER = 1e-250


def compute_moving_averages(history: DataFrame) -> DataFrame:
    """Compute each reading's trailing 5-, 15- and 60-minute means, plus the 15-minute maximum and count."""
    spans = {"5m": 5 * MINUTE, "15m": 15 * MINUTE, "60m": 60 * MINUTE}
    aggregates = {
        **{
            f"sum_{name}": TrailingAggregate(SUM, "usage_percent", span)
            for name, span in spans.items()
        },
        **{
            f"readings_{name}": TrailingAggregate(SUM, "one", span)
            for name, span in spans.items()
        },
        "max_15m": TrailingAggregate(MAX, "usage_percent", spans["15m"]),
    }
    readings = archive_readings(history).withColumn("one", F.lit(1))
    return with_trailing_aggregates(
        readings, SERIES_KEYS, "published_at", "trace_id", aggregates
    ).selectExpr(
        *_READING_COLUMNS,
        *(f"sum_{name} / readings_{name} AS mean_{name}" for name in spans),
        "max_15m",
        "readings_15m",
    )


def apply_exponential_smoothing(
    history: DataFrame, alpha: float = 0.2, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute ``smoothed = alpha * usage + (1 - alpha) * previous smoothed``, restarting after gaps over ``max_gap``.

    The recurrence unrolls into a running sum of usage values scaled by powers of ``1 - alpha``. Each run is summed in
    blocks so that those powers don't underflow a double. A full block reduces to one decay and one addition applied
    to its initial value, which propagates the smoothed value exactly from block to block.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    block_size = math.ceil(math.log(_MIN_DECAY_POWER) / math.log(1 - alpha))
    continues_run = F.col("published_at") <= F.col("previous_at") + max_gap
    block_keys = [*SERIES_KEYS, "run", "block"]
    readings = materialize(
        reading_series(history)
        .annotate(previous_at=previous("published_at"), position=running_count())
        .annotate(run=run_start("position", continues_run))
        .rows.selectExpr(
            *_READING_COLUMNS, "usage_percent", "run", "position - run AS step"
        )
    ).selectExpr(
        "*", f"step div {block_size} AS block", f"step % {block_size} + 1 AS place"
    )
    usage = F.col("usage_percent")
    is_restart = F.col("step") == 0
    decay = F.pow(1 - alpha, "place")
    scaled_usage = F.when(is_restart, usage).otherwise(usage * alpha) / decay

    block_stats = readings.groupBy(block_keys).agg(
        F.sum(scaled_usage), F.min(usage), F.max(usage), F.count("*")
    )
    full_blocks = block_stats.toDF(
        *block_keys, "total", "lowest", "highest", "size"
    ).where(F.col("size") == block_size)
    initial_values = _compute_block_initial_values(
        full_blocks, (1 - alpha) ** block_size
    )
    window = (
        Window.partitionBy(block_keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    smoothed = (
        F.coalesce("before", F.lit(0)) + F.sum(scaled_usage).over(window)
    ) * decay
    # Clamp the result so that floating-point error can't push a constant series across a threshold.
    lower = F.least(F.min(usage).over(window), "before")
    upper = F.greatest(F.max(usage).over(window), "before")
    clamped = F.least(F.greatest(smoothed, lower), upper).alias("smoothed")
    return readings.join(initial_values, block_keys, "left").select(
        *_READING_COLUMNS, usage, is_restart.alias("is_restart"), clamped
    )


def _compute_block_initial_values(full_blocks: DataFrame, decay: float) -> DataFrame:
    """Compute the initial smoothed value (``before``) for each block that follows a full block."""
    run_keys = [*SERIES_KEYS, "run"]

    def propagate_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smoothed = 0.0
        for batch in batches:
            initial_values = []
            for block in batch.itertuples():
                prior = [smoothed] if block.block else []
                bounds = [block.lowest, block.highest, *prior]
                smoothed = min(
                    max((sum(prior) + block.total) * decay, min(bounds)), max(bounds)
                )
                initial_values.append(smoothed)
            yield batch[run_keys].assign(
                block=batch["block"] + 1, before=initial_values
            )

    sorted_blocks = full_blocks.repartition(*run_keys).sortWithinPartitions(
        *run_keys, "block"
    )
    return sorted_blocks.mapInPandas(
        propagate_values,
        f"{full_blocks.select(*run_keys, 'block').schema.toDDL()}, before double",
    )


def resample(
    history: DataFrame, step: timedelta = MINUTE, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Forward-fill each series onto a regular grid, omitting points with no reading less than ``max_age`` old."""
    read_at = F.col("published_at")
    exclusive_start = read_at - MICROSECOND
    inclusive_end = F.least("next_at", read_at + max_age) - MICROSECOND
    num_points = bucket_number(inclusive_end, step) - bucket_number(
        exclusive_start, step
    )
    grid_at = floor_time(exclusive_start, step) + F.lit(step) * F.col("point")
    return (
        reading_series(history)
        .annotate(next_at=following(read_at))
        .rows.withColumn("points", num_points)
        .withColumn(
            "point", F.expr("explode(if(points > 0, sequence(1, points), NULL))")
        )
        .select(
            *SERIES_KEYS,
            grid_at.alias("grid_at"),
            "usage_percent",
            read_at.alias("read_at"),
        )
        .withColumn("is_carried", F.col("read_at") + step <= F.col("grid_at"))
    )


def detect_spikes(
    history: DataFrame,
    window_size: int = 20,
    min_delta: float = 10.0,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Find readings that deviate from the mean of the previous ``window_size`` readings.

    The difference must exceed both ``min_delta`` percentage points and ``min_z_score`` standard deviations.
    """
    delta = F.abs(F.col("usage_percent") - F.col("baseline_mean"))
    sum_of_squares = F.expr(
        "aggregate(before, 0D, (total, it) -> total + (it - baseline_mean) * (it - baseline_mean))"
    )
    mean = F.expr("aggregate(before, 0D, (total, it) -> total + it)") / window_size
    readings = (
        reading_series(history)
        .annotate(before=recent("usage_percent", window_size))
        .rows
    )
    return (
        with_column_once(
            readings.where(F.size("before") == window_size), "baseline_mean", mean
        )
        .where(
            (delta > min_delta)
            & (delta > F.sqrt(sum_of_squares / (window_size - 1)) * min_z_score)
        )
        .selectExpr(
            *_READING_COLUMNS,
            "usage_percent",
            "baseline_mean",
            "if(usage_percent > baseline_mean, 'up', 'down') AS direction",
        )
    )
