"""Change point detection for sustained shifts in a host's CPU load."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE, floor_time
from hostmetrics.operators.readings import cpu_samples, host_series
from hostmetrics.operators.scans import (
    SUM,
    overall,
    overall_count,
    running,
    running_count,
)
from hostmetrics.operators.series import Series
from hostmetrics.session import get_slice_rows
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint

_SEGMENT_KEYS = ["host_id", "start"]


def steady_periods(
    samples: DataFrame, min_points: int = 4, min_gain: float = 0.1
) -> DataFrame:
    """Split each host's 15-minute average loads into periods of steady load using binary segmentation.

    Each host contributes at most 96 points per day, regardless of its sampling rate. Histories over the per-task row
    limit are first split using distributed aggregations, so no single task has to hold one in full.
    """
    max_points = get_slice_rows(samples.sparkSession)
    bucket_start = floor_time("sampled_at", 15 * MINUTE).alias("at")
    buckets = host_series(cpu_samples(samples)).rows.groupBy("host_id", bucket_start)
    points = checkpoint(buckets.agg(F.avg("cpu_ratio").alias("load")))
    oversized_hosts = (
        points.groupBy("host_id")
        .count()
        .where(F.col("count") > max_points)
        .select("host_id")
    )
    if oversized_hosts.isEmpty():
        return _segments_to_periods(points, ["host_id"], min_points, min_gain)
    oversized_hosts = broadcast_if_small(checkpoint(oversized_hosts))
    short, steady = _split_long_segments(
        checkpoint(points.join(oversized_hosts, "host_id", "left_semi")),
        max_points,
        min_points,
        min_gain,
    )
    return (
        _segments_to_periods(
            points.join(oversized_hosts, "host_id", "left_anti"),
            ["host_id"],
            min_points,
            min_gain,
        )
        .union(_segments_to_periods(short, _SEGMENT_KEYS, min_points, min_gain))
        .union(
            steady.groupBy(_SEGMENT_KEYS)
            .agg(F.min("at"), F.max("at"), F.count("*"), F.avg("load"))
            .drop("start")
        )
    )


def _split_long_segments(
    points: DataFrame, max_points: int, min_points: int, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Repeatedly split segments longer than ``max_points``. Return the points of the short and of the steady segments.

    Each row carries its host's cumulative point count (``number``) and load sum (``total``) at that row (``here``) and
    at the ``start`` and ``end`` of its segment. These prefix sums are enough to compute the gain of splitting after it.
    """
    prefix_sums = Series.of(points, ["host_id"], ["at"]).annotate(
        number=running_count(),
        total=running(SUM, "load"),
        last_number=overall_count(),
        last_total=overall(SUM, "load"),
    )
    bounds = (
        "struct(0L AS number, 0D AS total) AS start",
        "struct(last_number AS number, last_total AS total) AS end",
    )
    pending = checkpoint(
        prefix_sums.rows.selectExpr(
            *points.columns, "struct(number, total) AS here", *bounds
        )
    )
    left_size = F.expr("here.number - start.number")
    length = F.expr("end.number - start.number")
    cusum = (
        F.expr("here.total - start.total")
        - F.expr("end.total - start.total") * left_size / length
    )
    gain = F.try_divide(cusum * cusum * length, left_size * (length - left_size))
    updated_bounds = {
        "start": F.expr("if(here.number > cut.number, cut, start)"),
        "end": F.expr("if(here.number <= cut.number, cut, end)"),
    }
    short_segments, steady_segments = [], []
    while not pending.isEmpty():
        candidates = pending.where(
            (F.least(left_size, length - left_size) >= min_points) & (gain > min_gain)
        )
        best_splits = checkpoint(
            candidates.groupBy(_SEGMENT_KEYS).agg(
                F.max_by("here", F.struct(gain, -left_size)).alias("cut")
            )
        )
        with_splits = checkpoint(
            pending.join(
                broadcast_if_small(best_splits), _SEGMENT_KEYS, "left"
            ).withColumns(updated_bounds)
        )
        subsegments = with_splits.where("cut IS NOT NULL").drop("cut")
        steady_segments.append(with_splits.where("cut IS NULL"))
        short_segments.append(subsegments.where(length <= max_points))
        pending = subsegments.where(length > max_points)
    return reduce(DataFrame.union, short_segments), reduce(
        DataFrame.union, steady_segments
    )


def _segments_to_periods(
    points: DataFrame, segment_keys: list[str], min_points: int, min_gain: float
) -> DataFrame:
    """Split segments into steady periods with a pandas UDF. Each segment must fit in a single array."""

    @F.pandas_udf("array<int>")
    def find_boundaries(loads: pd.Series) -> pd.Series:
        return loads.map(
            lambda values: _find_segment_boundaries(values, min_points, min_gain)
        )

    segments = points.groupBy(segment_keys).agg(
        F.expr("sort_array(collect_list(struct(at, load)))").alias("points")
    )
    periods = "transform(sequence(1, size(cuts) - 1), i -> slice(points, cuts[i - 1] + 1, cuts[i] - cuts[i - 1]))"
    return (
        segments.withColumn("cuts", find_boundaries("points.load"))
        .selectExpr("host_id", f"explode({periods}) AS period")
        .selectExpr(
            "host_id",
            "array_min(period.at) AS first_point_at",
            "array_max(period.at) AS last_point_at",
            "bigint(size(period)) AS points",
            "aggregate(period.load, 0D, (total, it) -> total + it) / size(period) AS mean_cpu_ratio",
        )
    )


def _find_segment_boundaries(
    loads: np.ndarray, min_points: int, min_gain: float
) -> list[int]:
    """Return the sorted segment boundaries, including 0 and ``len(loads)``.

    Each segment is split at its best point as long as that reduces the squared error by more than ``min_gain``.
    """
    boundaries = [0, len(loads)]
    pending = [(0, len(loads))]
    while pending:
        start, end = pending.pop()
        length = end - start
        left_sizes = np.arange(min_points, length - min_points + 1)
        if left_sizes.size == 0:
            continue
        cusum = np.cumsum(loads[start:end] - loads[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * length / (left_sizes * (length - left_sizes))
        if gains.max() > min_gain:
            split_index = start + int(left_sizes[gains.argmax()])
            boundaries.append(split_index)
            pending += [(start, split_index), (split_index, end)]
    return sorted(boundaries)
