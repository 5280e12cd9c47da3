"""Pairwise CPU load correlation between hosts in the same rack.

Loads are shuffled as one row per host and day, and each rack's hosts are split into tiles by first sample time. A tile
pair is compared only on days when both tiles have data, and is skipped if those days cannot provide enough shared
minutes. A task processes a tile pair day by day, updates the moments of all its host pairs with a few matrix products,
and returns only the qualifying pairs. A typical rack fits in one tile; a very large rack is spread across many tasks.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, MINUTE, bucket_number
from hostmetrics.operators.readings import cpu_samples, host_series
from hostmetrics.operators.scans import overall_count, running_count
from hostmetrics.operators.series import Series
from hostmetrics.plans.capacity.inventory import current_placements
from hostmetrics.plans.capacity.moments import PairMoments
from hostmetrics.sources.scratch import checkpoint

_MINUTES_PER_DAY = DAY // MINUTE
_TILE_PAIR = ("rack", "first_tile", "second_tile")
_PAIR_SCHEMA = (
    "host_a long, host_b long, rack string, shared_minutes long, correlation double"
)


def correlated_pairs(
    samples: DataFrame,
    placements: DataFrame,
    min_minutes: int = 30,
    min_correlation: float = 0.7,
    hosts_per_tile: int = 512,
) -> DataFrame:
    """Find host pairs in the same rack whose per-minute mean CPU loads correlate over their shared minutes."""

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for (rack, *tiles, rack_size), daily_loads in groupby(
            rows, attrgetter(*_TILE_PAIR, "rack_size")
        ):
            pairs = _correlate_tiles(
                daily_loads,
                tiles,
                min(rack_size, hosts_per_tile),
                min_minutes,
                min_correlation,
            )
            if len(pairs["host_a"]):
                yield pd.DataFrame({**pairs, "rack": rack})

    replicated_loads = replicate_to_tile_pairs(
        samples, placements, min_minutes, hosts_per_tile
    )
    sorted_loads = replicated_loads.repartition(*_TILE_PAIR).sortWithinPartitions(
        *_TILE_PAIR, "day"
    )
    return sorted_loads.mapInPandas(correlate_partition, _PAIR_SCHEMA)


def replicate_to_tile_pairs(
    samples: DataFrame, placements: DataFrame, min_minutes: int, hosts_per_tile: int
) -> DataFrame:
    """Replicate each host-day row once for every tile in its rack that its own tile is compared with on that day."""
    daily_loads = checkpoint(_daily_loads(samples))
    tiled_loads = daily_loads.join(
        checkpoint(_assign_tiles(daily_loads, placements, min_minutes, hosts_per_tile)),
        "host_id",
    )
    minute_bounds = F.struct(
        F.min(F.get("minutes", 0)),
        F.max(F.element_at("minutes", -1)),
        F.max(F.size("minutes")),
    )
    minute_bounds = minute_bounds.cast(
        "struct<first: int, last: int, most: int>"
    ).alias("own")
    tile_bounds = checkpoint(
        tiled_loads.groupBy("rack", "day", "tile").agg(minute_bounds)
    )
    max_overlap_sql = "least(own.most, other.most, least(own.last, other.last) - greatest(own.first, other.first) + 1)"
    tile_pairs = (
        tile_bounds.join(
            tile_bounds.toDF("rack", "day", "other_tile", "other"), ["rack", "day"]
        )
        .withColumn("possible", F.expr(max_overlap_sql))
        .where("possible > 0")
        .withColumn(
            "in_all",
            F.sum("possible").over(Window.partitionBy("rack", "tile", "other_tile")),
        )
        .where(F.col("in_all") >= min_minutes)
        .select(
            "rack",
            "day",
            "tile",
            F.least("tile", "other_tile"),
            F.greatest("tile", "other_tile"),
        )
    )
    return tiled_loads.join(
        tile_pairs.toDF("rack", "day", "tile", "first_tile", "second_tile"),
        ["rack", "day", "tile"],
    )


def _daily_loads(samples: DataFrame) -> DataFrame:
    """Aggregate to one row per host and day, with parallel arrays of sampled ``minutes`` and their mean ``loads``."""
    # Averaging equal floats can introduce rounding error, which would give a constant load nonzero variance.
    mean_load = F.expr(
        "if(min(cpu_ratio) = max(cpu_ratio), min(cpu_ratio), avg(cpu_ratio))"
    )
    minute_of_day = F.pmod(
        bucket_number("sampled_at", MINUTE), F.lit(_MINUTES_PER_DAY)
    ).cast("short")
    return (
        host_series(cpu_samples(samples))
        .rows.groupBy(
            "host_id",
            bucket_number("sampled_at", DAY).alias("day"),
            minute_of_day.alias("minute"),
        )
        .agg(mean_load.alias("load"))
        .groupBy("host_id", "day")
        .agg(F.expr("sort_array(collect_list(struct(minute, load)))").alias("points"))
        .selectExpr(
            "host_id", "day", "points.minute AS minutes", "points.load AS loads"
        )
    )


def _assign_tiles(
    daily_loads: DataFrame, placements: DataFrame, min_minutes: int, hosts_per_tile: int
) -> DataFrame:
    """Assign each host eligible for correlation a ``tile`` and an index within that tile (``seat``)."""
    host_stats = daily_loads.groupBy("host_id").agg(
        F.expr(f"min(day * {_MINUTES_PER_DAY} + minutes[0]) AS began"),
        F.expr("min(array_min(loads)) AS lowest"),
        F.expr(
            f"min(array_min(loads)) < max(array_max(loads)) AND sum(size(minutes)) >= {min_minutes} AS can_pair"
        ),
    )
    eligible_hosts = host_stats.where("can_pair").join(
        current_placements(placements).select("host_id", "rack").dropna(), "host_id"
    )
    sorted_hosts = Series.of(checkpoint(eligible_hosts), ["rack"], ["began", "host_id"])
    return sorted_hosts.annotate(
        place=running_count(), rack_size=overall_count()
    ).rows.selectExpr(
        "host_id",
        "lowest",
        "rack",
        "rack_size",
        f"(place - 1) div {hosts_per_tile} AS tile",
        f"(place - 1) % {hosts_per_tile} AS seat",
    )


def _correlate_tiles(
    daily_loads: Iterator[tuple],
    tiles: list[int],
    tile_size: int,
    min_minutes: int,
    min_correlation: float,
) -> dict[str, np.ndarray]:
    moments = PairMoments(tile_size)
    host_ids = np.zeros((2, tile_size), np.int64)
    for _, rows in groupby(daily_loads, attrgetter("day")):
        loads = np.full((2, tile_size, _MINUTES_PER_DAY), np.nan)
        for row in rows:
            for side in (side for side, tile in enumerate(tiles) if tile == row.tile):
                host_ids[side, row.seat] = row.host_id
                loads[side, row.seat, row.minutes] = row.loads - row.lowest
        moments.add(*loads)
    correlation = moments.correlation()
    is_correlated = (moments.count >= min_minutes) & (correlation >= min_correlation)
    left_idx, right_idx = np.nonzero(
        np.triu(is_correlated, 1) if tiles[0] == tiles[1] else is_correlated
    )
    return {
        "host_a": np.minimum(host_ids[0, left_idx], host_ids[1, right_idx]),
        "host_b": np.maximum(host_ids[0, left_idx], host_ids[1, right_idx]),
        "shared_minutes": moments.count[left_idx, right_idx].astype(np.int64),
        "correlation": correlation[left_idx, right_idx],
    }
