"""Workload profiles: k-means clustering of hosts by mean resource usage.

A single k-means run often converges to a poor local optimum, and sequential restarts take hundreds of passes. All runs
are therefore batched: each pass over the hosts initialises or updates the centres of every run, and only centres and
costs are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.operators.readings import complete_usage, host_series
from hostmetrics.sources.scratch import checkpoint

Centres = list[list[float]]

_FEATURES = {
    "mean_cpu": "cpu_usage",
    "mean_memory": "memory_usage",
    "mean_disk": "disk_usage",
}
_MIN_IMPROVEMENT = 1e-3


def workload_profiles(
    samples: DataFrame, num_profiles: int = 5, num_runs: int = 32
) -> DataFrame:
    """Return each host's mean usage and its ``profile`` cluster, numbered by ascending CPU usage."""
    mean_exprs = (
        F.avg(usage_col).alias(feature) for feature, usage_col in _FEATURES.items()
    )
    hosts = checkpoint(
        host_series(complete_usage(samples)).rows.groupBy("host_id").agg(*mean_exprs)
    )
    _, centres = min(
        _run_kmeans(hosts, _init_centres(hosts, num_profiles, num_runs)),
        default=(0, []),
    )
    return _assign_nearest_centre(hosts, [centres]).select(*hosts.columns, "profile")


def _assign_nearest_centre(hosts: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return one row per host and ``run`` with the nearest centre's index (``profile``) and squared ``distance``."""
    distance_sql = " + ".join(
        f"pow({feature} - centre[{index}], 2)"
        for index, feature in enumerate(_FEATURES)
    )
    nearest_sql = f"array_min(transform(centres, (centre, n) -> struct({distance_sql} AS distance, n AS profile)))"
    all_centres = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    host_runs = hosts.select("*", F.posexplode(all_centres).alias("run", "centres"))
    return host_runs.withColumn("nearest", F.expr(nearest_sql)).select(
        *hosts.columns, "run", "nearest.*"
    )


def _init_centres(hosts: DataFrame, num_profiles: int, num_runs: int) -> list[Centres]:
    """Initialise the centres of each run with k-means++.

    For weighted sampling, each host draws an exponential variate with its squared distance as the rate. The host with
    the smallest draw becomes the next centre.
    """
    runs = [[] for _ in range(num_runs)]
    for step in range(num_profiles):
        sampling_key = F.expr(
            f"-ln((shiftrightunsigned(xxhash64(host_id, run, {step}), 11) + 1) / pow(2, 53)) / rate"
        )
        weighted = (
            _assign_nearest_centre(hosts, runs)
            .withColumn("rate", F.coalesce("distance", F.lit(1.0)))
            .where("rate > 0")
        )
        for run, centre in (
            weighted.groupBy("run")
            .agg(F.min_by(F.array(*_FEATURES), sampling_key))
            .collect()
        ):
            runs[run].append(centre)
    return [sorted(centres) for centres in runs]


def _run_kmeans(
    hosts: DataFrame, runs: list[Centres]
) -> Iterator[tuple[float, Centres]]:
    """Yield the cost and centres of each Lloyd iteration. A run stops when it converges or has an empty cluster."""
    while runs:
        aggregates = F.count("*"), F.sum("distance"), *map(F.avg, _FEATURES)
        stats_by_run = defaultdict(list)
        for run, _, *row in sorted(
            _assign_nearest_centre(hosts, runs)
            .groupBy("run", "profile")
            .agg(*aggregates)
            .collect()
        ):
            stats_by_run[run].append(row)
        active_runs = []
        for run, rows in stats_by_run.items():
            if len(rows) == len(runs[run]):
                stats = np.array(rows)
                sizes = stats[:, 0]
                cost = stats[:, 1].sum()
                means = stats[:, 2:]
                yield cost, runs[run]
                # Allow for floating-point error: averaging identical points can shift a centre on every iteration.
                if (
                    sizes @ ((means - runs[run]) ** 2).sum(axis=1)
                    > _MIN_IMPROVEMENT * cost + sizes.sum() * 1e-18
                ):
                    active_runs.append(sorted(means.tolist()))
        runs = active_runs
