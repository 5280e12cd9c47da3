"""Consolidation planning: choose hosts to shut down and reassign their workloads within the same site.

Each site's hosts are hash-partitioned into blocks of bounded size, and each block is bin-packed first-fit decreasing.
Loads only increase, so a host that can neither move its workload to another host nor accept another's is final. One
sorted scan per site finds the few remaining candidates, which are repartitioned and repacked until none are left. This
avoids both collecting a site in a single task and joining hosts pairwise.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.operators.percentiles import percentile, with_rank
from hostmetrics.operators.readings import (
    SAMPLE_COLUMNS,
    SAMPLE_ORDER,
    VALID_CPU,
    VALID_MEMORY,
    located_samples,
)
from hostmetrics.operators.scans import MAX, MIN, running
from hostmetrics.operators.series import Series
from hostmetrics.plans.capacity.inventory import current_placements
from hostmetrics.sources.scratch import broadcast_if_small, checkpoint, materialize
from hostmetrics.wire import THRESHOLDS

# Scale CPU ratios to integers so that bin packing and the candidate scan always agree on whether a workload fits.
_CPU_SCALE = 10**15
_LOAD_COLUMNS = ("site", "host_id", "cpu", "memory", "memory_limit")
_PACKED_SCHEMA = "site string, host_id long, cpu long, memory long, memory_limit long, blocks long, target long"


def host_demands(
    samples: DataFrame, placements: DataFrame, demand_percentile: int = 95
) -> DataFrame:
    """Return the current site, percentile CPU and memory usage, and memory capacity of each host with valid samples."""
    valid_samples = located_samples(samples).where(VALID_CPU).where(VALID_MEMORY)
    metrics = valid_samples.selectExpr(
        *SAMPLE_COLUMNS,
        "mem_total_bytes",
        "stack(2, true, cpu_ratio, NULL, false, NULL, mem_total_bytes - mem_free_bytes) AS (is_cpu, cpu, memory)",
    )
    sorted_metrics = Series.of(
        metrics, ["host_id", "is_cpu"], ["cpu", "memory", "sample_id"], drop_copies=True
    )
    demand_aggs = (
        percentile(name, demand_percentile).alias(f"{name}_demand")
        for name in ("cpu", "memory")
    )
    capacity_agg = F.max_by("mem_total_bytes", F.struct(*SAMPLE_ORDER)).alias(
        "memory_capacity"
    )
    hosts = (
        with_rank(sorted_metrics)
        .rows.groupBy("host_id")
        .agg(*demand_aggs, capacity_agg)
    )
    hosts_with_placement = hosts.join(current_placements(placements), "host_id", "left")
    return hosts_with_placement.select(
        "host_id", "site", "cpu_demand", "memory_demand", "memory_capacity"
    )


def plan_consolidation(
    demands: DataFrame,
    limit_percent: float = THRESHOLDS.info,
    hosts_per_block: int = 10_000,
) -> DataFrame:
    """Add the ``target_host_id`` for each workload in ``host_demands`` output. Retained hosts target themselves.

    Every host that receives a workload stays below the CPU and memory limits, and no retained host could move its
    entire load to another. Hosts without a site are retained and receive no workloads. The plan is deterministic.
    """
    if hosts_per_block < 2:
        raise ValueError("a block needs room for two hosts")
    demands = materialize(demands)
    cpu_limit = round(limit_percent * (_CPU_SCALE // 100))
    candidates = demands.where("site IS NOT NULL").selectExpr(
        "site",
        "host_id",
        f"bigint(rint(cpu_demand * {_CPU_SCALE})) AS cpu",
        "memory_demand AS memory",
        f"bigint(ceil(memory_capacity * {limit_percent}BD / 100)) AS memory_limit",
        "host_id AS anchor",
    )
    migrations = []
    for seed in itertools.count():
        packed = materialize(_pack_hosts(candidates, cpu_limit, hosts_per_block, seed))
        migrations.append(packed.where("target != host_id").select("host_id", "target"))
        # A site whose candidates were all packed in a single block needs no further passes.
        retained_hosts = packed.where("target = host_id AND blocks > 1").select(
            *_LOAD_COLUMNS
        )
        if retained_hosts.isEmpty():
            break
        candidates = materialize(_consolidation_candidates(retained_hosts, cpu_limit))
    plan = demands.join(_resolve_final_targets(migrations), "host_id", "left")
    return plan.select(
        *demands.columns, F.coalesce("target", "host_id").alias("target_host_id")
    )


def _pack_hosts(
    hosts: DataFrame, cpu_limit: int, hosts_per_block: int, seed: int
) -> DataFrame:
    """Hash-partition each site's hosts into blocks by ``anchor`` and bin-pack each block."""

    def pack_block(block: pa.Table) -> pa.Table:
        return _first_fit(block, cpu_limit)

    block_counts = checkpoint(
        hosts.groupBy("site").agg(
            F.ceil(F.count("*") / hosts_per_block).alias("blocks")
        )
    )
    block_id = F.pmod(F.xxhash64("anchor", F.lit(seed)), F.col("blocks"))
    hosts_with_block = hosts.join(broadcast_if_small(block_counts), "site").withColumn(
        "block", block_id
    )
    return hosts_with_block.groupBy("site", "block").applyInArrow(
        pack_block, _PACKED_SCHEMA
    )


def _first_fit(block: pa.Table, cpu_limit: int) -> pa.Table:
    """Assign each host a ``target`` using first-fit decreasing, and return it with that target's total loads.

    Hosts are sorted largest first, so one whose workload doesn't fit on an earlier host can't accept that host's either.
    """
    hosts = block.sort_by(
        [
            ("memory_limit", "descending"),
            ("cpu", "descending"),
            ("host_id", "ascending"),
        ]
    )
    target_ids, memory_limits, cpu_headroom, memory_headroom, assignments = np.zeros(
        (5, len(hosts)), np.int64
    )
    num_bins = 0
    for row_idx, (host_id, cpu, memory, memory_limit) in enumerate(
        zip(*(hosts[name].to_pylist() for name in _LOAD_COLUMNS[1:]))
    ):
        fits = (cpu < cpu_headroom[:num_bins]) & (memory < memory_headroom[:num_bins])
        assignments[row_idx] = bin_idx = fits.argmax() if fits.any() else num_bins
        if bin_idx == num_bins:
            (
                target_ids[bin_idx],
                memory_limits[bin_idx],
                cpu_headroom[bin_idx],
                memory_headroom[bin_idx],
            ) = (host_id, memory_limit, cpu_limit, memory_limit)
            num_bins += 1
        cpu_headroom[bin_idx] -= cpu
        memory_headroom[bin_idx] -= memory
    target_columns = {
        "cpu": cpu_limit - cpu_headroom[assignments],
        "memory": (memory_limits - memory_headroom)[assignments],
        "target": target_ids[assignments],
    }
    return pa.table(
        {name: hosts[name] for name in (*_LOAD_COLUMNS, "blocks")} | target_columns
    )


def _consolidation_candidates(retained_hosts: DataFrame, cpu_limit: int) -> DataFrame:
    """Return hosts whose demand fits some host's headroom, or vice versa, with their ``anchor`` partition key.

    Demand and headroom rows are sorted by CPU. Every headroom row after a demand row has enough CPU, so only the
    maximum memory among those rows needs checking.
    """
    demand_and_headroom = retained_hosts.selectExpr(
        "site",
        "host_id",
        f"stack(2, false, {cpu_limit} - cpu, memory_limit - memory, true, cpu, memory) AS (is_need, load, bytes)",
    )
    scanned = Series.of(
        demand_and_headroom, ["site"], ["load", "is_need", "host_id"]
    ).annotate(
        best_offer=running(
            MAX, F.expr("if(is_need, NULL, struct(bytes, host_id))"), backward=True
        ),
        least_need=running(MIN, F.expr("if(is_need, bytes, NULL)")),
    )
    matches = scanned.rows.where(
        "if(is_need, bytes < best_offer.bytes, least_need < bytes)"
    )
    matches = materialize(
        matches.selectExpr("host_id", "if(is_need, best_offer.host_id, NULL) AS taker")
    )
    # Co-locate each target with one of its source hosts, so a pass makes progress even if they are the only match.
    pairs = (
        matches.where("taker != host_id")
        .groupBy("taker")
        .agg(F.min("host_id").alias("giver"))
    )
    pair_members = pairs.select(
        F.explode(F.array("taker", "giver")).alias("host_id"), "taker"
    )
    partition_keys = pair_members.groupBy("host_id").agg(F.min("taker").alias("anchor"))
    candidates = retained_hosts.join(matches, "host_id", "left_semi").join(
        partition_keys, "host_id", "left"
    )
    return candidates.withColumn("anchor", F.coalesce("anchor", "host_id"))


def _resolve_final_targets(migrations: list[DataFrame]) -> DataFrame:
    """Resolve each workload's final target transitively, since a target may be shut down in a later pass."""
    *earlier_passes, targets = migrations
    for pass_migrations in reversed(earlier_passes):
        chained = pass_migrations.join(
            targets.toDF("target", "onward"), "target", "left"
        )
        targets = materialize(
            targets.union(chained.selectExpr("host_id", "coalesce(onward, target)"))
        )
    return targets
