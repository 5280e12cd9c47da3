"""Capacity and inventory jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.plans.capacity import (
    consolidation,
    correlation,
    failover,
    inventory,
    peers,
    sizing,
)
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "host_samples")


def _load_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "host_placements")


def fleet_capacity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's installed and used memory and disk per hour."""
    return sizing.hourly_capacity(_load_samples(spark, data_dir))


def memory_rightsizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a memory size that keeps each host's p95 usage at the normal alert level."""
    return sizing.rightsize_memory(_load_samples(spark, data_dir))


def capacity_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each host's memory and disk size."""
    versions = sizing.capacity_versions(_load_samples(spark, data_dir))
    return (
        Table(spark, new_scratch_path(spark, "capacity-versions"))
        .overwrite(versions)
        .read()
    )


def memory_leak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of samples in which a host's free memory strictly decreases."""
    return sizing.detect_memory_leaks(_load_samples(spark, data_dir))


def usage_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and critical readings by rack and site, using each host's placement as of the sample time."""
    return inventory.usage_by_placement(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )


def inventory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps: registered hosts that never report, and reporting hosts that were not registered in time."""
    return inventory.inventory_coverage(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )


def server_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server with the addresses it has used over time."""
    return inventory.server_directory(load_table(spark, data_dir, "metric_history"))


def sampling_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing minutes, duplicates and late-arriving samples per host and day."""
    return inventory.sampling_completeness(_load_samples(spark, data_dir))


def peer_cpu_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's daily CPU load with hosts of the same role and flag outliers."""
    return peers.cpu_outliers(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )


def correlated_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts in the same rack whose CPU loads are correlated and so peak at the same time."""
    return correlation.correlated_pairs(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )


def rack_failover_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rack, estimate the hourly load on each role's remaining hosts if that rack failed."""
    return failover.rack_failover(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )


def host_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that can be shut down, each with a same-site host that can take its load and stay at the normal level."""
    demands = consolidation.host_demands(
        _load_samples(spark, data_dir), _load_placements(spark, data_dir)
    )
    return consolidation.plan_consolidation(demands)
