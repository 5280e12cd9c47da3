"""Entry points that run the usage jobs on a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.plans.usage import distributions, rollups, smoothing
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table


def usage_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five-minute, hourly and daily usage rollups for every host."""
    tables = rollups.store_tiers(
        load_table(spark, data_dir, "host_samples"), new_scratch_path(spark, "tiers")
    )
    tier_dfs = [
        table.read().select(F.lit(tier).alias("tier"), "*")
        for tier, table in tables.items()
    ]
    metrics = (
        "readings",
        "min_usage",
        "max_usage",
        "mean_usage",
        "last_usage",
        "alerts",
    )
    return reduce(DataFrame.unionByName, tier_dfs).select(
        "tier", "host_id", "resource_name", "bucket_start", *metrics
    )


def usage_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily usage percentiles for each host and for the fleet."""
    return distributions.compute_daily_percentiles(
        load_table(spark, data_dir, "host_samples")
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet percentiles per day and trailing week from stored daily sketches."""
    table = Table(spark, new_scratch_path(spark, "usage-sketches"), "sample_day")
    table.overwrite_periods(
        distributions.build_daily_usage_sketches(
            load_table(spark, data_dir, "host_samples")
        )
    )
    return distributions.estimate_percentiles(table.read())


def usage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense heatmap grid of fleet usage by hour of day."""
    return distributions.build_usage_heatmap(
        load_table(spark, data_dir, "host_samples")
    )


def multi_resource_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often CPU, memory and disk are under pressure at the same time."""
    return distributions.count_saturation_levels(
        load_table(spark, data_dir, "host_samples")
    )


def usage_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each resource's usage distribution."""
    return distributions.compute_distribution_drift(
        load_table(spark, data_dir, "metric_history")
    )


def moving_average_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 5-, 15- and 60-minute average usage for each reading."""
    return smoothing.compute_moving_averages(
        load_table(spark, data_dir, "metric_history")
    )


def smoothed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each series so that isolated spikes don't drive charts and alerts."""
    return smoothing.apply_exponential_smoothing(
        load_table(spark, data_dir, "metric_history")
    )


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to a one-minute grid, forward-filling short gaps."""
    return smoothing.resample(load_table(spark, data_dir, "metric_history"))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that deviate sharply from their rolling baseline, even below the alert thresholds."""
    return smoothing.detect_spikes(load_table(spark, data_dir, "metric_history"))
