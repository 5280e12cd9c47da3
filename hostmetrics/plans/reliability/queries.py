"""Queries that run the reliability jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.plans.reliability import early_warning, service_levels
from hostmetrics.sources.inputs import load_table


def _load_samples_and_outages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "host_samples"), load_table(
        spark, data_dir, "host_outages"
    )


def outage_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a warning or critical reading preceded each outage, and the lead time."""
    return early_warning.compute_warning_lead_time(
        *_load_samples_and_outages(spark, data_dir)
    )


def threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate threshold's trade-off between predicted outages and false alarms."""
    return early_warning.threshold_tradeoffs(
        *_load_samples_and_outages(spark, data_dir)
    )


def host_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's outage count, downtime, mean time to repair and mean time between failures."""
    return service_levels.compute_host_downtime(
        *_load_samples_and_outages(spark, data_dir)
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing-week burn rates per server and resource for an error budget of 1% critical time."""
    return service_levels.compute_error_budget_burn(
        load_table(spark, data_dir, "metric_history")
    )
