"""Queries that run the models on a directory of input tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.times import timestamp_ntz_literal
from hostmetrics.plans.models import (
    baselines,
    change_points,
    escalation,
    forecasts,
    outage_risk,
    profiles,
)
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table

# Train/test cutoffs for the samples and the archive: models train on earlier data and are evaluated on the rest.
SAMPLE_CUTOFF = datetime(2025, 3, 8)
ARCHIVE_CUTOFF = datetime(2025, 3, 1)

_log = logging.getLogger(__name__)


def sample_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect samples that deviate from their host's joint baseline of CPU, memory and disk usage."""
    return baselines.anomaly_scores(load_table(spark, data_dir, "host_samples"))


def learned_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn thresholds per server and resource, and compare their alert volume with that of the fixed thresholds."""
    return baselines.learned_thresholds(
        load_table(spark, data_dir, "metric_history"), ARCHIVE_CUTOFF
    )


def cpu_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each host's CPU history into periods of steady load."""
    return change_points.steady_periods(load_table(spark, data_dir, "host_samples"))


def escalation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a resource at each alert level becomes critical within the next ticks."""
    return escalation.escalation_odds(load_table(spark, data_dir, "metric_history"))


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five workload profiles by mean usage."""
    return profiles.workload_profiles(load_table(spark, data_dir, "host_samples"))


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each disk with growing usage becomes critical and until it is full."""
    return forecasts.disk_forecast(load_table(spark, data_dir, "host_samples"))


def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ten-minute CPU loads for the test period, and store and log the backtest error."""
    forecast = forecasts.cpu_forecast(
        load_table(spark, data_dir, "host_samples"), SAMPLE_CUTOFF
    )
    report = Table(spark, new_scratch_path(spark, "backtest")).overwrite(
        forecasts.backtest_errors(forecast)
    )
    _log.info(
        "CPU forecast backtest, stored at %s: %s",
        report.path,
        report.read().first().asDict(),
    )
    return forecast


def outage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test-period sample with its predicted risk of an outage within ten minutes and its actual label."""
    samples = load_table(spark, data_dir, "host_samples")
    outages = load_table(spark, data_dir, "host_outages")
    model_path = new_scratch_path(spark, "outage-model")
    outage_risk.train_risk_model(samples, outages, SAMPLE_CUTOFF, model_path)
    scored = outage_risk.score_risk(
        samples.where(F.col("sampled_at") >= timestamp_ntz_literal(SAMPLE_CUTOFF)),
        model_path,
    )
    return outage_risk.label_samples(scored, outages).select(
        "sample_id", "host_id", "sampled_at", "worst_usage", "fails_soon", "risk"
    )
