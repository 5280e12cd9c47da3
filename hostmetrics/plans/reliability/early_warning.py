"""Evaluate alert thresholds against actual outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import (
    MICROSECOND,
    MINUTE,
    bucket_number,
    micros_between,
)
from hostmetrics.operators.readings import SAMPLE_COLUMNS, sample_usage
from hostmetrics.operators.scans import MAX, MIN, SUM
from hostmetrics.operators.trailing import TrailingAggregate, with_trailing_aggregates
from hostmetrics.plans.models.outage_risk import HORIZON, label_samples
from hostmetrics.plans.reliability.service_levels import merge_tickets
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import RESOURCES, THRESHOLDS, Thresholds


def compute_warning_lead_time(
    samples: DataFrame,
    outages: DataFrame,
    lookback: timedelta = 30 * MINUTE,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """For each outage ticket, find the host's first warning and critical readings in ``lookback`` and the lead time."""
    bucket = bucket_number("started_at", lookback)
    lookback_buckets = outages.select(
        "host_id", F.explode(F.array(bucket - 1, bucket)).alias("block")
    )
    candidates = samples.withColumn(
        "block", bucket_number("sampled_at", lookback)
    ).join(lookback_buckets, ["host_id", "block"], "left_semi")
    # The lookback window ends one microsecond before the outage starts.
    tickets = outages.select(
        "outage_id",
        "host_id",
        "started_at",
        (F.col("started_at") - MICROSECOND).alias("sampled_at"),
    )
    timeline = checkpoint(
        _classify_samples(candidates, thresholds).unionByName(
            tickets, allowMissingColumns=True
        )
    )
    aggregates = {
        "readings": TrailingAggregate(SUM, "known_usages", lookback),
        "peak_usage": TrailingAggregate(MAX, "worst_usage", lookback),
        "first_warning_at": TrailingAggregate(MIN, "warning_at", lookback),
        "first_critical": TrailingAggregate(MIN, "critical", lookback),
    }
    with_row_id = timeline.withColumn("row_id", F.struct("outage_id", "sample_id"))
    stats = with_trailing_aggregates(
        with_row_id,
        ["host_id"],
        "sampled_at",
        "row_id",
        aggregates,
        F.col("outage_id").isNotNull(),
    )
    return stats.select(
        "outage_id",
        "host_id",
        "started_at",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "peak_usage",
        "first_warning_at",
        F.col("first_critical.sampled_at").alias("first_critical_at"),
        F.col("first_critical.resource").alias("first_critical_resource"),
        micros_between("first_critical.sampled_at", "started_at").alias("lead_micros"),
    )


def _classify_samples(samples: DataFrame, thresholds: Thresholds) -> DataFrame:
    max_usage = F.greatest(*RESOURCES)
    critical_readings = (
        F.when(
            F.col(name) >= thresholds.critical,
            F.expr(f"struct(sampled_at, {rank} AS rank, '{name}' AS resource)"),
        )
        for rank, name in enumerate(RESOURCES)
    )
    return sample_usage(samples).select(
        *SAMPLE_COLUMNS,
        sum(F.col(name).isNotNull().cast("int") for name in RESOURCES).alias(
            "known_usages"
        ),
        max_usage.alias("worst_usage"),
        F.when(max_usage >= thresholds.warning, F.col("sampled_at")).alias(
            "warning_at"
        ),
        F.coalesce(*critical_readings).alias("critical"),
    )


def threshold_tradeoffs(samples: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the precision and recall of each integer threshold from 0 to 100 percent as an outage predictor.

    A sample raises an alarm if any resource's usage reaches the threshold. The alarm is a true positive if its host
    goes down within ten minutes, and that outage then counts as predicted. An outage with several tickets counts once.
    """
    outages = checkpoint(merge_tickets(samples, tickets))
    sample_peaks = sample_usage(samples).select(
        *SAMPLE_COLUMNS, F.greatest(*RESOURCES).cast("int").alias("reached")
    )
    alarms = (
        label_samples(sample_peaks.distinct(), outages)
        .groupBy("reached")
        .agg(
            F.count("*").alias("alarms"), F.count_if("fails_soon").alias("true_alarms")
        )
    )
    predicted_outages = (
        compute_warning_lead_time(samples, outages, HORIZON)
        .groupBy(F.col("peak_usage").cast("int").alias("reached"))
        .agg(F.count("*").alias("announced_outages"))
    )
    count_columns = ("alarms", "true_alarms", "announced_outages")
    max_threshold_df = samples.sparkSession.sql("SELECT 100 AS reached")
    return (
        alarms.unionByName(predicted_outages, allowMissingColumns=True)
        .unionByName(max_threshold_df, allowMissingColumns=True)
        .withColumn("threshold", F.expr("explode(sequence(0, reached))"))
        .fillna(0, count_columns)
        .groupBy("threshold")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumn("precision", F.try_divide("true_alarms", "alarms"))
        .withColumn(
            "recall",
            F.try_divide("announced_outages", outages.select(F.count("*")).scalar()),
        )
    )
