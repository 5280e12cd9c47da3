"""Sessionize periods of high usage into one row per episode."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE
from hostmetrics.functions.usage import alert_level
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS, reading_series
from hostmetrics.operators.scans import (
    MIN,
    previous,
    recent,
    run_start,
    running,
    running_count,
)
from hostmetrics.wire import THRESHOLDS, Thresholds


def alert_episodes(
    history: DataFrame,
    max_gap: timedelta = 5 * MINUTE,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Group consecutive above-normal readings at most ``max_gap`` apart into episodes.

    An episode has recovered if a normal reading follows within the same gap; otherwise the series stopped reporting.
    """
    usage = F.col("usage_percent")
    ts = F.col("published_at")
    is_elevated = usage >= thresholds.info
    follows_elevated = (F.col("previous_usage") >= thresholds.info) & (
        ts <= F.col("previous_at") + max_gap
    )
    return (
        reading_series(history)
        .annotate(previous_at=previous(ts), previous_usage=previous(usage))
        .where(is_elevated | follows_elevated)
        .annotate(first_trace_id=run_start("trace_id", follows_elevated))
        .rows.groupBy("first_trace_id", *SERIES_KEYS)
        .agg(
            F.min(ts).alias("started_at"),
            F.max(F.when(is_elevated, ts)).alias("last_at"),
            F.count_if(is_elevated).alias("readings"),
            F.max(usage).alias("peak_usage"),
            alert_level(F.max(usage), thresholds).alias("peak_level"),
            F.min(F.when(usage >= thresholds.critical, ts)).alias("first_critical_at"),
            F.max(F.when(~is_elevated, ts)).alias("recovered_at"),
        )
    )


def sustained_alerts(
    history: DataFrame, min_run: int = 3, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Detect alerts with hysteresis.

    An alert opens after ``min_run`` consecutive critical readings and clears on the first reading below warning.
    """
    if min_run < 2:
        raise ValueError("a sustained alert takes at least two readings")
    usage = F.col("usage_percent")
    ts = F.col("published_at")
    is_below_warning = usage < thresholds.warning
    is_sustained = (F.size("lead_in") == min_run - 1) & (
        F.least(F.array_min("lead_in"), usage) >= thresholds.critical
    )
    # Each reading below warning ends a segment, and a segment contains at most one alert. Segment ids decrease over
    # time, so the running minimum is the first sustained reading of the latest segment that has one.
    segment_id = is_below_warning.cast("int") - F.col("calm_readings")
    return (
        reading_series(history)
        .annotate(
            lead_in=recent(usage, min_run - 1),
            calm_readings=running_count(is_below_warning),
        )
        .annotate(
            opening=running(
                MIN,
                F.when(
                    is_sustained, F.struct(segment_id.alias("stretch"), *READING_ORDER)
                ),
            )
        )
        .rows.where(F.col("opening.stretch") == segment_id)
        .groupBy(F.col("opening.trace_id").alias("opening_trace_id"), *SERIES_KEYS)
        .agg(
            F.min(ts).alias("opened_at"),
            F.max(F.when(is_below_warning, ts)).alias("cleared_at"),
            F.count_if(~is_below_warning).alias("readings"),
            F.max(usage).alias("peak_usage"),
        )
    )
