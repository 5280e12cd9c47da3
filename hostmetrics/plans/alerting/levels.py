"""Alert levels over time. Levels are derived from usage; the producer-reported level is ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, MINUTE, micros_between
from hostmetrics.functions.usage import alert_level, level_rank
from hostmetrics.operators.readings import SERIES_KEYS, reading_series
from hostmetrics.operators.scans import SUM, following, previous, running
from hostmetrics.operators.series import Series
from hostmetrics.operators.trailing import TrailingAggregate, with_trailing_aggregates
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import LEVELS, THRESHOLDS

# A reading is valid until the next one in its series, for at most two sampling intervals.
MAX_HOLD = 2 * MINUTE


def readings_with_previous_level(history: DataFrame) -> DataFrame:
    """Add each reading's level (``to_level``) and the previous level and timestamp (``from_level``, ``previous_at``)."""
    return (
        reading_series(history)
        .annotate(
            previous_at=previous("published_at"),
            previous_usage=previous("usage_percent"),
        )
        .rows.withColumns(
            {
                "from_level": alert_level("previous_usage"),
                "to_level": alert_level("usage_percent"),
            }
        )
    )


def level_transitions(history: DataFrame) -> DataFrame:
    """Return the readings at which a series changes alert level."""
    transitions = readings_with_previous_level(history).where("from_level != to_level")
    return transitions.select(
        "trace_id",
        *SERIES_KEYS,
        F.col("published_at").alias("changed_at"),
        "previous_at",
        "from_level",
        "to_level",
        (level_rank("to_level") > level_rank("from_level")).alias("is_escalation"),
        "usage_percent",
    )


def flapping_series(
    history: DataFrame, window_duration: timedelta = 15 * MINUTE, min_burst: int = 4
) -> DataFrame:
    """Return the days on which a series changed level at least ``min_burst`` times within ``window_duration``."""
    transitions = checkpoint(
        level_transitions(history).selectExpr(
            *SERIES_KEYS, "changed_at", "trace_id", "1 AS one"
        )
    )
    bursts = with_trailing_aggregates(
        transitions,
        SERIES_KEYS,
        "changed_at",
        "trace_id",
        {"burst": TrailingAggregate(SUM, "one", window_duration)},
    )
    return (
        bursts.groupBy(*SERIES_KEYS, F.to_date("changed_at").alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            F.max("burst").alias("peak_burst"),
            F.expr("min_by(changed_at, struct(-burst, changed_at))").alias("peak_at"),
        )
        .where(F.col("peak_burst") >= min_burst)
    )


def _reading_intervals(history: DataFrame, max_hold: timedelta) -> DataFrame:
    readings = reading_series(history).annotate(next_at=following("published_at")).rows
    return readings.withColumn(
        "held_until", F.least("next_at", F.col("published_at") + max_hold)
    )


def time_in_level(history: DataFrame, max_hold: timedelta = MAX_HOLD) -> DataFrame:
    """Sum the microseconds each series spent at each level per day, splitting intervals at midnight."""
    day_start = F.col("level_day").cast("timestamp_ntz")
    overlap_micros = micros_between(
        F.greatest("published_at", day_start), F.least("held_until", day_start + DAY)
    )
    return (
        _reading_intervals(history, max_hold)
        .withColumn(
            "level_day",
            F.expr("explode(sequence(date(published_at), date(held_until)))"),
        )
        .withColumns({"micros": overlap_micros, "level": alert_level("usage_percent")})
        .groupBy(*SERIES_KEYS, "level_day")
        .agg(
            *(
                F.expr(f"sum(if(level = '{level}', micros, 0))").alias(
                    f"{level}_micros"
                )
                for level in LEVELS
            ),
            F.sum("micros").alias("held_micros"),
        )
        .where("held_micros > 0")
        .selectExpr(
            "* EXCEPT (held_micros)", "critical_micros / held_micros AS critical_share"
        )
    )


def concurrent_criticals(
    history: DataFrame, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Count concurrently critical servers per resource, with one row for each change in the count."""
    deltas = (
        _reading_intervals(history, max_hold)
        .where(F.col("usage_percent") >= THRESHOLDS.critical)
        .selectExpr(
            "resource_name",
            "stack(2, published_at, 1, held_until, -1) AS (changed_at, change)",
        )
        .groupBy("resource_name", "changed_at")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    timeline = Series.of(checkpoint(deltas), ["resource_name"], ["changed_at"])
    return timeline.annotate(critical_servers=running(SUM, "change")).rows.drop(
        "change"
    )
