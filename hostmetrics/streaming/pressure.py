"""Detect critical CPU readings that coincide with memory pressure on the same server."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.times import MICROSECOND, MINUTE, floor_time
from hostmetrics.operators.readings import archive_readings
from hostmetrics.operators.scans import MAX, SUM
from hostmetrics.operators.trailing import TrailingAggregate, with_trailing_aggregates
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.sources.table import Table
from hostmetrics.streaming.runner import StreamRun, hourly_table
from hostmetrics.wire import THRESHOLDS

_IS_CRITICAL_CPU = f"resource_name = 'CPU' AND usage_percent >= {THRESHOLDS.critical}D"
_IS_HIGH_MEMORY = f"resource_name = 'Memory' AND usage_percent >= {THRESHOLDS.warning}D"


def pressure_readings(history: DataFrame) -> DataFrame:
    """Filter the archived readings to match candidates: critical CPU readings and high memory readings."""
    return archive_readings(history).where(f"{_IS_CRITICAL_CPU} OR {_IS_HIGH_MEMORY}")


def match_pressure(readings: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return critical CPU readings that have high memory readings within ``tolerance``, with their count and peak."""
    event_time = F.col("published_at")
    cpu_df = readings.where(_IS_CRITICAL_CPU).select(
        "trace_id",
        "server_name",
        event_time,
        F.col("usage_percent").alias("cpu_percent"),
        (event_time + tolerance).alias("seen_from"),
    )
    memory_df = readings.where(_IS_HIGH_MEMORY).selectExpr(
        "trace_id",
        "server_name",
        "published_at AS seen_from",
        "usage_percent",
        "1 AS one",
    )
    # Each CPU reading's trailing window ends at its upper bound. The extra microsecond includes the lower bound.
    window_duration = 2 * tolerance + MICROSECOND
    aggregates = {
        "memory_readings": TrailingAggregate(SUM, "one", window_duration),
        "peak_memory_percent": TrailingAggregate(MAX, "usage_percent", window_duration),
    }
    events_df = cpu_df.unionByName(memory_df, allowMissingColumns=True)
    matched_df = with_trailing_aggregates(
        events_df,
        ["server_name"],
        "seen_from",
        "trace_id",
        aggregates,
        event_time.isNotNull(),
    )
    return matched_df.where("memory_readings > 0").select(
        "trace_id", "server_name", event_time, "cpu_percent", *aggregates
    )


def track_pressure(
    history: DataFrame,
    table_path: str,
    run: StreamRun,
    tolerance: timedelta = 2 * MINUTE,
) -> StreamingQuery:
    """Maintain a table of ``match_pressure`` results, regardless of arrival order or lateness; see ``read_pressure``.

    Each server's readings are grouped into time buckets of width ``tolerance``. A new reading can affect CPU readings
    one bucket away, whose memory matches are at most two buckets away, so only those buckets are reprocessed from a
    journal of the readings. A match's aggregates never decrease, so each appended version supersedes the previous one.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        journal = hourly_table(
            batch_df.sparkSession, f"{table_path}/journal", "published_at"
        ).append(batch_df, batch_id)
        table = Table(batch_df.sparkSession, table_path, "published_at")
        if not table.has_applied(batch_id):
            matches = (
                _recompute_matches(journal, batch_df, tolerance)
                if table.exists
                else match_pressure(batch_df, tolerance)
            )
            table.append(matches, batch_id, _get_latest_versions)

    return run.start_on_new_rows(pressure_readings(history), process_batch)


def read_pressure(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest version of each match written by ``track_pressure``."""
    return _get_latest_versions(Table(spark, table_path).read())


def _get_latest_versions(matches: DataFrame) -> DataFrame:
    aggregates = (
        F.max(name).alias(name) for name in ("memory_readings", "peak_memory_percent")
    )
    return matches.groupBy(
        "trace_id", "server_name", "published_at", "cpu_percent"
    ).agg(*aggregates)


def _recompute_matches(
    journal: Table, new_readings: DataFrame, tolerance: timedelta
) -> DataFrame:
    bucket = floor_time("published_at", tolerance)

    def filter_to_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
        return (
            df.withColumn("cell", bucket)
            .join(buckets, ["server_name", "cell"], "left_semi")
            .select(df.columns)
        )

    nearby_buckets = checkpoint(
        new_readings.withColumn("away", F.expr("explode(sequence(-2, 2))"))
        .groupBy(
            "server_name", (bucket + F.lit(tolerance) * F.col("away")).alias("cell")
        )
        .agg(F.min(F.abs("away")).alias("distance"))
    )
    periods = journal.periods_between(
        nearby_buckets, F.col("cell"), F.col("cell") + tolerance
    )
    candidates_df = checkpoint(filter_to_buckets(journal.read(periods), nearby_buckets))
    return filter_to_buckets(
        match_pressure(candidates_df, tolerance), nearby_buckets.where("distance <= 1")
    )
