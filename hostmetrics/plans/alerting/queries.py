"""Entry points for the alerting jobs, which read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.plans.alerting import (
    episodes,
    incidents,
    levels,
    routing,
    sketches,
    summaries,
)
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "metric_history")


def alert_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and servers by day, resource and reported level, including all subtotals."""
    return summaries.level_summary(_load_history(spark, data_dir))


def regrade_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how readings would be reclassified under the strict, relaxed and quiet thresholds."""
    return summaries.reclassify_readings(_load_history(spark, data_dir))


def top_servers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten servers per day and resource, ranked by critical readings and then peak usage."""
    return summaries.top_servers(_load_history(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every escalation and de-escalation per server and resource."""
    return levels.level_transitions(_load_history(spark, data_dir))


def flapping_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flapping resources, whose frequent level changes cause noisy alerts."""
    return levels.flapping_series(_load_history(spark, data_dir))


def time_in_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at each level per server, resource and day, for service-level reports."""
    return levels.time_in_level(_load_history(spark, data_dir))


def concurrent_critical_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrently critical servers to detect alert storms."""
    return levels.concurrent_criticals(_load_history(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive above-normal readings into episodes, with their peak, escalation and recovery."""
    return episodes.alert_episodes(_load_history(spark, data_dir))


def sustained_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that open after three consecutive critical readings and clear below the warning threshold."""
    return episodes.sustained_alerts(_load_history(spark, data_dir))


def mute_alerts_in_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning and critical readings, flagging those muted by a maintenance window."""
    return routing.mute_in_maintenance(
        _load_history(spark, data_dir),
        load_table(spark, data_dir, "maintenance_windows"),
    )


def alerts_by_network_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and alerts per network zone and resource."""
    return routing.alerts_by_zone(
        _load_history(spark, data_dir), load_table(spark, data_dir, "network_ranges")
    )


def approx_alerting_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerting servers per hour and trailing 24 hours from stored hourly sketches."""
    sketch_table = Table(spark, new_scratch_path(spark, "alert-sketches"), "hour_start")
    sketch_table.overwrite_periods(
        sketches.hourly_alert_sketches(_load_history(spark, data_dir))
    )
    return sketches.alerting_servers(sketch_table.read())


def approx_noisy_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers that account for roughly 1% or more of a resource's warning and critical readings."""
    return sketches.noisy_servers(_load_history(spark, data_dir))


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group critical readings that are close in time and share a server or IP address into fleet-wide incidents."""
    return incidents.incident_groups(
        incidents.incident_members(_load_history(spark, data_dir))
    )


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the servers and resources most likely to be the root cause of each multi-server incident."""
    history = _load_history(spark, data_dir)
    placements = load_table(spark, data_dir, "host_placements")
    return incidents.rank_root_causes(
        incidents.incident_members(history), history, placements
    )
