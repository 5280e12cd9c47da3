"""Alert routing: mute alerts during maintenance windows and attribute alerts to network zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import ipv4_to_int
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.intervals import coverage_steps
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS, archive_readings
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import THRESHOLDS


def mute_in_maintenance(
    history: DataFrame, maintenance_windows: DataFrame
) -> DataFrame:
    """Return each warning and critical reading with the count and lowest ID of the maintenance windows covering it."""
    join_keys = ["server_name", "scope"]
    scoped_windows = maintenance_windows.withColumnRenamed("resource_name", "scope")
    coverage = coverage_steps(
        scoped_windows, join_keys, "window_id", "starts_at", "ends_at"
    )
    alerts = archive_readings(history, at_least=THRESHOLDS.warning)
    # Look up each reading twice: in resource-specific windows and in server-wide windows (null scope).
    scoped_alerts = alerts.withColumn(
        "scope", F.expr("explode(array(resource_name, NULL))")
    )
    coverage_changes = checkpoint(coverage.withColumnRenamed("at", "published_at"))
    window_count = F.expr("coalesce(sum(entry.covering), 0)")
    return (
        join_as_of(
            scoped_alerts, coverage_changes, join_keys, "published_at", "trace_id"
        )
        .groupBy(alerts.columns)
        .agg(
            (window_count > 0).alias("is_muted"),
            window_count.alias("covering_windows"),
            F.min("entry.lowest_id").alias("window_id"),
        )
    )


def _parse_valid_ranges(network_ranges: DataFrame) -> DataFrame:
    cidr_pattern = r"\A([^/]*)/(\d+)\z"
    parsed = network_ranges.withColumns(
        {
            "network": ipv4_to_int(F.regexp_extract("cidr", cidr_pattern, 1)),
            "length": F.regexp_extract("cidr", cidr_pattern, 2).try_cast("int"),
        }
    )
    return parsed.where("network IS NOT NULL AND length <= 32").selectExpr(
        "cidr", "zone_name", "length", "shiftright(network, 32 - length) AS prefix"
    )


def alerts_by_zone(history: DataFrame, network_ranges: DataFrame) -> DataFrame:
    """Count readings and alerts per network zone, using longest prefix match on the IP address.

    Each address is truncated to every prefix length in use (at most 33), turning the range lookup into an equi-join.
    """
    valid_ranges = _parse_valid_ranges(network_ranges)
    prefix_lengths = valid_ranges.select(F.collect_set("length")).first()[0]
    usage = F.col("usage_percent")
    readings = Series.of(
        archive_readings(history, "ip_address"),
        SERIES_KEYS,
        READING_ORDER,
        drop_copies=True,
    ).rows
    address_counts = readings.groupBy(*SERIES_KEYS, "ip_address").agg(
        F.count("*").alias("readings"),
        F.count_if(usage >= THRESHOLDS.info).alias("alerts"),
        F.count_if(usage >= THRESHOLDS.critical).alias("criticals"),
    )
    counts_with_zone = (
        address_counts.withColumn("address", ipv4_to_int("ip_address"))
        .withColumn("length", F.explode_outer(F.lit(prefix_lengths).cast("array<int>")))
        .withColumn("prefix", F.expr("shiftright(address, 32 - length)"))
        .join(valid_ranges, ["length", "prefix"], "left")
        .groupBy(address_counts.columns)
        .agg(
            F.expr(
                "min_by(zone_name, struct(-length, cidr)) FILTER (WHERE cidr IS NOT NULL)"
            ).alias("zone_name")
        )
        .fillna({"zone_name": "unknown"})
    )
    return counts_with_zone.groupBy("zone_name", "resource_name").agg(
        *(
            F.sum(column).alias(column)
            for column in ("readings", "alerts", "criticals")
        ),
        F.count_distinct("server_name").alias("servers"),
    )
