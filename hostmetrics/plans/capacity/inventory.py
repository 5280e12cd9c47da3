"""Reconcile the host inventory with the metrics that hosts report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE, bucket_number, micros_between
from hostmetrics.functions.usage import to_thousandths
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.readings import (
    READING_ORDER,
    SAMPLE_COLUMNS,
    as_readings,
    located_samples,
    sample_usage,
)
from hostmetrics.operators.scans import MAX, previous, running
from hostmetrics.operators.series import Series
from hostmetrics.wire import THRESHOLDS


def current_placements(placements: DataFrame) -> DataFrame:
    """Return the ``site``, ``rack`` and ``host_role`` from each host's latest placement record."""
    latest = F.max(
        F.struct("valid_from", "placement_id", "site", "rack", "host_role")
    ).alias("latest")
    return (
        placements.groupBy("host_id")
        .agg(latest)
        .select("host_id", "latest.site", "latest.rack", "latest.host_role")
    )


def with_placement(
    samples: DataFrame, placements: DataFrame, *columns: str
) -> DataFrame:
    """As-of join distinct samples to their placements, adding the given placement columns as the ``entry`` struct."""
    placement_history = placements.select(
        "host_id", F.col("valid_from").alias("sampled_at"), "placement_id", *columns
    )
    return join_as_of(
        samples, placement_history, ["host_id"], "sampled_at", "sample_id"
    )


def usage_by_placement(samples: DataFrame, placements: DataFrame) -> DataFrame:
    """Roll up usage to rack, site and fleet level, using each host's placement at sample time."""
    samples_with_placement = with_placement(
        sample_usage(samples), placements, "site", "rack"
    ).selectExpr(
        "* EXCEPT (entry)",
        "coalesce(entry.site, 'unknown') AS site",
        "coalesce(entry.rack, 'unknown') AS rack",
    )
    host_stats = (
        as_readings(samples_with_placement)
        .groupBy("resource_name", "site", "rack", "host_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("usage_percent") >= THRESHOLDS.critical).alias(
                "criticals"
            ),
            F.sum(to_thousandths("usage_percent")).alias("usage_thousandths"),
        )
    )
    rack_keys = ["resource_name", "site", "rack"]
    rollup = host_stats.groupingSets(
        [rack_keys, rack_keys[:2], rack_keys[:1]], *rack_keys
    ).agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("host_id").alias("hosts"),
        F.sum("criticals").alias("criticals"),
        F.expr("sum(usage_thousandths) / (1000 * sum(readings))").alias("mean_usage"),
    )
    scope_sql = "CASE WHEN site IS NULL THEN 'fleet' WHEN rack IS NULL THEN 'site' ELSE 'rack' END AS scope"
    return rollup.selectExpr(
        scope_sql,
        "site",
        "rack",
        "resource_name",
        "readings",
        "hosts",
        "criticals",
        "mean_usage",
    )


def inventory_coverage(samples: DataFrame, placements: DataFrame) -> DataFrame:
    """List all reporting or registered hosts, identifying unregistered, never-reporting and late-registered ones."""
    reporting_hosts = (
        with_placement(
            samples.where("host_id IS NOT NULL").select(*SAMPLE_COLUMNS), placements
        )
        .groupBy("host_id")
        .agg(
            F.count("*").alias("samples"),
            F.min("sampled_at").alias("first_sampled_at"),
            F.max("sampled_at").alias("last_sampled_at"),
            F.expr("count_if(entry IS NULL AND sampled_at IS NOT NULL)").alias(
                "unplaced"
            ),
        )
    )
    registered_hosts = placements.groupBy("host_id").agg(
        F.min("valid_from").alias("registered_at")
    )
    return reporting_hosts.join(registered_hosts, "host_id", "full").selectExpr(
        "host_id",
        """CASE WHEN samples IS NULL THEN 'never_reported'
                WHEN registered_at IS NULL THEN 'unregistered'
                ELSE 'covered' END AS coverage""",
        "coalesce(samples, 0) AS samples",
        "first_sampled_at",
        "last_sampled_at",
        "registered_at",
        "if(registered_at IS NULL, 0, coalesce(unplaced, 0)) AS samples_before_registration",
    )


def server_directory(history: DataFrame) -> DataFrame:
    """Summarize the IP address history of every server name in the archive."""
    messages = history.where("server_name IS NOT NULL").selectExpr(
        "server_name",
        "ip_address",
        "ip_address IS NOT NULL AS has_address",
        *READING_ORDER,
    )
    address_stats = (
        Series.of(
            messages, ["server_name", "has_address"], READING_ORDER, drop_copies=True
        )
        .annotate(previous_address=previous("ip_address"))
        .rows.groupBy("server_name", "has_address", "ip_address")
        .agg(
            F.count("*").alias("uses"),
            F.min("published_at").alias("first_use"),
            F.max(F.struct(*READING_ORDER)).alias("last_use"),
            F.expr("count_if(ip_address != previous_address)").alias("moves"),
        )
    )
    return address_stats.groupBy("server_name").agg(
        F.sum("uses").alias("messages"),
        F.min("first_use").alias("first_seen"),
        F.max("last_use.published_at").alias("last_seen"),
        F.count("ip_address").alias("addresses"),
        F.sum("moves").alias("address_changes"),
        F.expr("max_by(ip_address, last_use) FILTER (WHERE has_address)").alias(
            "latest_address"
        ),
        F.expr(
            "min_by(ip_address, struct(-uses, ip_address)) FILTER (WHERE has_address)"
        ).alias("usual_address"),
    )


def sampling_completeness(samples: DataFrame) -> DataFrame:
    """Report missed minutes, the longest gap, duplicates and late-arriving samples per host and day."""
    host_day_keys = ["host_id", "sample_day"]
    sample_times = located_samples(samples).select(
        *SAMPLE_COLUMNS, F.to_date("sampled_at").alias("sample_day")
    )
    delivery_counts = sample_times.groupBy(host_day_keys).agg(
        F.count("*").alias("deliveries")
    )
    arrival_stats = (
        Series.of(sample_times, ["host_id"], ["sample_id"], drop_copies=True)
        .annotate(newest=running(MAX, "sampled_at"))
        .rows.groupBy(host_day_keys)
        .agg(
            F.count("*").alias("samples"),
            F.expr("count_if(sampled_at < newest)").alias("late_samples"),
        )
    )
    gap_stats = (
        Series.of(
            sample_times.drop("sample_id"),
            host_day_keys,
            ["sampled_at"],
            drop_copies=True,
        )
        .with_columns(minute=bucket_number("sampled_at", MINUTE))
        .annotate(
            previous_at=previous("sampled_at"), previous_minute=previous("minute")
        )
        .rows.groupBy(host_day_keys)
        .agg(
            F.expr("count_if(minute IS DISTINCT FROM previous_minute)").alias(
                "minutes_seen"
            ),
            F.expr("max(minute) - min(minute) + 1").alias("minutes_spanned"),
            F.max(micros_between("previous_at", "sampled_at")).alias("longest_gap"),
        )
    )
    return (
        delivery_counts.join(arrival_stats, host_day_keys)
        .join(gap_stats, host_day_keys)
        .selectExpr(
            *host_day_keys,
            "samples",
            "deliveries - samples AS repeats",
            "minutes_seen",
            "minutes_spanned - minutes_seen AS minutes_missed",
            "coalesce(longest_gap, 0) AS longest_gap_micros",
            "late_samples",
        )
    )
