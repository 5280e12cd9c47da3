"""Correlate critical readings into fleet-wide incidents and rank their likely root causes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import parse_host_id
from hostmetrics.functions.times import MICROSECOND, MINUTE, micros_between
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.graphs import connected_components
from hostmetrics.operators.readings import (
    READING_ORDER,
    SERIES_KEYS,
    archive_readings,
    reading_series,
)
from hostmetrics.operators.scans import (
    MIN,
    following,
    next_non_null,
    overall,
    overall_count,
    previous,
    run_start,
    running_count,
)
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import THRESHOLDS

LINK_GAP = 2 * MINUTE

# Weight of each signal in a root cause candidate's score. Every signal ranges from 0 to 1.
EVIDENCE_WEIGHTS = {"earliness": 0.45, "novelty": 0.25, "spread": 0.2, "severity": 0.1}


def incident_members(history: DataFrame, max_gap: timedelta = LINK_GAP) -> DataFrame:
    """Aggregate critical readings by ``incident``, server, resource and IP address.

    Readings at most ``max_gap`` apart are linked if they share a server or an address. To avoid a self-join, readings
    are sessionized into runs per server and per address, each identified by its first reading. Every reading is then an
    edge between a server run and an address run, and incidents are the connected components of that far smaller graph.
    """
    critical_df = archive_readings(history, "ip_address", at_least=THRESHOLDS.critical)
    server_runs_df = _with_runs(critical_df, "server_name", "server_run", max_gap)
    runs_df = _with_runs(
        checkpoint(server_runs_df), "ip_address", "address_run", max_gap
    )
    members = checkpoint(
        runs_df.groupBy("server_run", "address_run", *SERIES_KEYS, "ip_address").agg(
            F.min("trace_id").alias("lowest_trace_id"),
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("last_at"),
            F.count("*").alias("readings"),
            F.max("usage_percent").alias("peak_usage"),
        )
    )
    edges = members.where(
        "ip_address IS NOT NULL AND server_run != address_run"
    ).select("server_run", "address_run")
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "server_run"
    )
    return members.join(components, "server_run", "left").selectExpr(
        "coalesce(component, server_run) AS incident",
        "* EXCEPT (component, server_run, address_run)",
    )


def _with_runs(
    readings: DataFrame, key: str, run_col: str, max_gap: timedelta
) -> DataFrame:
    series = Series.of(readings, [key], READING_ORDER, drop_copies=True).annotate(
        previous_at=previous("published_at")
    )
    continues_run = F.col("published_at") <= F.col("previous_at") + max_gap
    return series.annotate(**{run_col: run_start("trace_id", continues_run)}).rows.drop(
        "previous_at"
    )


def incident_groups(members: DataFrame) -> DataFrame:
    """Aggregate ``incident_members`` to one row per incident, identified by its smallest trace id."""
    return (
        members.groupBy("incident")
        .agg(
            F.min("lowest_trace_id").alias("incident_id"),
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.count_distinct("server_name").alias("servers"),
            F.count_distinct("ip_address").alias("addresses"),
            F.max("peak_usage").alias("peak_usage"),
        )
        .drop("incident")
    )


def rank_root_causes(
    members: DataFrame, history: DataFrame, placements: DataFrame
) -> DataFrame:
    """Rank each server and resource in a multi-server incident by how likely it is to be the root cause.

    The score is a weighted sum of four signals, which are also returned:

    - ``earliness`` halves with every minute between the incident's start and the candidate's first critical reading.
    - ``novelty`` is the fraction of the series' readings that are not critical, discounting always-saturated resources.
    - ``spread`` is the fraction of the other servers that turned critical later, averaged over three scopes: the
      candidate's rack, its site, and the whole fleet. Failures propagate to nearby servers first.
    - ``severity`` is the peak usage, normalized to the range between the critical threshold and 100.
    """
    candidates = members.groupBy("incident", *SERIES_KEYS).agg(
        F.min("started_at").alias("onset_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_usage").alias("peak_usage"),
    )
    not_critical = F.col("usage_percent") < THRESHOLDS.critical
    novelty = (
        reading_series(history)
        .rows.groupBy(*SERIES_KEYS)
        .agg(F.avg(not_critical.cast("int")).alias("novelty"))
    )
    signals = {
        "earliness": F.pow(
            0.5, micros_between("started_at", "onset_at") / (MINUTE // MICROSECOND)
        ),
        "severity": (F.col("peak_usage") - THRESHOLDS.critical)
        / (100 - THRESHOLDS.critical),
    }
    score = sum(F.col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items())
    scored_df = (
        candidates.join(
            _spread_by_server(members, placements), ["incident", "server_name"]
        )
        .join(novelty, list(SERIES_KEYS))
        .withColumns(signals)
        .withColumns({"score": score, "doubt": -score})
    )
    by_score_desc = Series.of(
        checkpoint(scored_df), ["incident_id"], ["doubt", "onset_at", *SERIES_KEYS]
    )
    return by_score_desc.annotate(cause_rank=running_count()).rows.select(
        "incident_id",
        "cause_rank",
        *SERIES_KEYS,
        "site",
        "rack",
        "onset_at",
        "readings",
        "peak_usage",
        "servers",
        *EVIDENCE_WEIGHTS,
        "score",
    )


def _spread_by_server(members: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the site and rack at onset, and the ``spread``, of each server in a multi-server incident."""
    onsets = members.groupBy("incident", "server_name").agg(
        F.min("started_at").alias("onset_at"),
        F.min("lowest_trace_id").alias("lowest_trace_id"),
    )
    placement_history = placements.selectExpr(
        "host_id", "valid_from AS onset_at", "placement_id", "site", "rack"
    )
    hosts = checkpoint(onsets.withColumn("host_id", parse_host_id("server_name")))
    joined_df = join_as_of(
        hosts, placement_history, ["host_id"], "onset_at", "lowest_trace_id"
    )
    # A scope (the "circle" column) is a prefix of (site, rack). A server with no known placement is only in the
    # fleet-wide scope.
    scopes_expr = "filter(array(array(), array(site), array(site, rack)), it -> it = array_compact(it))"
    scoped_df = joined_df.select(
        *onsets.columns, "entry.site", "entry.rack"
    ).withColumn("circle", F.explode(F.expr(scopes_expr)))
    by_onset = Series.of(
        checkpoint(scoped_df), ["incident", "circle"], ["onset_at", "server_name"]
    ).annotate(
        position=running_count(),
        next_onset_at=following("onset_at"),
        size=overall_count(),
        incident_id=overall(MIN, "lowest_trace_id"),
        started_at=overall(MIN, "onset_at"),
    )
    is_last_at_timestamp = ~F.col("next_onset_at").eqNullSafe(F.col("onset_at"))
    return (
        by_onset.annotate(
            not_later=next_non_null(F.when(is_last_at_timestamp, F.col("position")))
        )
        .rows.groupBy("incident", "server_name", "site", "rack")
        .agg(
            F.min("incident_id").alias("incident_id"),
            F.min("started_at").alias("started_at"),
            F.max("size").alias("servers"),
            F.expr("sum(size - not_later)").alias("followers"),
        )
        .where("servers > 1")
        .withColumn("spread", F.expr("followers / (3 * (servers - 1))"))
    )
