"""Host downtime and error budget burn rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE, micros_between
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.intervals import chain_spans
from hostmetrics.operators.readings import SERIES_KEYS, located_samples
from hostmetrics.operators.series import Series
from hostmetrics.plans.alerting.levels import time_in_level
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import LEVELS


def merge_tickets(
    samples: DataFrame, outages: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Return one row per outage with its lowest ``outage_id``, ticket count and the start of the host's next outage.

    Tickets that overlap or are within ``max_gap`` of each other are merged, so an outage filed twice counts once.
    """
    tickets = Series.of(
        checkpoint(_fill_ticket_end_times(samples, outages)),
        ["host_id"],
        ["started_at", "outage_id"],
    )
    return (
        chain_spans(tickets, "started_at", "ended_at", max_gap)
        .groupBy("host_id", "chain_start", "chain_end", "next_chain_start")
        .agg(F.min("outage_id"), F.count("*"))
        .toDF(
            "host_id",
            "started_at",
            "ended_at",
            "next_started_at",
            "outage_id",
            "tickets",
        )
    )


def compute_host_downtime(
    samples: DataFrame, outages: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Compute the merged outage count, total downtime, MTTR and MTBF of each host that has tickets."""
    downtime = micros_between("started_at", "ended_at")
    return (
        merge_tickets(samples, outages, max_gap)
        .groupBy("host_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("*").alias("outages"),
            F.sum(downtime).alias("downtime_micros"),
            F.avg(downtime).alias("mean_repair_micros"),
            F.avg(micros_between("ended_at", "next_started_at")).alias(
                "mean_uptime_micros"
            ),
        )
    )


def _fill_ticket_end_times(samples: DataFrame, outages: DataFrame) -> DataFrame:
    """Fill missing or invalid end times from the host's next sample, falling back to the start time (zero downtime)."""
    has_valid_end = F.expr("coalesce(ended_at >= started_at, false)")
    open_tickets = outages.where(~has_valid_end).select(
        "outage_id", "host_id", "started_at"
    )
    host_samples = located_samples(samples).join(open_tickets, "host_id", "left_semi")
    sample_times = host_samples.selectExpr("host_id", "sampled_at AS started_at")
    imputed = join_as_of(
        open_tickets,
        sample_times,
        ["host_id"],
        "started_at",
        "outage_id",
        with_next=True,
    ).select(
        *open_tickets.columns,
        F.coalesce("next_entry.started_at", "started_at").alias("ended_at"),
    )
    return imputed.union(outages.where(has_valid_end).select(imputed.columns))


def compute_error_budget_burn(
    history: DataFrame, budget: float = 0.01, window_days: int = 7
) -> DataFrame:
    """Compute each series' burn rate, where ``budget`` is the fraction of observed time allowed at the critical level.

    A burn rate of 1 consumes exactly the budget. It is exhausted if the rate over the last ``window_days`` exceeds 1.
    """
    observed_micros = sum(F.col(f"{level}_micros") for level in LEVELS)
    # The window input has one row per series and day.
    window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.unix_date("level_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        time_in_level(history)
        .select(
            *SERIES_KEYS,
            "level_day",
            observed_micros.alias("observed_micros"),
            "critical_micros",
            (F.col("critical_share") / budget).alias("daily_burn"),
            (
                F.sum("critical_micros").over(window)
                / F.sum(observed_micros).over(window)
                / budget
            ).alias("trailing_burn"),
        )
        .withColumn("is_exhausted", F.col("trailing_burn") > 1)
    )
