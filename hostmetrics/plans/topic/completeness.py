"""Completeness checks that verify every measurement was published."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import parse_host_id
from hostmetrics.functions.times import SECOND
from hostmetrics.functions.usage import busy_percent, resource_rank
from hostmetrics.operators.as_of import join_as_of
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.readings import cpu_samples
from hostmetrics.operators.scans import previous, run_start
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import RESOURCES


def reassemble_ticks(history: DataFrame, max_gap: timedelta = SECOND) -> DataFrame:
    """Pivot each tick's messages into one wide row and flag ticks with missing messages.

    Messages have no tick id, so a tick ends when the CPU, Memory, Disk sequence restarts or a gap exceeds ``max_gap``.
    """
    messages = history.where(
        F.col("server_name").isNotNull() & F.col("resource_name").isin(*RESOURCES)
    ).select(
        "server_name",
        "published_at",
        "trace_id",
        "usage_percent",
        resource_rank("resource_name").alias("slot"),
    )
    by_server = Series.of(
        messages,
        ["server_name"],
        ["published_at", "slot", "trace_id"],
        drop_copies=True,
    )
    is_same_tick = (F.col("slot") > F.col("previous_slot")) & (
        F.col("published_at") <= F.col("previous_at") + max_gap
    )
    usage_exprs = (
        F.expr(f"max(if(slot = {slot}, usage_percent, NULL))").alias(
            f"{resource.lower()}_percent"
        )
        for slot, resource in enumerate(RESOURCES)
    )
    return (
        by_server.annotate(
            previous_slot=previous("slot"), previous_at=previous("published_at")
        )
        .annotate(first_trace_id=run_start("trace_id", is_same_tick))
        .rows.groupBy("first_trace_id", "server_name")
        .agg(
            F.min("published_at").alias("tick_at"),
            *usage_exprs,
            F.count("*").alias("messages"),
        )
        .withColumn("is_complete", F.col("messages") == len(RESOURCES))
    )


def reconcile_samples(
    samples: DataFrame, records: DataFrame, tolerance: timedelta = 30 * SECOND
) -> DataFrame:
    """Per host and day, count samples with a CPU message within ``tolerance`` and compute the mean absolute difference.

    Each sample is matched to the message nearest in time. Ties are broken by earliest timestamp, then lowest usage.
    """
    published = checkpoint(
        decode_messages(records)
        .where("resource_name = 'CPU'")
        .groupBy(
            parse_host_id("server_name").alias("host_id"),
            F.col("published_at").alias("sampled_at"),
        )
        .agg(F.min("usage_percent").alias("usage_percent"))
        .dropna()
    )
    joined = join_as_of(
        cpu_samples(samples),
        published,
        ["host_id"],
        "sampled_at",
        "sample_id",
        with_next=True,
    )
    previous_gap = F.expr("sampled_at - entry.sampled_at")
    next_gap = F.expr("next_entry.sampled_at - sampled_at")
    nearest = F.when(
        previous_gap <= F.least(next_gap, F.lit(tolerance)), F.col("entry")
    ).when(next_gap <= tolerance, F.col("next_entry"))
    return (
        joined.withColumn(
            "difference", F.abs(busy_percent("cpu_ratio") - nearest["usage_percent"])
        )
        .groupBy("host_id", F.to_date("sampled_at").alias("sample_day"))
        .agg(
            F.count("*").alias("samples"),
            F.count("difference").alias("matched"),
            F.avg("difference").alias("mean_difference"),
        )
    )
