"""Append topic messages to the metric archive and downsample old records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import (
    HOUR,
    MICROSECOND,
    bucket_number,
    timestamp_ntz_literal,
)
from hostmetrics.operators.decoding import accepted_messages, deduplicate_deliveries
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS
from hostmetrics.schemas import METRIC_HISTORY
from hostmetrics.sources.merging import filter_new_rows
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.sources.table import Table
from hostmetrics.wire import THRESHOLDS


def store_archive(history: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with the given metric records, partitioned by ``published_at``."""
    return Table(history.sparkSession, path, "published_at").overwrite(
        history.select(METRIC_HISTORY.names)
    )


def merge_topic(archive: Table, records: DataFrame) -> DataFrame:
    """Append and return the topic's metric messages that are not yet archived. Existing rows are never rewritten."""
    messages = checkpoint(
        deduplicate_deliveries(accepted_messages(records)).select(METRIC_HISTORY.names)
    )
    archive.append(
        filter_new_rows(messages, archive.read(), ["trace_id"])
        if archive.exists
        else messages
    )
    return archive.read_last_written()


def retention_reason(cutoff: datetime) -> Column:
    """Return the reason a record was retained. Only meaningful for records that ``apply_retention`` keeps."""
    return (
        F.when(F.col("published_at") >= timestamp_ntz_literal(cutoff), "recent")
        .when(F.col("usage_percent").between(THRESHOLDS.info, 100), "alert")
        .otherwise("hourly_peak")
    )


def downsample_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate records and, before the cutoff, keep only alerts and the hourly peak per server and resource."""
    should_downsample = retention_reason(cutoff) == "hourly_peak"
    peak_order = F.struct(-F.col("usage_percent"), *READING_ORDER)
    peaks = (
        history.where(
            (F.col("published_at") < timestamp_ntz_literal(cutoff))
            & F.col("usage_percent").between(0, 100)
        )
        .groupBy(*SERIES_KEYS, bucket_number("published_at", HOUR))
        .agg(F.min_by(F.struct(*history.columns), peak_order).alias("peak"))
        .select("peak.*")
    )
    return (
        history.where(~should_downsample)
        .distinct()
        .unionByName(peaks.where(should_downsample))
    )


def apply_retention(
    archive: Table, cutoff: datetime, since: datetime | None = None
) -> Table:
    """Downsample the archive atomically, so an interrupted run leaves it unchanged.

    Only partitions that start before the cutoff or contain duplicates are rewritten. A daily job can pass the previous
    cutoff as ``since`` to skip partitions it has already downsampled.
    """
    periods = {
        period
        for period in archive.periods
        if since is None or period >= archive.period_at(since)
    }
    expired_periods = {
        period
        for period in periods
        if period <= archive.period_at(cutoff - MICROSECOND)
    }
    duplicates = (
        archive.read(periods - expired_periods)
        .groupBy("trace_id", "published_at")
        .count()
        .where("count > 1")
    )
    periods_to_rewrite = expired_periods | archive.periods_of(duplicates)
    return archive.replace(
        periods_to_rewrite, downsample_history(archive.read(periods_to_rewrite), cutoff)
    )
