"""Downsampling of raw samples into progressively coarser rollup tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, HOUR, MICROSECOND, MINUTE, floor_time
from hostmetrics.functions.usage import to_thousandths
from hostmetrics.operators.readings import SAMPLE_ORDER, host_series, sample_usage
from hostmetrics.sources.merging import replace_matching
from hostmetrics.sources.table import Table
from hostmetrics.wire import RESOURCES, THRESHOLDS

TIERS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}

_HOST_SERIES_KEYS = ("host_id", "resource_name")


def store_tiers(samples: DataFrame, output_dir: str) -> dict[str, Table]:
    """Write one table per tier under ``output_dir``. The first reads the samples; the rest read the previous tier.

    A run replaces each five-minute bucket (per host and resource) that its samples fall into, so the input must include
    all samples for those buckets. Their parent buckets are recomputed, and all other buckets are left unchanged.
    """
    tables, finer_table, changed = {}, None, None
    for tier, span in TIERS.items():
        table = Table(samples.sparkSession, f"{output_dir}/{tier}", "bucket_start")
        if finer_table is None:
            buckets = _aggregate_samples(samples, span)
        else:
            buckets = _roll_up_buckets(
                (
                    _find_sibling_buckets(finer_table, changed, span)
                    if table.exists
                    else finer_table.read()
                ),
                span,
            )
        with_means = buckets.withColumn(
            "mean_usage", F.expr("usage_thousandths / (1000 * readings)")
        )
        changed = replace_matching(
            table, with_means, [*_HOST_SERIES_KEYS, "bucket_start"]
        )
        tables[tier] = finer_table = table
    return tables


def _find_sibling_buckets(
    finer_table: Table, changed: DataFrame, span: timedelta
) -> DataFrame:
    """Return the stored buckets that share a parent with a changed bucket."""
    parent_start = floor_time("bucket_start", span)
    parents = changed.select(
        *_HOST_SERIES_KEYS, parent_start.alias("parent")
    ).distinct()
    candidates = finer_table.read(
        finer_table.periods_between(
            changed, parent_start, parent_start + (span - MICROSECOND)
        )
    )
    return candidates.withColumn("parent", parent_start).join(
        parents, parents.columns, "left_semi"
    )


def _aggregate_samples(samples: DataFrame, span: timedelta) -> DataFrame:
    """Aggregate samples into time buckets before unpivoting by resource, which processes a third as many rows."""

    def aggregate_resource(resource: str) -> Column:
        usage = F.col(resource)
        return F.struct(
            F.lit(resource).alias("resource_name"),
            F.count(usage).alias("readings"),
            F.min(usage).alias("min_usage"),
            F.max(usage).alias("max_usage"),
            F.max_by(usage, F.when(usage.isNotNull(), F.struct(*SAMPLE_ORDER))).alias(
                "last_usage"
            ),
            F.count_if(usage >= THRESHOLDS.info).alias("alerts"),
            F.sum(to_thousandths(usage)).alias("usage_thousandths"),
        )

    return (
        host_series(sample_usage(samples))
        .rows.groupBy("host_id", floor_time("sampled_at", span).alias("bucket_start"))
        .agg(F.array(*map(aggregate_resource, RESOURCES)).alias("figures"))
        .select("host_id", "bucket_start", F.inline("figures"))
        .where("readings > 0")
    )


def _roll_up_buckets(buckets: DataFrame, span: timedelta) -> DataFrame:
    return buckets.groupBy(
        *_HOST_SERIES_KEYS, floor_time("bucket_start", span).alias("bucket_start")
    ).agg(
        F.sum("readings").alias("readings"),
        F.min("min_usage").alias("min_usage"),
        F.max("max_usage").alias("max_usage"),
        F.max_by("last_usage", buckets["bucket_start"]).alias("last_usage"),
        F.sum("alerts").alias("alerts"),
        F.sum("usage_thousandths").alias("usage_thousandths"),
    )
