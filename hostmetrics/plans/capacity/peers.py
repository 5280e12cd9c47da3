"""Outlier detection among hosts with the same role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.operators.percentiles import (
    value_at_or_above_percentile,
    percentile,
    with_rank,
)
from hostmetrics.operators.readings import cpu_samples
from hostmetrics.operators.scans import MIN, overall
from hostmetrics.operators.series import Series
from hostmetrics.plans.capacity.inventory import current_placements
from hostmetrics.sources.scratch import checkpoint


def cpu_outliers(
    samples: DataFrame,
    placements: DataFrame,
    min_peers: int = 4,
    min_deviation: float = 0.1,
    mad_multiplier: float = 3.0,
) -> DataFrame:
    """Flag outliers in daily median CPU load, using the median and median absolute deviation (MAD) of each host's role."""
    host_day_keys = ["host_id", "sample_day"]
    loads = (
        cpu_samples(samples)
        .withColumn("sample_day", F.to_date("sampled_at"))
        .drop("sampled_at")
    )
    host_medians = (
        with_rank(
            Series.of(
                loads, host_day_keys, ["cpu_ratio", "sample_id"], drop_copies=True
            )
        )
        .rows.groupBy(host_day_keys)
        .agg(percentile("cpu_ratio", 50).alias("host_median"))
    )
    host_roles = current_placements(placements).select("host_id", "host_role").dropna()
    peer_medians = _with_peer_median(
        host_medians.join(host_roles, "host_id"), "host_median", "peer_median"
    )
    deviations = peer_medians.withColumn(
        "distance", F.expr("abs(host_median - peer_median)")
    )
    exceeds_threshold = F.col("distance") > F.greatest(
        F.lit(min_deviation), F.col("peer_spread") * mad_multiplier
    )
    return _with_peer_median(deviations, "distance", "peer_spread").select(
        *host_day_keys,
        "host_role",
        "host_median",
        "peers",
        "peer_median",
        "peer_spread",
        ((F.col("peers") >= min_peers) & exceeds_threshold).alias("is_outlier"),
    )


def _with_peer_median(
    hosts: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    ranked_peers = with_rank(
        Series.of(
            checkpoint(hosts), ["sample_day", "host_role"], [value_column, "host_id"]
        )
    )
    annotated = ranked_peers.annotate(
        **{output_column: overall(MIN, value_at_or_above_percentile(value_column, 50))}
    )
    return annotated.rows.withColumn("peers", F.col("size")).drop("rank", "size")
