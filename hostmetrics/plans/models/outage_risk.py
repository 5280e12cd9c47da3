"""Predict the risk that a host goes down within minutes, using a model trained on past outages."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE, bucket_number, timestamp_ntz_literal
from hostmetrics.operators.readings import complete_usage
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import THRESHOLDS

HORIZON = 10 * MINUTE

_USAGES = ("cpu_usage", "memory_usage", "disk_usage")
_WORST_USAGE = f"greatest({', '.join(_USAGES)})"

# A prior of one pseudo-observation per class: an idle host stays up and a saturated host goes down. It keeps the fit
# well-defined for a fleet with no outages yet.
_PRIOR = "VALUES (0D, 0D, 0D, false), (100D, 100D, 100D, true)"


def label_samples(usage: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``fails_soon``: whether an outage of the host starts after the sample, within the horizon.

    Time is bucketed by the horizon, so only the last outage in the sample's bucket and the first in the next bucket
    matter. Each sample therefore joins to at most one row, regardless of the number of outage tickets.
    """
    outage_buckets = (
        outages.withColumn("blocks_ahead", F.expr("explode(array(0, 1))"))
        .groupBy(
            "host_id",
            (bucket_number("started_at", HORIZON) - F.col("blocks_ahead")).alias(
                "block"
            ),
        )
        .agg(
            F.expr("max(started_at) FILTER (WHERE blocks_ahead = 0)").alias(
                "last_in_block"
            ),
            F.expr("min(started_at) FILTER (WHERE blocks_ahead = 1)").alias(
                "first_in_next"
            ),
        )
    )
    sampled_at = F.col("sampled_at")
    fails_soon = (F.col("last_in_block") > sampled_at) | (
        F.col("first_in_next") <= sampled_at + HORIZON
    )
    # Checkpoint so this side of the join gets its own shuffle, which lets Spark split skewed partitions.
    outage_buckets = checkpoint(outage_buckets)
    joined = usage.withColumn("block", bucket_number(sampled_at, HORIZON)).join(
        outage_buckets, ["host_id", "block"], "left"
    )
    return joined.select(
        *usage.columns, fails_soon.eqNullSafe(True).alias("fails_soon")
    )


def _features() -> Column:
    """Build the feature vector: the maximum usage, and how far it and each resource's usage exceed the thresholds.

    The hinge features capture the steep rise in risk near full usage.
    """
    hinge_features = (
        f"greatest({usage} - {threshold}D, 0) / {100 - threshold}D"
        for usage in (*_USAGES, _WORST_USAGE)
        for threshold in (THRESHOLDS.info, THRESHOLDS.critical)
    )
    return array_to_vector(
        F.expr(f"array({_WORST_USAGE} / 100, {', '.join(hinge_features)})")
    ).alias("features")


def train_risk_model(
    samples: DataFrame, outages: DataFrame, cutoff: datetime, model_path: str
) -> None:
    """Fit a logistic regression on data available at the cutoff and save it to ``model_path``, which must not exist.

    Samples within one horizon of the cutoff are excluded, because their labels were not yet known.
    """
    eligible_samples = complete_usage(
        samples.where(F.col("sampled_at") < timestamp_ntz_literal(cutoff - HORIZON))
    ).distinct()
    labelled = label_samples(
        eligible_samples,
        outages.where(F.col("started_at") < timestamp_ntz_literal(cutoff)),
    )
    examples = labelled.select(*_USAGES, "fails_soon").union(
        samples.sparkSession.sql(_PRIOR)
    )
    training = checkpoint(
        examples.select(_features(), F.col("fails_soon").cast("double").alias("label"))
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.1, tol=1e-3)
    estimator.fit(training).save(model_path)


def score_risk(samples: DataFrame, model_path: str) -> DataFrame:
    """Return ``worst_usage`` and the saved model's ``risk`` for distinct samples with valid CPU, memory and disk usage."""
    usage = complete_usage(samples).distinct()
    scored = GeneralizedLinearRegressionModel.load(model_path).transform(
        usage.select("*", _features())
    )
    return scored.selectExpr(
        "sample_id",
        "host_id",
        "sampled_at",
        f"{_WORST_USAGE} AS worst_usage",
        "prediction AS risk",
    )
