"""Disk usage and CPU load forecasts."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    timestamp_ntz_literal,
    micros_between,
)
from hostmetrics.functions.usage import used_percent
from hostmetrics.operators.readings import (
    SAMPLE_COLUMNS,
    SAMPLE_ORDER,
    VALID_DISK,
    cpu_samples,
    host_series,
    located_samples,
)
from hostmetrics.operators.scans import MAX, overall
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.wire import THRESHOLDS

BUCKET = 10 * MINUTE


def disk_forecast(
    samples: DataFrame,
    lookback: timedelta = 7 * DAY,
    min_samples: int = 30,
    min_span: timedelta = 12 * HOUR,
    min_growth: float = 0.01,
) -> DataFrame:
    """Forecast the days until each growing disk is critical and until it is full, by linear regression on recent usage.

    Only samples with the disk's current size are fitted, because a resize causes a step change in usage.
    """
    disk_samples = located_samples(samples).where(VALID_DISK)
    usage = used_percent("disk_total_bytes", "disk_usable_bytes").alias("usage")
    trends = (
        host_series(disk_samples.select(*SAMPLE_COLUMNS, "disk_total_bytes", usage))
        .annotate(latest=overall(MAX, F.struct(*SAMPLE_ORDER, "disk_total_bytes")))
        .rows.where("disk_total_bytes = latest.disk_total_bytes")
        .where(F.col("sampled_at") >= F.col("latest.sampled_at") - lookback)
        .withColumn(
            "day",
            micros_between("latest.sampled_at", "sampled_at") / (DAY // MICROSECOND),
        )
        .groupBy("host_id")
        .agg(
            F.count("*").alias("samples"),
            F.max("sampled_at").alias("last_sampled_at"),
            F.regr_slope("usage", "day").alias("growth_per_day"),
            F.regr_intercept("usage", "day").alias("fitted_usage"),
            (F.max("sampled_at") - F.min("sampled_at")).alias("span"),
        )
    )
    has_enough_data = (F.col("samples") >= min_samples) & (F.col("span") >= min_span)
    return trends.where(
        has_enough_data & (F.col("growth_per_day") > min_growth)
    ).selectExpr(
        "* EXCEPT (span)",
        f"greatest(({THRESHOLDS.critical}D - fitted_usage) / growth_per_day, 0) AS days_to_critical",
        "greatest((100 - fitted_usage) / growth_per_day, 0) AS days_to_full",
    )


def cpu_forecast(samples: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on loads before the cutoff, and return actual and predicted 10-minute loads from the cutoff onward.

    A single ridge regression is fitted for the whole fleet. It predicts the change from the previous load, so with no
    training data the forecast falls back to the previous load.
    """
    dataset = checkpoint(_build_load_features(samples)).withColumn(
        "features", array_to_vector(F.col("pulls"))
    )
    training = dataset.where(
        F.col("bucket_start") + BUCKET <= timestamp_ntz_literal(cutoff)
    )
    backtest = dataset.where(F.col("bucket_start") >= timestamp_ntz_literal(cutoff))
    if training.isEmpty():
        predictions = backtest.withColumn("prediction", F.lit(0.0))
    else:
        labelled = training.withColumn("label", F.expr("actual_load - previous_load"))
        predictions = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(labelled)
            .transform(backtest)
        )
    return predictions.selectExpr(
        "host_id",
        "bucket_start",
        "previous_load",
        "actual_load",
        "least(greatest(previous_load + prediction, 0), 1) AS predicted_load",
    )


def _build_load_features(samples: DataFrame) -> DataFrame:
    """Build lag features for each bucket that directly follows another.

    ``pulls`` holds the last CPU ratio, the rolling mean and the expanding mean as of the previous bucket, each minus
    that bucket's load.
    """
    buckets = (
        host_series(cpu_samples(samples))
        .rows.groupBy("host_id", floor_time("sampled_at", BUCKET).alias("bucket_start"))
        .agg(
            F.avg("cpu_ratio").alias("load"),
            F.max_by("cpu_ratio", F.struct(*SAMPLE_ORDER)).alias("last_ratio"),
        )
    )
    # Window partitions hold at most 144 rows per host and day, regardless of the sampling rate.
    host_window = Window.partitionBy("host_id").orderBy("bucket_start")
    previous_load = F.lag("load").over(host_window)
    lag_features = [
        F.lag("last_ratio").over(host_window),
        F.avg("load").over(host_window.rowsBetween(-6, -1)),
        F.avg("load").over(host_window.rowsBetween(Window.unboundedPreceding, -1)),
    ]
    return buckets.select(
        "host_id",
        "bucket_start",
        F.lag("bucket_start").over(host_window).alias("previous_start"),
        previous_load.alias("previous_load"),
        F.col("load").alias("actual_load"),
        F.array(*(feature - previous_load for feature in lag_features)).alias("pulls"),
    ).where(F.col("previous_start") + BUCKET == F.col("bucket_start"))


def backtest_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE of a ``cpu_forecast`` and of a naive baseline that repeats the previous load."""
    return forecast.selectExpr(
        "count(*) AS buckets",
        "sqrt(avg(pow(predicted_load - actual_load, 2))) AS model_rmse",
        "sqrt(avg(pow(previous_load - actual_load, 2))) AS previous_load_rmse",
    )
