"""Per-host and per-series baselines, as an alternative to fixed fleet-wide thresholds."""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import timestamp_ntz_literal
from hostmetrics.operators.columns import with_column_once
from hostmetrics.operators.percentiles import value_at_or_above_percentile, with_rank
from hostmetrics.operators.readings import (
    SERIES_KEYS,
    archive_readings,
    complete_usage,
    host_series,
)
from hostmetrics.operators.scans import MIN, SUM, overall, overall_count
from hostmetrics.operators.series import Series
from hostmetrics.wire import THRESHOLDS

# The percentile of a series' history used as the threshold for each alert level.
LEVEL_PERCENTILES = {"info": 90, "warning": 95, "critical": 99}

_FEATURES = {"x": "cpu_usage", "y": "memory_usage", "z": "disk_usage"}


def anomaly_scores(
    samples: DataFrame, min_score: float = 16.0, min_samples: int = 30
) -> DataFrame:
    """Find samples whose combination of CPU, memory and disk usage is anomalous for their host.

    The score is the squared Mahalanobis distance from the host's mean. Each variance is regularized by adding 1, so
    small fluctuations in a near-constant resource are not flagged as anomalies.
    """
    feature_pairs = list(combinations_with_replacement(_FEATURES, 2))
    with_sums = host_series(complete_usage(samples)).annotate(
        n=overall_count(),
        **{f"sum_{a}": overall(SUM, usage) for a, usage in _FEATURES.items()},
        **{
            f"sum_{a}{b}": overall(SUM, F.expr(f"{_FEATURES[a]} * {_FEATURES[b]}"))
            for a, b in feature_pairs
        },
    )
    sample_columns = ("sample_id", "host_id", "sampled_at", *_FEATURES.values())
    centered = with_sums.rows.where(F.col("n") >= min_samples).selectExpr(
        *sample_columns,
        *(f"{usage} - sum_{a} / n AS {a}" for a, usage in _FEATURES.items()),
        *(
            f"(sum_{a}{b} - sum_{a} * sum_{b} / n) / n + {int(a == b)} AS {a}{b}"
            for a, b in feature_pairs
        ),
    )
    # Eliminating x and then y leaves three uncorrelated residuals, whose standardized squares sum to the score.
    residuals = centered.selectExpr(
        *sample_columns,
        "x * x / xx AS score_x",
        *(f"{a} - x * x{a} / xx AS {a}" for a in "yz"),
        *(f"{a}{b} - x{a} * x{b} / xx AS {a}{b}" for a, b in ("yy", "yz", "zz")),
    )
    score = "score_x + y * y / yy + pow(z - y * yz / yy, 2) / (zz - yz * yz / yy)"
    return (
        with_column_once(residuals, "score", F.expr(score))
        .where(F.col("score") > min_score)
        .select(*sample_columns, "score")
    )


def learned_thresholds(
    history: DataFrame, cutoff: datetime, min_readings: int = 30
) -> DataFrame:
    """Learn per-series thresholds from readings before the cutoff, and count the alerts they would have raised since.

    A series with fewer than ``min_readings`` training readings falls back to the fixed thresholds.
    """
    usage = F.col("usage_percent")
    is_test = F.col("published_at") >= timestamp_ntz_literal(cutoff)
    usage_series = Series.of(
        archive_readings(history),
        SERIES_KEYS,
        ["usage_percent", "trace_id"],
        drop_copies=True,
    )
    with_percentiles = with_rank(usage_series, counted=~is_test).annotate(
        **{
            level: overall(MIN, value_at_or_above_percentile(usage, percent))
            for level, percent in LEVEL_PERCENTILES.items()
        }
    )
    is_learned = F.col("size") >= min_readings
    thresholds = {
        f"{level}_from": F.when(is_learned, F.col(level)).otherwise(
            getattr(THRESHOLDS, level)
        )
        for level in LEVEL_PERCENTILES
    }
    backtest_thresholds = {
        "learned_alerts": F.col("info_from"),
        "learned_criticals": F.col("critical_from"),
        "fixed_alerts": THRESHOLDS.info,
        "fixed_criticals": THRESHOLDS.critical,
    }
    return (
        with_percentiles.rows.withColumns(thresholds)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if(~is_test).alias("training_readings"),
            F.count_if(is_test).alias("test_readings"),
            F.first(is_learned).alias("is_learned"),
            *(F.first(threshold).alias(threshold) for threshold in thresholds),
            *(
                F.count_if(is_test & (usage >= threshold)).alias(name)
                for name, threshold in backtest_thresholds.items()
            ),
        )
    )
