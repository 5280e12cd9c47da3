"""Estimate the probability that a resource becomes critical, using a Markov chain over the alert levels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import SECOND
from hostmetrics.plans.alerting.levels import readings_with_previous_level
from hostmetrics.wire import LEVELS

# counts[a][b] is the number of transitions from level a to level b. Each iteration allows one more step to reach
# critical, the last level. A level with no observed outgoing transitions is absorbing and never reaches critical.
_REACHES_CRITICAL = """
    aggregate(sequence(1, horizon), array(0D, 0D, 0D), (reach, step) -> transform(counts, to ->
        (to[0] * reach[0] + to[1] * reach[1] + to[2] * reach[2] + to[3]) / greatest(to[0] + to[1] + to[2] + to[3], 1)
    ))
"""


def escalation_odds(
    history: DataFrame,
    horizons: Sequence[int] = (1, 5, 15, 60),
    max_gap: timedelta = 90 * SECOND,
) -> DataFrame:
    """Return the probability of reaching critical within each horizon (in ticks), per resource and non-critical level."""
    transitions = readings_with_previous_level(history).where(
        F.col("published_at") <= F.col("previous_at") + max_gap
    )
    transition_counts = (
        F.array(
            *(
                F.expr(f"count_if(from_level = '{source}' AND to_level = '{target}')")
                for target in LEVELS
            )
        )
        for source in LEVELS[:-1]
    )
    return (
        transitions.groupBy("resource_name")
        .agg(F.array(*transition_counts).alias("counts"))
        .select(
            "*", F.posexplode(F.lit(list(LEVELS[:-1]))).alias("level", "from_level")
        )
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .selectExpr(
            "resource_name",
            "from_level",
            "horizon",
            "aggregate(counts[level], 0L, (total, it) -> total + it) AS observed_steps",
            f"{_REACHES_CRITICAL}[level] AS probability",
        )
        .where("observed_steps > 0")
    )
