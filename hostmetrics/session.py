"""Spark session setup for the CLI, and the settings that the library reads from any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS_CONF = "spark.hostmetrics.sliceRows"
PERIOD_HOURS_CONF = "spark.hostmetrics.periodHours"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint in every micro-batch; let Spark delete those files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs milliseconds per column expression, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "hostmetrics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Master and sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "250000"))


def period_hours(spark: SparkSession, default: int) -> int:
    """Return the number of hours per partition for newly created tables. Partitions never span midnight."""
    hours = int(spark.conf.get(PERIOD_HOURS_CONF, str(default)))
    if hours < 1 or 24 % hours:
        raise ValueError(f"{PERIOD_HOURS_CONF} must divide 24, not be {hours}")
    return hours
