"""Export the archive as OpenMetrics text files for backfilling a time-series database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.times import SECOND, bucket_number
from hostmetrics.functions.usage import to_thousandths
from hostmetrics.operators.readings import READING_ORDER, SERIES_KEYS, archive_readings
from hostmetrics.sources.scratch import materialize

METRIC_NAME = "host_resource_usage_percent"
FIRST_LINE, LAST_LINE = f"# TYPE {METRIC_NAME} gauge", "# EOF"

_POINT_KEYS = (*SERIES_KEYS, "epoch_millis")
_LABEL_VALUE_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_LINE_PATTERN = rf"\A{METRIC_NAME}\{{resource={_LABEL_VALUE_PATTERN},server={_LABEL_VALUE_PATTERN}\}}"


def export_series(history: DataFrame, output_dir: str) -> None:
    """Write the latest reading per series and millisecond to a new directory. Timestamps are treated as UTC.

    Output is range-partitioned by series and time, so a large series can span files. Each file can be loaded on its own.
    """
    epoch_millis = bucket_number("published_at", SECOND / 1000).alias("epoch_millis")
    latest_usage = F.max(F.struct(*READING_ORDER, "usage_percent"))[
        "usage_percent"
    ].alias("usage")
    points = materialize(
        archive_readings(history).groupBy(*SERIES_KEYS, epoch_millis).agg(latest_usage)
    )
    if points.isEmpty():
        history.sparkSession.range(1, numPartitions=1).select(
            F.lit(f"{FIRST_LINE}\n{LAST_LINE}")
        ).write.text(output_dir)
        return
    labels = map(_escape_label, ("resource_name", "server_name"))
    numeric_fields = map(
        _format_thousandths, (to_thousandths("usage"), F.col("epoch_millis"))
    )
    line = F.format_string(
        f'{METRIC_NAME}{{resource="%s",server="%s"}} %s %s', *labels, *numeric_fields
    )
    # The first row of each partition also emits the file's header and footer lines.
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    (
        points.repartitionByRange(*_POINT_KEYS)
        .withColumn(
            "parts", F.when(is_first_row, F.lit([0, 1, 2])).otherwise(F.lit([1]))
        )
        .select(*points.columns, F.explode("parts").alias("part"))
        .sortWithinPartitions("part", *_POINT_KEYS)
        .select(F.array(F.lit(FIRST_LINE), line, F.lit(LAST_LINE))[F.col("part")])
        .write.option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def read_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported data points as ``server_name``, ``resource_name``, ``epoch_millis`` and ``line_text``."""
    line = F.col("value")
    return (
        spark.read.text(input_dir, lineSep="\n")
        .where(~line.startswith("#"))
        .select(
            _unescape_label(F.regexp_extract(line, _LINE_PATTERN, 2)).alias(
                "server_name"
            ),
            _unescape_label(F.regexp_extract(line, _LINE_PATTERN, 1)).alias(
                "resource_name"
            ),
            F.replace(F.substring_index(line, " ", -1), F.lit("."))
            .cast("long")
            .alias("epoch_millis"),
            line.alias("line_text"),
        )
    )


def _format_thousandths(count_of_thousandths: Column) -> Column:
    return (count_of_thousandths * F.expr("0.001BD")).cast("string")


def _escape_label(name: str) -> Column:
    return F.replace(
        F.regexp_replace(name, r'[\\"]', r"\\$0"), F.lit("\n"), F.lit(r"\n")
    )


def _unescape_label(label: Column) -> Column:
    """Unescape a label value, splitting on escaped backslashes first so they can't start another escape sequence."""

    def unescape_part(part: Column) -> Column:
        return F.replace(
            F.replace(part, F.lit(r"\n"), F.lit("\n")), F.lit(r"\""), F.lit('"')
        )

    return F.array_join(F.transform(F.split(label, r"\\\\"), unescape_part), "\\")
