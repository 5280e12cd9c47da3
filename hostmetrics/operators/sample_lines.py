"""Parse lines from collectors' CSV and JSON files into typed samples. Malformed lines never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from hostmetrics.functions import let
from hostmetrics.functions.json_text import parse_json_strict
from hostmetrics.functions.times import parse_iso_timestamp
from hostmetrics.operators.columns import with_column_once
from hostmetrics.schemas import HOST_SAMPLES

# Regex for a CSV field of each type. Timestamps are validated later, together with those from JSON lines.
_CSV_FIELDS = {
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|NaN",
    TimestampNTZType(): r"[-\d:.T]+",
}
_CSV_LINE = (
    r"\A"
    + ",".join(f"(?:{_CSV_FIELDS[field.dataType]})?" for field in HOST_SAMPLES)
    + r"\z"
)

# The sample schema as DDL, with the timestamp left as a string.
_FIELDS = ", ".join(
    f"{field.name} {'string' if field.name == 'sampled_at' else field.dataType.typeName()}"
    for field in HOST_SAMPLES
)


def _from_csv(text: Column) -> Column:
    # The regex rejects malformed input that the CSV parser would accept; the parser still detects integer overflow.
    parsed = F.from_csv(
        text, f"{_FIELDS}, corrupt string", {"columnNameOfCorruptRecord": "corrupt"}
    )
    valid_record = let(
        parsed,
        lambda record: F.when(record["corrupt"].isNull(), record.dropFields("corrupt")),
    )
    return F.when(text.rlike(_CSV_LINE), valid_record)


def parse_sample_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, replacing it with ``is_valid``, the nine sample columns and ``raw_line``.

    Files named ``*.jsonl`` contain one JSON object per line; all others contain nine unquoted CSV fields. Blank lines
    and CSV headers are dropped. A line is valid if it has a sample id and every value matches its declared type; ranges
    are not checked. An invalid line keeps its text in ``raw_line`` and has null sample columns.
    """
    text = F.col("line_text")
    is_json = F.col("file_name").endswith(".jsonl")
    data_df = lines.where(
        (F.trim(text) != "") & (is_json | ~text.startswith("sample_id,"))
    )
    sample = F.when(is_json, parse_json_strict(text, f"struct<{_FIELDS}>")).otherwise(
        _from_csv(text)
    )
    values = {
        name: "_time" if name == "sampled_at" else f"_sample.{name}"
        for name in HOST_SAMPLES.names
    }
    return (
        with_column_once(
            with_column_once(data_df, "_sample", sample),
            "_time",
            parse_iso_timestamp("_sample.sampled_at"),
        )
        .selectExpr(
            "*",
            "_sample.sample_id IS NOT NULL AND isnull(_time) = isnull(_sample.sampled_at) AS is_valid",
        )
        .selectExpr(
            *(name for name in lines.columns if name != "line_text"),
            "is_valid",
            *(
                f"if(is_valid, {value}, NULL) AS {name}"
                for name, value in values.items()
            ),
            "if(is_valid, NULL, line_text) AS raw_line",
        )
    )
