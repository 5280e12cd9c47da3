"""Readers for input tables and collector files. Schemas are explicit, never inferred."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostmetrics import schemas
from hostmetrics.sources.table import Table

# Spark's default PERMISSIVE mode would turn a malformed line into a row of nulls.
_TEXT_OPTIONS = {
    "csv": {"header": "true", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of ``schemas.TABLES`` from ``<data_dir>/<name>.parquet``."""
    return read_files(spark, input_path(data_dir, name), schemas.TABLES[name])


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    streaming: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files with a known schema as a batch or a stream. CSV files must have a header.

    For batch reads, the path may also point to a ``Table``, so one job's output can be the next job's input.
    """
    if (table := Table(spark, path)).exists:
        if streaming:
            raise ValueError(
                f"{path} is a table, whose rows can change; a stream follows a folder of plain files"
            )
        return table.read().select(schema.names)
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema)
        .format(fmt)
        .options(**{**_TEXT_OPTIONS.get(fmt, {}), **(options or {})})
        .load(path)
    )


def read_samples(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read host samples from Parquet, ORC, JSON or CSV files.

    A JSON or CSV line that is malformed or has no ``sample_id`` fails the job. Use ``read_sample_lines`` for files
    that may contain such lines, so that they can be quarantined.
    """
    samples = read_files(spark, path, schemas.HOST_SAMPLES, fmt, streaming, options)
    if fmt not in _TEXT_OPTIONS:
        return samples
    return samples.where(
        F.assert_true(
            F.isnotnull("sample_id"), f"a line in {path} has no sample_id"
        ).isNull()
    )


def read_sample_lines(
    spark: SparkSession,
    landing_dir: str,
    streaming: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a landing directory recursively, returning ``file_name`` and ``line_text`` for every line.

    A large file may arrive as a directory of that name containing ``part-*`` files, as produced by distributed writers.
    """
    reader = spark.readStream if streaming else spark.read
    lines = (
        reader.format("text")
        .options(**{"recursiveFileLookup": "true", **(options or {})})
        .load(landing_dir)
    )
    encoded_name = F.expr("""if(_metadata.file_name LIKE 'part-%.txt',
              replace(split_part(_metadata.file_path, '/', -2), 'file_name='),
              _metadata.file_name)""")
    # Spark percent-encodes paths but leaves plus signs as they are, which url_decode would turn into spaces.
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line_text"))
