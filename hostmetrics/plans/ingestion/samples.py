"""Load collector files into the sample table, apply corrections, and quarantine invalid samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.rules import get_failed_rules
from hostmetrics.operators.readings import (
    SAMPLE_COLUMNS,
    VALID_CPU,
    VALID_DISK,
    VALID_MEMORY,
    host_series,
    located_samples,
)
from hostmetrics.operators.sample_lines import parse_sample_lines
from hostmetrics.operators.scans import previous
from hostmetrics.schemas import HOST_SAMPLES
from hostmetrics.sources.merging import (
    insert_missing,
    join_stored_rows,
    filter_new_rows,
    upsert,
)
from hostmetrics.sources.scratch import cached, checkpoint
from hostmetrics.sources.table import Table

# Conditions a valid sample must satisfy, keyed by the rule name reported on failure.
SAMPLE_RULES = {
    "missing_host": "host_id IS NOT NULL",
    "bad_time": "sampled_at >= TIMESTAMP_NTZ '2000-01-01 00:00:00'",
    "bad_subnet": "subnet BETWEEN 0 AND 255",
    "bad_cpu": VALID_CPU,
    "bad_memory": VALID_MEMORY,
    "bad_disk": VALID_DISK,
    "same_instant": "repeats_instant IS NULL",
}

# Columns that identify a sample row's source line, if any. Files from landing directories have no line IDs.
LINEAGE_COLUMNS = {"file_name": "string", "line_id": "long", "line_hash": "binary"}


def ingest_lines(
    lines: DataFrame, table_path: str, quarantine_path: str, overwrite: bool = False
) -> tuple[Table, Table]:
    """Insert valid lines into the sample table, and invalid lines with their file name into the quarantine table.

    Lines already loaded under the same file name are skipped, even if they have since been corrected.
    """
    spark = lines.sparkSession
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    hashed = lines.withColumn(
        "line_hash", F.unhex(F.md5(F.to_json(F.struct(*metadata_columns, "line_text"))))
    )
    with cached(parse_sample_lines(hashed)) as parsed:
        valid = parsed.where("is_valid")
        invalid = parsed.where("NOT is_valid").select(*metadata_columns, "raw_line")
        table = insert_missing(
            Table(spark, table_path, "sampled_at"),
            _to_table_schema(valid),
            ["line_hash"],
            overwrite,
        )
        return table, insert_missing(
            Table(spark, quarantine_path), invalid, invalid.columns, overwrite
        )


def store_samples(samples: DataFrame, path: str) -> Table:
    """Deduplicate samples by ``sample_id`` and insert those not already in the sample table."""
    deduplicated = samples.select(HOST_SAMPLES.names).dropDuplicates(["sample_id"])
    return insert_missing(
        Table(samples.sparkSession, path, "sampled_at"),
        _to_table_schema(deduplicated),
        ["sample_id"],
    )


def _to_table_schema(samples: DataFrame) -> DataFrame:
    lineage = (
        name if name in samples.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in LINEAGE_COLUMNS.items()
    )
    return samples.selectExpr(*HOST_SAMPLES.names, "'unchanged' AS outcome", *lineage)


def merge_corrections(table: Table, lines: DataFrame) -> Table:
    """Upsert samples from valid lines, using the most recently delivered line for each sample.

    ``outcome`` records whether a row was 'inserted' or 'updated' by a merge. If a sample was loaded more than once,
    all of its rows are updated. Lines that match the stored values are ignored, so the merge is idempotent.
    """
    sample = F.struct(*HOST_SAMPLES.names)
    versions = parse_sample_lines(lines).where("is_valid").groupBy("sample_id")
    latest = checkpoint(
        versions.agg(F.max_by(sample, "line_id").alias("latest")).select("latest.*")
    )
    stored_sample = F.struct(*(f"stored.{name}" for name in HOST_SAMPLES.names))
    changes = join_stored_rows(latest, table.read(), "sample_id").where(
        sample != stored_sample
    )
    outcome = F.expr(
        "if(stored IS NULL OR stored.outcome = 'inserted', 'inserted', 'updated')"
    )
    upsert(
        table,
        changes.withColumn("outcome", outcome).select(
            "*", *(f"stored.{name}" for name in LINEAGE_COLUMNS)
        ),
    )
    return table


def check_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate and validate samples, adding a ``deliveries`` count and a ``broken_rules`` array."""
    first_values = (
        F.first(name).alias(name) for name in samples.columns if name != "sample_id"
    )
    deduplicated = samples.groupBy("sample_id").agg(
        *first_values, F.count("*").alias("deliveries")
    )
    duplicate_timestamps = (
        host_series(located_samples(samples).select(*SAMPLE_COLUMNS))
        .annotate(previous_at=previous("sampled_at"))
        .rows.where("previous_at = sampled_at")
        .selectExpr("sample_id", "true AS repeats_instant")
    )
    rules = {name: F.expr(condition) for name, condition in SAMPLE_RULES.items()}
    validated = deduplicated.join(duplicate_timestamps, "sample_id", "left").withColumn(
        "broken_rules", get_failed_rules(rules)
    )
    return validated.drop("repeats_instant")


def route_samples_by_validity(
    samples: DataFrame, clean_path: str, quarantine_path: str, overwrite: bool = False
) -> tuple[Table, Table]:
    """Write valid samples to the clean table, and invalid samples with their failed rules to the quarantine table.

    Samples already in either table are skipped, unless ``overwrite`` is set.
    """
    tables = Table(samples.sparkSession, clean_path, "sampled_at"), Table(
        samples.sparkSession, quarantine_path
    )
    validated = checkpoint(check_samples(samples))
    for table in tables:
        if table.exists and not overwrite:
            validated = checkpoint(
                filter_new_rows(
                    validated, table.read(table.periods_of(validated)), ["sample_id"]
                )
            )
    clean = validated.where("size(broken_rules) = 0").select(samples.columns)
    for table, rows in zip(tables, (clean, validated.where("size(broken_rules) > 0"))):
        table.replace(table.periods if overwrite else (), rows)
    return tables
