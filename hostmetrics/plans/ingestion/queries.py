"""Ingestion jobs that read from a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.plans.ingestion import archive, compaction, repair, samples
from hostmetrics.schemas import HOST_SAMPLES
from hostmetrics.session import PERIOD_HOURS_CONF, configured
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import new_scratch_path
from hostmetrics.sources.table import Table

RETENTION_CUTOFF = datetime(2025, 2, 28)

_APPENDS = 5
_SMALL_DAILY_FILES = {
    PERIOD_HOURS_CONF: 24,
    "spark.sql.files.maxRecordsPerFile": compaction.FILE_ROWS // 100,
}


def ingest_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collector lines and return the union of the sample and quarantine tables."""
    lines = load_table(spark, data_dir, "sample_lines")
    output_dir = new_scratch_path(spark, "ingest")
    table, quarantine = samples.ingest_lines(
        lines, f"{output_dir}/samples", f"{output_dir}/quarantine"
    )
    combined = table.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return combined.selectExpr(
        "line_id", "raw_line IS NULL AS is_valid", *HOST_SAMPLES.names, "raw_line"
    )


def merge_sample_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected collector samples and return the updated sample table."""
    table = samples.store_samples(
        load_table(spark, data_dir, "host_samples"), new_scratch_path(spark, "samples")
    )
    return (
        samples.merge_corrections(table, load_table(spark, data_dir, "sample_lines"))
        .read()
        .drop(*samples.LINEAGE_COLUMNS)
    )


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined sample and failed validation rule."""
    raw_samples = load_table(spark, data_dir, "host_samples")
    output_dir = new_scratch_path(spark, "validate")
    _, quarantine = samples.route_samples_by_validity(
        raw_samples, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    return quarantine.read().selectExpr(
        "sample_id", "explode(broken_rules) AS rule_name", "host_id", "deliveries"
    )


def merge_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge topic messages into the archive and return it with the new rows flagged."""
    history = load_table(spark, data_dir, "metric_history").distinct()
    table = archive.store_archive(history, new_scratch_path(spark, "archive"))
    inserted = archive.merge_topic(table, load_table(spark, data_dir, "topic_records"))
    flagged = table.read().join(
        inserted.selectExpr("trace_id", "true AS is_new"), "trace_id", "left"
    )
    return flagged.withColumn("is_new", F.col("is_new").isNotNull())


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample old archive partitions and return each remaining row with its retention reason."""
    table = archive.store_archive(
        load_table(spark, data_dir, "metric_history"),
        new_scratch_path(spark, "archive"),
    )
    archive.apply_retention(table, RETENTION_CUTOFF)
    return table.read().withColumn(
        "kept_as", archive.retention_reason(RETENTION_CUTOFF)
    )


def repair_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive and return the clean and quarantined records with their outcomes."""
    history = load_table(spark, data_dir, "metric_history")
    output_dir = new_scratch_path(spark, "repair")
    clean, quarantine = repair.repair_archive(
        history, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    return clean.read().unionByName(quarantine.read())


def compact_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as small files, compact it, and return each row with its file and row number."""
    history = load_table(spark, data_dir, "metric_history")
    path = new_scratch_path(spark, "archive")
    with configured(spark, _SMALL_DAILY_FILES):
        table = Table(spark, path, "published_at")
        for batch_index in range(_APPENDS):
            table.append(
                history.where(
                    F.pmod(F.hash("trace_id"), F.lit(_APPENDS)) == batch_index
                )
            )
    compaction.compact_archive(spark, path, grace=timedelta(0))
    return compaction.with_file_positions(Table(spark, path))
