"""Clean the metric archive: normalize server and resource names, recompute alert levels, and deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.rules import get_first_failed_rule
from hostmetrics.functions.usage import alert_level
from hostmetrics.schemas import METRIC_HISTORY
from hostmetrics.sources.merging import insert_missing
from hostmetrics.sources.table import Table
from hostmetrics.wire import RESOURCES

_CLEAN_OUTCOMES = ("repaired", "unchanged")


def repair_records(history: DataFrame) -> DataFrame:
    """Repair records and add an ``outcome``. Unrepairable records keep their values and report the first failed rule."""
    resource_matches = (
        F.when(F.trim("resource_name").rlike(rf"(?i)\A{name}\z"), name)
        for name in RESOURCES
    )
    repair_exprs = {
        "server_name": F.regexp_replace(
            F.trim("server_name"), r"(?i)\Aserver-(\d+)\z", "Server-$1"
        ),
        "resource_name": F.coalesce(*resource_matches),
        "alert_level": alert_level("usage_percent"),
    }
    versions = history.select(
        F.struct(*METRIC_HISTORY.names).alias("stored"),
        F.struct(
            *(
                repair_exprs.get(name, F.col(name)).alias(name)
                for name in METRIC_HISTORY.names
            )
        ).alias("mended"),
    )
    rules = {
        "no_server": F.col("mended.server_name") != "",
        "bad_resource": F.col("mended.resource_name").isNotNull(),
        "bad_usage": F.col("mended.usage_percent").between(0, 100),
    }
    validated = versions.withColumn("fault", get_first_failed_rule(rules)).selectExpr(
        "if(fault IS NULL, mended, stored) AS record",
        "coalesce(fault, if(mended = stored, 'unchanged', 'repaired')) AS outcome",
    )
    return validated.select("record.*", "outcome")


def repair_archive(
    history: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[Table, Table]:
    """Repair and deduplicate records, then insert each into the clean or quarantine table unless already present."""
    records = repair_records(history)
    is_clean = F.col("outcome").isin(*_CLEAN_OUTCOMES)

    def insert_new_rows(rows: DataFrame, path: str) -> Table:
        return insert_missing(
            Table(history.sparkSession, path, "published_at"),
            rows.distinct(),
            ["trace_id"],
        )

    return insert_new_rows(records.where(is_clean), clean_path), insert_new_rows(
        records.where(~is_clean), quarantine_path
    )
