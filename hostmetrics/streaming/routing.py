"""Route alerts from the metrics topic to one topic per level, enriched with host placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.functions.envelopes import unwrap_text
from hostmetrics.functions.identifiers import parse_host_id
from hostmetrics.functions.usage import alert_level
from hostmetrics.operators.as_of import entries_in_force, join_as_of
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.messages import add_header_time, to_messages
from hostmetrics.operators.readings import READING_ORDER
from hostmetrics.schemas import HOST_PLACEMENTS
from hostmetrics.sources.inputs import read_files
from hostmetrics.sources.scratch import checkpoint
from hostmetrics.sources.topic import Topic, publish
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import BODY_MEMBERS, METRIC_MESSAGE, THRESHOLDS

TOPIC_PREFIX = "alerts-"

# Deduplication key for readings.
_READING_COLUMNS = (
    "trace_id",
    "published_at",
    "server_name",
    "resource_name",
    "usage_percent",
)
# JSON fields that an alert adds to the metric message body, mapped to their column names.
_PLACEMENT_MEMBERS = {"site": "site", "rack": "rack", "hostRole": "host_role"}


def route_alerts(
    records: DataFrame, placements_path: str, target: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish each warning and critical reading to its level's topic, deduplicating retries however late they arrive.

    The level is derived from the usage, ignoring the level in the record. Each batch rereads the inventory for the
    entries its alerts need. Alerts for unknown hosts are published without a placement. After a crash, a broker may
    receive the last batch again.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        host_id = parse_host_id("server_name")
        alert_count, min_host_id, max_host_id = batch_df.select(
            F.count("*"), F.min(host_id), F.max(host_id)
        ).first()
        if alert_count:
            inventory = read_files(
                batch_df.sparkSession, placements_path, HOST_PLACEMENTS
            )
            # Unlike the join, this range filter is pushed down to the scan, which skips the row groups of other hosts.
            enriched = _with_placement(
                batch_df,
                inventory.where(F.col("host_id").between(min_host_id, max_host_id)),
            )
            publish(
                checkpoint(enriched),
                target,
                READING_ORDER,
                "server_name",
                _encode,
                batch=batch_key,
            )

    metrics = decode_messages(records).where(
        F.col("msg_type") == METRIC_MESSAGE.message_type
    )
    alerts = metrics.where(
        F.col("published_at").isNotNull()
        & F.col("usage_percent").between(THRESHOLDS.warning, 100)
    )
    return run.start_on_new_rows(
        alerts.select(*_READING_COLUMNS, "ip_address"), process_batch, _READING_COLUMNS
    )


def decode_alerts(records: DataFrame) -> DataFrame:
    """Decode the messages published by ``route_alerts`` into columns."""
    fields_ddl = ", ".join(f"{field}: string" for field in _PLACEMENT_MEMBERS)
    body = F.from_json(unwrap_text("msg_value"), f"body struct<{fields_ddl}>")["body"]
    placement_exprs = (
        f"body.{field} AS {name}" for field, name in _PLACEMENT_MEMBERS.items()
    )
    decoded = decode_messages(records).withColumn("body", body)
    return decoded.selectExpr(
        "topic", "string(msg_key) AS msg_key", *_READING_COLUMNS, *placement_exprs
    )


def _with_placement(alerts: DataFrame, placements: DataFrame) -> DataFrame:
    placement_columns = _PLACEMENT_MEMBERS.values()
    entries = placements.selectExpr(
        "host_id", "valid_from AS published_at", "placement_id", *placement_columns
    )
    keyed_alerts = alerts.withColumns(
        {
            "host_id": parse_host_id("server_name"),
            "reading": F.struct(*_READING_COLUMNS),
        }
    )
    effective_entries = checkpoint(
        entries_in_force(entries, keyed_alerts, ["host_id"], "published_at")
    )
    enriched = join_as_of(
        keyed_alerts, effective_entries, ["host_id"], "published_at", "reading"
    )
    return enriched.select(
        *alerts.columns, *(f"entry.{name}" for name in placement_columns)
    )


def _encode(alerts: DataFrame) -> DataFrame:
    classified = add_header_time(alerts, "published_at").withColumn(
        "alert_level", alert_level("usage_percent")
    )
    messages = to_messages(
        classified, {**BODY_MEMBERS, **_PLACEMENT_MEMBERS}, keep=["alert_level"]
    )
    return messages.withColumn(
        "topic", F.concat(F.lit(TOPIC_PREFIX), "alert_level")
    ).drop("alert_level")
