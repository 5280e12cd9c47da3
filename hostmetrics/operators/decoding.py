"""Decode topic records into typed columns. Malformed records never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.envelopes import parse_envelope_values
from hostmetrics.functions.identifiers import uuid_to_bytes, bytes_to_uuid
from hostmetrics.functions.rules import get_first_failed_rule
from hostmetrics.functions.times import parse_iso_timestamp
from hostmetrics.operators.columns import with_column_once
from hostmetrics.wire import HEADER_COLUMNS, METRIC_COLUMNS, METRIC_MESSAGE

# Deduplication keeps the record that sorts first by these columns for each trace id.
DELIVERY_ORDER = ("appended_at", "partition_no", "log_offset")


def decode_messages(records: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the ten header and body fields; see ``parse_envelope_values`` for the validation rules.

    All fields of an invalid record are null. ``published_at`` is also null if it is not a valid timestamp.
    """
    fields = (
        f"_values[{index}] AS {name}"
        for index, name in enumerate((*HEADER_COLUMNS, *METRIC_COLUMNS))
    )
    return (
        with_column_once(records, "_values", parse_envelope_values("msg_value"))
        .selectExpr("* EXCEPT (_values)", "_values IS NOT NULL AS is_valid", *fields)
        .withColumns(
            {
                "published_at": parse_iso_timestamp("published_at"),
                "usage_percent": F.expr("double(usage_percent)"),
            }
        )
    )


def rejection_reason() -> Column:
    """Return the reason a decoded record can't be loaded into a metric table, or null if it passes validation."""
    return get_first_failed_rule(
        {
            "undecodable": F.col("is_valid"),
            "other_type": F.col("msg_type") == METRIC_MESSAGE.message_type,
            "no_trace_id": F.col("trace_id") != "",
            "bad_timestamp": F.col("published_at").isNotNull(),
            "no_resource": F.col("resource_name").isNotNull(),
        }
    )


def accepted_messages(records: DataFrame) -> DataFrame:
    """Decode records and return those valid for a metric table, including duplicates from retries."""
    return decode_messages(records).where(rejection_reason().isNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate rows. A UUID ``trace_id`` dominates the compressed row size, so it is shuffled as 16 bytes."""
    packed = messages.withColumn("_uuid", uuid_to_bytes("trace_id"))
    deduplicated = packed.withColumn(
        "trace_id", F.when(F.isnull("_uuid"), F.col("trace_id"))
    ).distinct()
    return deduplicated.withColumn(
        "trace_id", F.coalesce("trace_id", bytes_to_uuid("_uuid"))
    ).drop("_uuid")


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return the earliest delivered metric record for each trace id, with its append time, partition and offset."""
    earliest = F.min(F.struct(*DELIVERY_ORDER, "published_at", *METRIC_COLUMNS)).alias(
        "first"
    )
    columns = ("published_at", *METRIC_COLUMNS, *DELIVERY_ORDER)
    return (
        messages.groupBy("trace_id")
        .agg(earliest)
        .select("trace_id", *(f"first.{name}" for name in columns))
    )
