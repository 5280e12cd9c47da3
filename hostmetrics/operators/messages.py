"""Serialize rows as keyed JSON messages. Every step is a shuffle-free projection that supports batch and streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import deterministic_trace_id
from hostmetrics.functions.json_text import to_compact_json, quote_json
from hostmetrics.functions.times import format_iso_timestamp, time_text
from hostmetrics.wire import BODY_MEMBERS, METRIC_MESSAGE, MessageKind

# Column names to use directly as JSON fields, or a mapping of JSON field names to columns.
Body = Sequence[str] | Mapping[str, str]


def add_trace_ids(
    df: DataFrame, from_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``trace_id``: a deterministic UUID derived from ``from_columns`` if given, or a random UUID per row."""
    return df.withColumn(
        "trace_id", deterministic_trace_id(*from_columns) if from_columns else F.uuid()
    )


def add_header_time(df: DataFrame, time_col: str | None = None) -> DataFrame:
    """Add ``header_time``: ``time_col``, or the current local time, in the header's ISO format."""
    return df.withColumn(
        "header_time", format_iso_timestamp(time_col or F.localtimestamp())
    )


def format_time(
    df: DataFrame,
    time_col: str | None = None,
    pattern: str | None = None,
    output_col: str = "time_text",
) -> DataFrame:
    """Add ``output_col``: ``time_col``, or the current local time, as a human-readable string."""
    return df.withColumn(output_col, time_text(time_col or F.localtimestamp(), pattern))


def wrap_envelope(
    df: DataFrame, body: Body = BODY_MEMBERS, kind: MessageKind = METRIC_MESSAGE
) -> DataFrame:
    """Add the ``header`` and ``body`` structs. Requires the ``trace_id`` and ``header_time`` columns."""
    field_mapping = body if isinstance(body, Mapping) else {name: name for name in body}
    header_struct = F.struct(
        F.lit(kind.message_type).alias("type"),
        F.lit(kind.source).alias("source"),
        F.col("trace_id").alias("traceId"),
        F.col("header_time").alias("timestamp"),
        F.lit(kind.version).alias("version"),
    )
    body_struct = F.struct(
        *(F.col(column).alias(field) for field, column in field_mapping.items())
    )
    return df.withColumns({"header": header_struct, "body": body_struct})


def encode_messages(
    envelopes: DataFrame, double_encode: bool = METRIC_MESSAGE.double_encode
) -> DataFrame:
    """Add ``msg_value``: the envelope as JSON. Metrics topic consumers expect it double-encoded as a JSON string."""
    envelope_json = to_compact_json(F.struct("header", "body"))
    return envelopes.withColumn(
        "msg_value", quote_json(envelope_json) if double_encode else envelope_json
    )


def key_by_server(
    df: DataFrame, key_col: str = "server_name", topic: str = METRIC_MESSAGE.topic
) -> DataFrame:
    """Add ``topic`` and ``msg_key``. The broker preserves message order per key."""
    return df.withColumns({"topic": F.lit(topic), "msg_key": F.col(key_col)})


def to_messages(
    df: DataFrame,
    body: Body = BODY_MEMBERS,
    kind: MessageKind = METRIC_MESSAGE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows with ``trace_id``, ``header_time`` and ``server_name`` to messages, with ``keep`` columns first."""
    encoded = encode_messages(wrap_envelope(df, body, kind), kind.double_encode)
    return key_by_server(encoded, topic=kind.topic).select(
        *keep, "topic", "msg_key", "msg_value"
    )
