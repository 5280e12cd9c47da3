"""Explicit schemas for the input tables. Timestamps are local and have no time zone."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BYTES = BinaryType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One observation of a host's counters. Rows with the same sample_id are exact duplicates.
HOST_SAMPLES = _table(
    sample_id=_LONG,
    sampled_at=_TIME,
    host_id=_LONG,
    subnet=_LONG,
    cpu_ratio=_DOUBLE,
    mem_total_bytes=_LONG,
    mem_free_bytes=_LONG,
    disk_total_bytes=_LONG,
    disk_usable_bytes=_LONG,
)

# Raw lines from the collectors' CSV and JSON files, numbered in delivery order.
SAMPLE_LINES = _table(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)

# Raw topic records as consumed from a broker.
TOPIC_RECORDS = _table(
    log_offset=_LONG,
    partition_no=_LONG,
    topic=_TEXT,
    appended_at=_TIME,
    msg_key=_BYTES,
    msg_value=_BYTES,
)

# Archive of published metric records. Rows with the same trace_id are exact duplicates.
METRIC_HISTORY = _table(
    trace_id=_TEXT,
    published_at=_TIME,
    resource_name=_TEXT,
    usage_percent=_DOUBLE,
    alert_level=_TEXT,
    server_name=_TEXT,
    ip_address=_TEXT,
)

# Inventory log: each placement is effective from valid_from until the host's next entry.
HOST_PLACEMENTS = _table(
    placement_id=_LONG,
    host_id=_LONG,
    valid_from=_TIME,
    site=_TEXT,
    rack=_TEXT,
    host_role=_TEXT,
)

# Intervals in which a server's alerts are muted. Null resource_name means all resources; null ends_at means still open.
MAINTENANCE_WINDOWS = _table(
    window_id=_LONG,
    server_name=_TEXT,
    resource_name=_TEXT,
    starts_at=_TIME,
    ends_at=_TIME,
    reason=_TEXT,
)

HOST_OUTAGES = _table(
    outage_id=_LONG, host_id=_LONG, started_at=_TIME, ended_at=_TIME, cause=_TEXT
)

NETWORK_RANGES = _table(cidr=_TEXT, zone_name=_TEXT)

TABLES = {
    "host_samples": HOST_SAMPLES,
    "sample_lines": SAMPLE_LINES,
    "topic_records": TOPIC_RECORDS,
    "metric_history": METRIC_HISTORY,
    "host_placements": HOST_PLACEMENTS,
    "maintenance_windows": MAINTENANCE_WINDOWS,
    "host_outages": HOST_OUTAGES,
    "network_ranges": NETWORK_RANGES,
}
