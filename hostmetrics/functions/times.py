"""Arithmetic, formatting and parsing for ``timestamp_ntz`` values.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` convert a ``timestamp_ntz`` using the session
time zone, which shifts timestamps that fall in a daylight-saving gap. These helpers do not depend on that time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column
from hostmetrics.wire import DEFAULT_TIME_PATTERN

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def floor_time(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket. Bucket sizes that evenly divide a day align to midnight."""
    return as_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND") * F.pmod(
        epoch_micros(timestamp), bucket_size // MICROSECOND
    )


def bucket_number(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing the timestamp, counted from the Unix epoch."""
    micros = epoch_micros(timestamp)
    bucket_micros = F.lit(bucket_size // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def datetime_to_bucket_number(timestamp: datetime, bucket_size: timedelta) -> int:
    """Compute ``bucket_number`` for a Python datetime."""
    return (timestamp - _EPOCH) // bucket_size


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the message header: ISO 8601, always with seconds, without trailing fractional zeros."""
    return F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a message header timestamp, truncating to microseconds. Return null for other formats or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def time_text(timestamp: ColumnOrName, pattern: str | None = None) -> Column:
    """Format a timestamp with a Spark datetime pattern. Fractional seconds are truncated, not rounded."""
    # The JSON writer is the only built-in that applies a pattern to a timestamp_ntz without a time zone conversion.
    json_array = F.to_json(
        F.array(as_column(timestamp).cast("timestamp_ntz")),
        {"timestampNTZFormat": pattern or DEFAULT_TIME_PATTERN},
    )
    return F.when(
        as_column(timestamp).isNotNull(), F.get_json_object(json_array, "$[0]")
    )
