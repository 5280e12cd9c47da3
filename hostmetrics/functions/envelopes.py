"""Parse metric message envelopes from the raw bytes of topic records."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column, let
from hostmetrics.functions.json_text import parse_json_strict, decode_utf8
from hostmetrics.wire import BODY_MEMBERS, HEADER_MEMBERS

SECTIONS = {"header": HEADER_MEMBERS, "body": BODY_MEMBERS}

USAGE_MEMBER = "usagePercent"
MEMBERS = [*HEADER_MEMBERS, *BODY_MEMBERS]

# List characters explicitly: Java's regex engine checks them with one table lookup, but makes a separate call per range.
_CANONICAL_CHAR_PATTERN = f"[{string.ascii_letters}{string.digits} _.:/@+-]"


def _build_envelope_schema() -> str:
    def build_section_schema(section: str) -> str:
        fields = (
            f"{field} {'double' if field == USAGE_MEMBER else 'string'}"
            for field in SECTIONS[section]
        )
        return f"{section} struct<{', '.join(fields)}>"

    return f"struct<{build_section_schema('header')}, {build_section_schema('body')}>"


def _build_canonical_pattern(double_encoded: bool) -> str:
    """Build a regex for the canonical producer format: compact ASCII JSON with fields in wire order and no nulls."""
    outer_quote, quote = ('"', r'\\"') if double_encoded else ("", '"')
    string_pattern = f"{quote}({_CANONICAL_CHAR_PATTERN}*+){quote}"
    number_pattern = r"((?:0|[1-9]\d?\d?)\.\d{1,17})"

    def build_section_pattern(section: str) -> str:
        fields = (
            f"{quote}{field}{quote}:{number_pattern if field == USAGE_MEMBER else string_pattern}"
            for field in SECTIONS[section]
        )
        return rf"{quote}{section}{quote}:\{{{','.join(fields)}\}}"

    return rf"\A{outer_quote}\{{{build_section_pattern('header')},{build_section_pattern('body')}\}}{outer_quote}\z"


def is_wrapped(value: ColumnOrName) -> Column:
    """Check whether the payload looks double-encoded, i.e. starts like a JSON string."""
    return as_column(value).cast("string").rlike(r'\A[ \t\r\n]*"')


def unwrap_text(value: ColumnOrName) -> Column:
    """Decode the bytes as UTF-8 and unwrap the outer JSON string, if any. Return null if either step fails."""
    text = decode_utf8(value)
    return F.when(is_wrapped(value), parse_json_strict(text, "string")).otherwise(text)


def parse_canonical_envelope(value: ColumnOrName) -> Column:
    """Parse a message in the canonical producer format, or return null for any other format.

    This is the fast path for ``parse_envelope_values``: one regex match is much cheaper than parsing JSON twice.
    """
    text = as_column(value).cast("string")

    def extract_delimited_values(double_encoded: bool) -> Column:
        replacement = '"'.join(
            f"${group_index}" for group_index in range(1, len(MEMBERS) + 1)
        )
        return F.regexp_replace(
            text, rf"{_build_canonical_pattern(double_encoded)}|\A(?s:.*)", replacement
        )

    # All groups are empty only for non-canonical input, since a matched usage value is never empty.
    values = F.when(
        text.startswith('"'), extract_delimited_values(double_encoded=True)
    ).otherwise(extract_delimited_values(double_encoded=False))
    return F.split(F.nullif(values, F.lit('"' * (len(MEMBERS) - 1))), '"')


def parse_envelope_values(value: ColumnOrName) -> Column:
    """Return the ten header and body fields as a string array in wire order, or null for an invalid record.

    A valid record is a UTF-8 JSON object, plain or double-encoded, with a header object and a body object whose usage
    is a number, null or absent. Unknown fields are ignored.
    """

    def to_array(envelope: Column) -> Column:
        fields = (
            envelope[section][field].cast("string")
            for section in SECTIONS
            for field in SECTIONS[section]
        )
        return F.when(
            envelope["header"].isNotNull() & envelope["body"].isNotNull(),
            F.array(*fields),
        )

    return F.coalesce(
        parse_canonical_envelope(value),
        let(parse_json_strict(unwrap_text(value), _build_envelope_schema()), to_array),
    )
