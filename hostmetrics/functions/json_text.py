"""Strict JSON parsing, and serialization that matches the wire format exactly."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostmetrics.functions import ColumnOrName, as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Generated randomly per process so that producers cannot predict it.
_SENTINEL = secrets.token_hex(12)


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the given DDL type. Return null unless the entire text is one standard JSON value of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results when some fields don't match the
    schema. To catch both cases, the text is embedded as the first of exactly two fields in a wrapper object, whose
    corrupt-record column flags type mismatches. The keys are unpredictable, so the input cannot close the object
    early and inject those fields itself.
    """
    sentinel_keys = [_SENTINEL, f"end {_SENTINEL}"]

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["corrupt"].isNull() & (
            F.map_keys(wrapper["values"]) == F.lit(sentinel_keys)
        )
        return F.when(is_valid, wrapper["values"][_SENTINEL])

    wrapped_json = F.concat(
        F.lit(f'{{"values":{{"{sentinel_keys[0]}":'),
        as_column(text),
        F.lit(f',"{sentinel_keys[1]}":null}}}}'),
    )
    return let(
        F.from_json(
            wrapped_json,
            f"values map<string, {data_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def to_compact_json(value: Column) -> Column:
    """Serialize to JSON without whitespace, preserving column order and including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def quote_json(text: ColumnOrName) -> Column:
    """Encode text as a JSON string. ``to_json`` rejects bare strings, so serialize an array and strip its brackets."""
    json_array = F.to_json(F.array(text))
    return F.substring(
        json_array.cast("binary"), 2, F.octet_length(json_array) - 2
    ).cast("string")


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string. Return null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))
