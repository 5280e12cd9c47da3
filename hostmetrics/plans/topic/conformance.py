"""Conformance checks that validate produced messages against the format consumers expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions import let
from hostmetrics.functions.envelopes import (
    MEMBERS,
    SECTIONS,
    USAGE_MEMBER,
    unwrap_text,
    parse_canonical_envelope,
)
from hostmetrics.functions.identifiers import is_uuid
from hostmetrics.functions.json_text import parse_json_strict
from hostmetrics.functions.rules import get_failed_rules
from hostmetrics.functions.usage import alert_level
from hostmetrics.operators.columns import with_column_once
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.wire import BODY_MEMBERS, HEADER_MEMBERS, METRIC_MESSAGE, RESOURCES

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Infer a value's JSON type from its first character. Strings must already be prefixed with "s".
_JSON_TYPE_SQL = """
    CASE WHEN initial IS NULL THEN 'null'
         WHEN initial = 's' THEN 'string'
         WHEN initial = '{' THEN 'object'
         WHEN initial = '[' THEN 'array'
         WHEN initial IN ('t', 'f') THEN 'boolean'
         ELSE 'number' END
"""


def audit_messages(records: DataFrame) -> DataFrame:
    """Validate records against the message format and return one row per record and violated rule."""
    usage = F.col("usage_percent")
    rules = {
        "bad_trace_id": is_uuid("trace_id"),
        "bad_timestamp": F.col("published_at").isNotNull(),
        "bad_resource": F.col("resource_name").isin(*RESOURCES),
        "bad_usage": usage.between(0, 100),
        "wrong_level": usage.isNull() | (F.col("alert_level") == alert_level(usage)),
        "wrong_key": F.expr("msg_key = binary(server_name)"),
    }
    violations = (
        F.when(~F.col("is_valid"), F.lit(["undecodable"]))
        .when(F.col("msg_type") == METRIC_MESSAGE.message_type, get_failed_rules(rules))
        .otherwise(F.lit(["other_type"]))
    )
    return decode_messages(records).select(
        "partition_no", "log_offset", F.explode(violations).alias("rule_name")
    )


def profile_envelope_schema(records: DataFrame) -> DataFrame:
    """Profile the observed header and body fields and their JSON types per envelope version."""
    fields = (
        _count_envelope_shapes(records)
        .unpivot(
            ["msg_version", "records", "first_seen", "last_seen"],
            ["header", "body"],
            "section",
            "members",
        )
        .selectExpr("*", "posexplode(members) AS (position, member)")
        # If a JSON object has duplicate keys, keep the last occurrence.
        .where(
            "position + array_position(reverse(members.name), member.name) = size(members)"
        )
        .selectExpr("*", "substr(member.name, 2) AS field_name", "member.initial")
    )
    is_known = F.when(
        F.col("section") == "header", F.col("field_name").isin(*HEADER_MEMBERS)
    ).otherwise(F.col("field_name").isin(*BODY_MEMBERS))
    return (
        fields.groupBy(
            "msg_version",
            "section",
            "field_name",
            F.expr(_JSON_TYPE_SQL).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_known", is_known)
    )


def _count_envelope_shapes(records: DataFrame) -> DataFrame:
    """Count records by shape: version, field names and each value's first character. Shapes have low cardinality."""
    shape = F.coalesce(_standard_shape(), _parse_shape())
    return (
        with_column_once(records, "shape", shape)
        .groupBy("shape.msg_version", "shape.header", "shape.body")
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def _standard_shape() -> Column:
    """Return the shape of a message in the canonical layout. Only the version varies, so JSON parsing is skipped."""

    def describe_section(section: str) -> Column:
        type_markers = {
            field: "0" if field == USAGE_MEMBER else "s" for field in SECTIONS[section]
        }
        fields = (
            f"struct('s{field}' AS name, '{marker}' AS initial)"
            for field, marker in type_markers.items()
        )
        return F.expr(f"array({', '.join(fields)})").alias(section)

    def build_shape(version: Column) -> Column:
        return F.when(
            version.isNotNull(),
            F.struct(version.alias("msg_version"), *map(describe_section, SECTIONS)),
        )

    return let(
        parse_canonical_envelope("msg_value")[MEMBERS.index("version")], build_shape
    )


def _parse_shape() -> Column:
    """Derive a message's shape by parsing its JSON.

    The number 5 and the string "5" are indistinguishable when parsed as text, so every string, including keys, is first
    prefixed with "s", which no other JSON value can start with.
    """

    def parse_fields(text: Column) -> Column:
        return F.when(
            text.startswith("{"),
            F.map_entries(F.from_json(text, "map<string, string>")),
        )

    def describe_field(field: Column) -> Column:
        return F.struct(
            field["key"].alias("name"), field["value"].substr(1, 1).alias("initial")
        )

    def build_shape(sections: Column) -> Column:
        versions = F.filter(
            sections["header"], lambda field: field["key"] == "sversion"
        )
        version = F.try_element_at(versions, F.lit(-1))["value"]
        return F.struct(
            F.when(version.startswith("s"), F.substr(version, F.lit(2)))
            .otherwise("unknown")
            .alias("msg_version"),
            *(
                F.transform(sections[section], describe_field).alias(section)
                for section in SECTIONS
            ),
        )

    prefixed_json = F.regexp_replace(
        unwrap_text("msg_value"), _JSON_STRING_PATTERN, '"s$1"'
    )
    raw_sections = parse_json_strict(
        prefixed_json, "struct<sheader string, sbody string>"
    )
    return let(
        let(
            raw_sections,
            lambda raw: F.struct(
                *(parse_fields(raw[f"s{name}"]).alias(name) for name in SECTIONS)
            ),
        ),
        build_shape,
    )
