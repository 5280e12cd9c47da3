"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json
import random
import uuid
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hostmetrics.operators import messages
from hostmetrics.operators.decoding import decode_messages
from hostmetrics.operators.metrics import to_metrics
from hostmetrics.session import configured
from hostmetrics.wire import BODY_MEMBERS, METRIC_COLUMNS, METRIC_MESSAGE, MessageKind
from tests.support import make_samples, make_table, values

PLAIN_JSON_MESSAGE = (
    '{"header":{"type":"SYSTEM_METRICS","source":"resource-service","traceId":"312eeefe-ef62-3dac-85ac-fd4a2798c8ec",'
    '"timestamp":"2024-01-01T00:03:52.824425","version":"v1"},"body":{"resourceName":"Memory","usagePercent":38.197,'
    '"alertLevel":"normal","serverName":"Server-06","ipAddress":"192.168.1.204"}}'
)


def decode(spark, payloads: list):
    rows = [
        (payload.encode() if isinstance(payload, str) else payload,)
        for payload in payloads
    ]
    return decode_messages(make_table(spark, rows, "msg_value binary"))


@pytest.mark.parametrize("double_encode", [True, False])
def test_encoded_message_matches_wire_format(spark, double_encode):
    sample = {
        "sampled_at": datetime(2024, 1, 1, 0, 3, 52, 824425),
        "host_id": 6,
        "mem_free_bytes": 10617743077,
    }
    memory_df = to_metrics(make_samples(spark, sample)).where(
        "resource_name = 'Memory'"
    )
    enriched_df = messages.add_header_time(
        messages.add_trace_ids(memory_df, ["sample_id", "resource_name"]), "sampled_at"
    )
    encoded_df = messages.to_messages(
        enriched_df, kind=replace(METRIC_MESSAGE, double_encode=double_encode)
    )
    expected = json.dumps(PLAIN_JSON_MESSAGE) if double_encode else PLAIN_JSON_MESSAGE
    assert values(encoded_df, *encoded_df.columns) == [
        ("system-resource-metrics", "Server-06", expected)
    ]


def test_message_body_supports_arbitrary_columns(spark):
    schema = "trace_id string, header_time string, server_name string, n array<int>"
    df = make_table(spark, [("t", None, "db", [1])], schema)
    encoded_df = messages.to_messages(
        df, ["n"], MessageKind("COUNTS", "counter", "v9", "counts", double_encode=False)
    )
    header = '{"type":"COUNTS","source":"counter","traceId":"t","timestamp":null,"version":"v9"}'
    assert values(encoded_df, *encoded_df.columns) == [
        ("counts", "db", f'{{"header":{header},"body":{{"n":[1]}}}}')
    ]


def test_all_usage_values_serialize_as_shortest_decimal(spark):
    usage_df = spark.range(100_001).selectExpr("'h' AS header", "id / 1e3 AS body")
    payloads = values(
        messages.encode_messages(usage_df, double_encode=False), "msg_value"
    )
    assert payloads == [f'{{"header":"h","body":{n / 1000}}}' for n in range(100_001)]


def test_defaults_to_random_trace_ids_and_current_timestamp(spark):
    rows = messages.format_time(
        messages.add_header_time(messages.add_trace_ids(spark.range(500)))
    ).collect()
    assert len({row.trace_id for row in rows}) == 500
    assert {uuid.UUID(row.trace_id).version for row in rows} == {4}
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    for text in (rows[0].header_time, rows[0].time_text):
        assert abs(datetime.fromisoformat(text) - now) < timedelta(minutes=2)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_formatting_truncates_and_ignores_session_time_zone(spark, zone):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        (dst_gap_time + timedelta(microseconds=micros),)
        for micros in (0, 120_000, 1, 999_999)
    ] + [(None,)]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        df = messages.add_header_time(
            make_table(spark, timestamps, "t timestamp_ntz"), "t"
        )
        df = messages.format_time(
            messages.format_time(df, "t"), "t", "d.M.yy, \"H'h'\" ss.SSS", "custom"
        )
        assert values(df, "header_time", "time_text", "custom") == [
            ("2025-03-09T02:30:00", "2025-03-09 02:30:00", '9.3.25, "2h" 00.000'),
            ("2025-03-09T02:30:00.12", "2025-03-09 02:30:00", '9.3.25, "2h" 00.120'),
            (
                "2025-03-09T02:30:00.000001",
                "2025-03-09 02:30:00",
                '9.3.25, "2h" 00.000',
            ),
            (
                "2025-03-09T02:30:00.999999",
                "2025-03-09 02:30:00",
                '9.3.25, "2h" 00.999',
            ),
            (None, None, None),
        ]


@pytest.mark.parametrize("double_encode", [True, False])
def test_encode_decode_round_trip(spark, double_encode):
    names = [
        None,
        "",
        "plain",
        'a "quoted" \\ name',
        '\\"',
        "line\nbreak\t\x01",
        "서버 ü 😀",
        "$1",
        "x" * 100_000,
    ]
    usages = [None, 0.0, -0.5, 1e-7, 1e300, 99.999, 1234.5, 1 / 3, 70.0]
    records = [
        ("CPU", usage, None if usage is None else "info", name, "ip")
        for name, usage in zip(names, usages)
    ]
    schema = ", ".join(
        f"{name} {'double' if name == 'usage_percent' else 'string'}"
        for name in METRIC_COLUMNS
    )
    enriched_df = messages.add_header_time(
        messages.add_trace_ids(make_table(spark, records, schema))
    )
    encoded_df = messages.to_messages(
        enriched_df, kind=replace(METRIC_MESSAGE, double_encode=double_encode)
    )
    assert (
        values(
            decode_messages(encoded_df.select(F.col("msg_value").cast("binary"))),
            *METRIC_COLUMNS,
        )
        == records
    )


def test_header_timestamps_are_truncated_to_microseconds_or_null_if_invalid(spark):
    cases = {
        "2024-01-01T00:03:52.123456789": datetime(2024, 1, 1, 0, 3, 52, 123456),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2025-02-29T00:00:00",
                "2024-01-01 00:00:00",
                "2024-01-01T00:00",
                "2024-01-01T00:00:00Z",
            ]
        ),
    }
    decoded_df = decode(
        spark,
        [
            PLAIN_JSON_MESSAGE.replace("2024-01-01T00:03:52.824425", text)
            for text in cases
        ],
    )
    assert values(decoded_df, "is_valid", "published_at") == [
        (True, timestamp) for timestamp in cases.values()
    ]


def parse_body_in_python(payload: bytes) -> tuple | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        envelope = json.loads(payload.decode(), parse_constant=reject_constant)
        if isinstance(envelope, str):
            envelope = json.loads(envelope, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(envelope, dict) or not all(
        isinstance(envelope.get(key), dict) for key in ("header", "body")
    ):
        return None
    if type(envelope["body"].get("usagePercent")) not in (int, float, type(None)):
        return None
    return tuple(envelope["body"].get(field) for field in BODY_MEMBERS)


def test_decoding_fuzzed_messages_matches_standard_json_parser(spark):
    rng = random.Random(0)
    tokens = [
        b"",
        b'"',
        b"\\",
        b'\\"',
        b"\\n",
        b"\n",
        b" ",
        b",",
        b"}",
        b"]",
        b"0",
        b"e",
        b".",
        b"\xff",
        b"\x00",
    ]
    fuzzed_payloads = []
    for original in (
        PLAIN_JSON_MESSAGE.encode(),
        json.dumps(PLAIN_JSON_MESSAGE).encode(),
    ):
        for pos in range(len(original) + 1):
            fuzzed_payloads += [
                original[:pos] + token + original[pos + rng.randrange(3) :]
                for token in tokens
            ]
            fuzzed_payloads.append(original[:pos])
    rows = values(decode(spark, fuzzed_payloads), "is_valid", *METRIC_COLUMNS)
    assert [row[1:] if row[0] else None for row in rows] == [
        parse_body_in_python(payload) for payload in fuzzed_payloads
    ]
    assert 0.2 < sum(row[0] for row in rows) / len(rows) < 0.8
