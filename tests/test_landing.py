"""Tests for long-running topic ingestion with expiring deduplication state."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hostmetrics.operators.messages import add_header_time, to_messages
from hostmetrics.schemas import TOPIC_RECORDS
from hostmetrics.sources.inputs import load_table, read_files
from hostmetrics.sources.table import Table
from hostmetrics.streaming.landing import land_topic
from hostmetrics.streaming.replay import Replay
from hostmetrics.streaming.runner import StreamRun
from tests.support import assert_same_rows, at, run_reference_query, make_table, values

MOMENT = timedelta(milliseconds=1)
DAY = timedelta(days=1)


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    return isolated_session


def land_batch(
    spark, base_dir, state_ttl: timedelta, deliveries: list[tuple[str, int]]
) -> int:
    """Ingest a batch of (trace ID, delivery minute) pairs and return the resulting state store row count."""
    rows = [
        (trace_id, minute, at(minute), at(0), "CPU", 5.0, "normal", "s", None)
        for trace_id, minute in deliveries
    ]
    schema = """trace_id string, log_offset long, appended_at timestamp_ntz, published_at timestamp_ntz,
        resource_name string, usage_percent double, alert_level string, server_name string, ip_address string"""
    readings_df = add_header_time(make_table(spark, rows, schema), "published_at")
    records_df = to_messages(
        readings_df, keep=["log_offset", "appended_at"]
    ).selectExpr(
        "log_offset",
        "0L",
        "topic",
        "appended_at",
        "binary(msg_key)",
        "binary(msg_value)",
    )
    records_df.toDF(*TOPIC_RECORDS.names).coalesce(1).write.mode("append").parquet(
        f"{base_dir}/in"
    )
    stream_df = read_files(spark, f"{base_dir}/in", TOPIC_RECORDS, streaming=True)
    run = StreamRun(f"{base_dir}/progress", drain=True, remember=state_ttl)
    query = land_topic(stream_df, f"{base_dir}/table", f"{base_dir}/quarantine", run)
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def landed(spark, base_dir) -> list[tuple[str, int]]:
    return sorted(
        values(Table(spark, f"{base_dir}/table").read(), "trace_id", "log_offset")
    )


def test_state_is_bounded_and_duplicate_is_reingested_after_expiry(session, tmp_path):
    batches = [
        [(f"{batch}-{n}", 10 * batch + n) for n in range(10)] for batch in range(4)
    ]
    state_row_counts = [
        land_batch(session, tmp_path, MOMENT, batch) for batch in batches
    ]
    assert state_row_counts == [20, 40, 40, 40]
    land_batch(session, tmp_path, MOMENT, [("0-0", 50), ("0-0", 51)])
    assert landed(session, tmp_path) == sorted(
        [("0-0", 50), *(row for batch in batches for row in batch)]
    )


def test_result_is_unaffected_by_arrival_order_or_crash_within_state_ttl(
    session, data_dirs, tmp_path
):
    def start_query(stream_df, run):
        return land_topic(
            stream_df,
            f"{tmp_path}/table",
            f"{tmp_path}/quarantine",
            replace(run, remember=DAY),
        )

    records_df = load_table(session, data_dirs["odd"], "topic_records")
    Replay.of_rows(records_df, F.floor(F.rand(0) * 2.03)).run(start_query, crash_in=1)
    expected = run_reference_query("land_topic_stream", data_dirs["odd"])
    assert_same_rows(
        Table(session, f"{tmp_path}/table").read().select(expected.column_names),
        expected,
    )
    rejected = values(
        Table(session, f"{tmp_path}/quarantine").read(), "partition_no", "log_offset"
    )
    assert len(rejected) == len(set(rejected)) > 0


def test_rejects_zero_state_ttl(tmp_path):
    with pytest.raises(ValueError, match="remember"):
        StreamRun(str(tmp_path), remember=timedelta(0))
