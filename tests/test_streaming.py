"""Tests for streaming jobs with out-of-order rows, restarts, and crashes before the checkpoint commit."""

import uuid
from datetime import datetime, timedelta, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from hostmetrics.operators.messages import add_trace_ids, add_header_time, to_messages
from hostmetrics.operators.metrics import to_metrics
from hostmetrics.plans.publishing.publisher import republish_archive
from hostmetrics.schemas import HOST_PLACEMENTS, HOST_SAMPLES
from hostmetrics.sources.inputs import load_table, read_samples
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import TopicFolder
from hostmetrics.streaming import landing, rollups, routing
from hostmetrics.streaming.monitor import monitor_lines, monitor_samples, publish_stream
from hostmetrics.streaming.replay import Replay
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import METRIC_COLUMNS
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    make_history,
    make_samples,
    make_table,
    values,
)


def read_table(spark, path: str):
    return Table(spark, path).read()


def start_landing(records, path: str, run: StreamRun):
    return landing.land_topic(records, path, f"{path}/quarantine", run)


def replay(df, start_query, path, delivery, crash_in=None) -> str:
    Replay.of_rows(df, delivery).run(
        lambda stream, run: start_query(stream, str(path), run), crash_in
    )
    return str(path)


def test_crash_between_state_commit_and_table_write_counts_rows_exactly_once(
    spark, tmp_path
):
    make_samples(spark, {}, {}).write.parquet(f"{tmp_path}/in")
    samples = read_samples(spark, f"{tmp_path}/in", streaming=True)
    run = StreamRun(f"{tmp_path}/progress", drain=True)
    blocking_file = tmp_path / "hours/data"
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        rollups.track_hourly_usage(samples, f"{tmp_path}/hours", run).awaitTermination()
    assert list(tmp_path.glob("progress/state/0/*/1.*"))
    blocking_file.unlink()
    rollups.track_hourly_usage(samples, f"{tmp_path}/hours", run).awaitTermination()
    assert values(
        read_table(spark, f"{tmp_path}/hours").where("resource_name = 'CPU'"),
        "normal_readings",
    ) == [2]


def test_alerts_are_routed_once_with_point_in_time_placement(spark, tmp_path):
    source = TopicFolder(f"{tmp_path}/metrics")
    target = TopicFolder(f"{tmp_path}/alerts")
    placements = [
        (1, 7, at(0), "north", "r1", "web"),
        (2, 7, at(5), "south", "r2", None),
    ]
    readings = [
        (4, "Server-07", "CPU", 80),
        (4, "Server-7", "CPU", 90),
        (4, None, "CPU", 100),
        (4, "a", "CPU", 79.999),
    ]
    for batch in (readings, [*readings, (5, "Server-07", "CPU", 90)], readings):
        make_table(spark, placements[:1], HOST_PLACEMENTS).write.mode("append").parquet(
            f"{tmp_path}/placements"
        )
        placements = placements[1:]
        republish_archive(make_history(spark, batch), source)
        records = source.read(spark, streaming=True)
        run = StreamRun(f"{tmp_path}/progress", drain=True)
        routing.route_alerts(
            records, f"{tmp_path}/placements", target, run
        ).awaitTermination()
    alerts = routing.decode_alerts(target.read(spark)).orderBy(
        "published_at", "usage_percent"
    )
    assert values(alerts, "topic", "msg_key", "site", "rack", "host_role") == [
        ("alerts-warning", "Server-07", "north", "r1", "web"),
        ("alerts-critical", "Server-7", None, None, None),
        ("alerts-critical", None, None, None, None),
        ("alerts-critical", "Server-07", "south", "r2", None),
    ]
    assert len(list(tmp_path.glob("alerts/segment-*"))) == 2


@pytest.mark.parametrize(
    ("server", "site"), [("Server-07", "north"), ("no such host", None)]
)
def test_routing_prunes_inventory_scan_to_hosts_in_batch(spark, tmp_path, server, site):
    source = TopicFolder(f"{tmp_path}/in")
    target = TopicFolder(f"{tmp_path}/out")
    inventory = tmp_path / "placements"
    inventory.mkdir()
    for host in (7, 900):
        placements = make_table(
            spark, [(host, host, at(0), "north", "r1", "web")], HOST_PLACEMENTS
        )
        pq.write_table(placements.toArrow(), inventory / f"{host}.parquet")
    # Corrupt the data pages so that the footer statistics stay readable but reading rows fails.
    with open(inventory / "900.parquet", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 200)
    republish_archive(make_history(spark, [(4, server, "CPU", 95)]), source)
    run = StreamRun(f"{tmp_path}/progress", drain=True)
    routing.route_alerts(
        source.read(spark, streaming=True), str(inventory), target, run
    ).awaitTermination()
    assert values(routing.decode_alerts(target.read(spark)), "msg_key", "site") == [
        (server, site)
    ]


def test_deduplication_state_is_bounded_by_ttl(spark, tmp_path):
    run = StreamRun(f"{tmp_path}/p", drain=True, remember=timedelta(milliseconds=1))
    new_ids = []
    state_rows = []
    for batch_id in range(4):
        spark.range(20).selectExpr(f"id % 10 + {batch_id * 10} AS id").write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
        query = run.start_on_new_rows(
            stream, lambda batch_df, _: new_ids.extend(values(batch_df, "id"))
        )
        query.awaitTermination()
        state_rows.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert (sorted(new_ids), state_rows) == (list(range(40)), [10, 20, 20, 20])


@pytest.mark.parametrize("query", ["monitor_stream"])
def test_live_monitor_publishes_every_record_with_unique_id_and_current_timestamp(
    query, result, data_dir
):
    metric_cols = list(METRIC_COLUMNS)
    assert_same_rows(
        result.select(metric_cols),
        run_reference_query("sample_metrics", data_dir).select(metric_cols),
    )
    assert result["msg_key"] == result["server_name"]
    constants = (
        result.group_by(["topic", "msg_type", "msg_source", "msg_version"])
        .aggregate([])
        .to_pylist()
    )
    assert [list(row.values()) for row in constants] == [
        ["system-resource-metrics", "SYSTEM_METRICS", "resource-service", "v1"]
    ]
    assert (
        len({uuid.UUID(trace_id) for trace_id in result["trace_id"].to_pylist()})
        == result.num_rows
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(
        abs(ts - now) < timedelta(hours=6)
        for ts in pc.unique(result["published_at"]).to_pylist()
    )


@pytest.mark.parametrize("query", ["monitor_sample_files"])
def test_file_monitor_publishes_three_messages_per_valid_line(
    spark, query, result, data_dir
):
    lines = run_reference_query("ingest_sample_files", data_dir)
    samples = spark.createDataFrame(
        lines.filter(lines["is_valid"]).select(HOST_SAMPLES.names), HOST_SAMPLES
    )
    expected_df = add_trace_ids(to_metrics(samples), ["sample_id", "resource_name"])
    renamed_df = expected_df.withColumnsRenamed(
        {"server_name": "msg_key", "sampled_at": "published_at"}
    )
    assert_same_rows(result, renamed_df.select(result.column_names))


def test_crash_recovery_resends_only_last_batch_with_identical_payloads(
    spark, tmp_path
):
    topic = TopicFolder(str(tmp_path))
    Replay.of_rows(make_samples(spark, {}, {}, {}), F.col("sample_id")).run(
        lambda samples, run: monitor_samples(samples, topic, run, repeatable=True),
        crash_in=1,
    )
    payloads = values(
        topic.read_sent(spark).orderBy("partition_no", "log_offset"), "msg_value"
    )
    assert (len(payloads), len(set(payloads))) == (12, 9)
    assert payloads[3:6] == payloads[6:9]


def test_crash_recovery_does_not_duplicate_quarantined_lines(
    spark, data_dirs, tmp_path
):
    Replay.of_lines(load_table(spark, data_dirs["odd"], "sample_lines")).run(
        lambda lines, run: monitor_lines(
            lines, TopicFolder(f"{tmp_path}/topic"), f"{tmp_path}/bad", run
        ),
        crash_in=0,
    )
    invalid_lines = (
        run_reference_query("ingest_sample_files", data_dirs["odd"])
        .select(["raw_line"])
        .drop_null()
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/bad").select("raw_line"), invalid_lines
    )


def test_interval_triggered_monitor_publishes_nothing_without_new_input(
    spark, tmp_path
):
    make_samples(spark, {}).write.parquet(f"{tmp_path}/in")
    samples = read_samples(spark, f"{tmp_path}/in", streaming=True)
    topic = TopicFolder(f"{tmp_path}/topic")
    for _ in range(2):
        query = monitor_samples(
            samples,
            topic,
            StreamRun(f"{tmp_path}/progress", interval="100 milliseconds"),
        )
        query.processAllAvailable()
        assert query.isActive
        assert sum(progress.numInputRows for progress in query.recentProgress) <= 1
        query.stop()
        assert topic.read(spark).count() == 3


def test_publish_stream_accepts_arbitrary_serialized_messages(spark, tmp_path):
    df = make_table(
        spark,
        [("t", "k", value) for value in "cab"],
        "topic string, msg_key string, msg_value string",
    )
    topic = TopicFolder(str(tmp_path))
    Replay.of_rows(df, F.lit(0)).run(
        lambda stream, run: publish_stream(stream, topic, run, order_by=["msg_value"])
    )
    assert values(topic.read_sent(spark).orderBy("log_offset"), "msg_value") == [
        "a",
        "b",
        "c",
    ]
