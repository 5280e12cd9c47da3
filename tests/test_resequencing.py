"""Tests for the resequencer, which restores per-server message order. All messages are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hostmetrics.functions.times import epoch_micros
from hostmetrics.schemas import TOPIC_RECORDS
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import TopicFolder
from hostmetrics.streaming.replay import Replay, assign_delivery_numbers
from hostmetrics.streaming.resequencing import Resequencer, read_outcomes
from hostmetrics.streaming.runner import StreamRun
from tests.support import assert_same_rows, at, run_reference_query, make_table, values

ONE_MICROSECOND = timedelta(microseconds=1)


def make_message(minute: float, resource: str = "CPU") -> bytes:
    header = {"timestamp": at(minute).isoformat()}
    body = {"resourceName": resource, "serverName": "s", "more": 1}
    return json.dumps({"header": header, "body": body}).encode()


class ResequencerHarness:
    """Test harness that restarts the resequencer for each batch of (arrival time, payload) pairs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.offset = 0
        self.relay = Resequencer(
            TopicFolder(f"{folder}/out"), f"{folder}/waiting", f"{folder}/quarantine"
        )

    def deliver(self, *arrivals: tuple) -> list[bytes]:
        if rows := [
            (self.offset + n, 0, "metrics", ts, b"other", payload)
            for n, (ts, payload) in enumerate(arrivals)
        ]:
            make_table(self.spark, rows, TOPIC_RECORDS).coalesce(1).write.mode(
                "append"
            ).parquet(f"{self.folder}/in")
        self.offset += len(rows)
        records_df = TopicFolder(f"{self.folder}/in").read(self.spark, streaming=True)
        self.relay.start(
            records_df, StreamRun(f"{self.folder}/progress", drain=True)
        ).awaitTermination()
        return self.sent()

    def sent(self) -> list[bytes]:
        records = sorted(
            values(
                self.relay.target.read(self.spark), "log_offset", "msg_key", "msg_value"
            )
        )
        assert all(key == b"s" for _, key, _ in records)
        return [payload for *_, payload in records]

    def set_aside(self) -> list[tuple]:
        quarantine_df = Table(self.spark, self.relay.quarantine_path).read()
        return sorted(values(quarantine_df, "log_offset", "outcome", "msg_value"))


def test_message_is_buffered_just_over_ten_minutes_then_evicted_from_state(
    spark, tmp_path
):
    harness = ResequencerHarness(spark, tmp_path)
    memory_msg = make_message(0, "Memory")
    assert (
        harness.deliver(
            (at(0), make_message(10)),
            (at(1), memory_msg),
            (at(2), b"{}"),
            (at(10), make_message(0)),
        )
        == []
    )
    late_ts = at(10) + ONE_MICROSECOND
    assert harness.deliver(
        (at(10), memory_msg), (late_ts, memory_msg), (late_ts, make_message(21))
    ) == [make_message(0), memory_msg]
    state_df = spark.read.parquet(f"{tmp_path}/waiting/data", recursiveFileLookup=True)
    assert values(state_df.dropna(subset="msg_value"), "msg_value") == [
        make_message(10)
    ]

    for _ in range(2):
        harness.relay.finish(spark)
        assert harness.sent() == [make_message(0), memory_msg, make_message(10)]
    assert Table(spark, harness.relay.waiting_path).periods == {None}
    assert harness.deliver(
        (at(11), make_message(9)), (at(11), make_message(11)), (at(22), None)
    )[3:] == [make_message(11)]
    assert harness.set_aside() == [
        (2, "unusable", b"{}"),
        (4, "retry", memory_msg),
        (5, "untimely", memory_msg),
        (6, "untimely", make_message(21)),
        (7, "overtaken", make_message(9)),
        (9, "unusable", None),
    ]


def test_crash_between_publish_and_state_commit_produces_no_duplicates(spark, tmp_path):
    harness = ResequencerHarness(spark, tmp_path)
    blocking_file = tmp_path / "waiting/data"
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        harness.deliver(
            (at(0), make_message(0)),
            (at(1), make_message(0)),
            (at(11), make_message(11)),
        )
    assert harness.sent() == [make_message(0)]
    blocking_file.unlink()
    assert harness.deliver() == [make_message(0)]
    harness.relay.finish(spark)
    assert (harness.sent(), harness.set_aside()) == (
        [make_message(0), make_message(11)],
        [(1, "retry", make_message(0))],
    )


def test_outcomes_are_unaffected_by_batch_boundaries_and_crash_recovery(
    spark, data_dirs, tmp_path
):
    records_df = load_table(spark, data_dirs["odd"], "topic_records")
    resequencer = ResequencerHarness(spark, tmp_path).relay
    resequencer.target.start_empty(spark, partitions=3)
    Replay.of_rows(
        records_df, assign_delivery_numbers(records_df, epoch_micros("appended_at"), 3)
    ).run(resequencer.start, crash_in=1)
    resequencer.finish(spark)
    expected = run_reference_query("resequence_topic_stream", data_dirs["odd"])
    assert_same_rows(
        read_outcomes(spark, resequencer.target, resequencer.quarantine_path), expected
    )
