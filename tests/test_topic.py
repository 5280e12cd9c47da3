"""Tests for publishing to and reading from topics."""

import json
import time
from collections import defaultdict
from datetime import datetime, timezone
from itertools import accumulate, groupby, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from hostmetrics.functions.partitioning import partition_for_key
from hostmetrics.plans.publishing import migration, publisher, series_files
from hostmetrics.plans.topic.delivery import (
    find_out_of_order_messages,
    compute_partition_stats,
)
from hostmetrics.schemas import TOPIC_RECORDS
from hostmetrics.session import SLICE_ROWS_CONF, configured
from hostmetrics.sources import offsets
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import (
    Broker,
    TopicFolder,
    publish,
    read_metrics,
    resolve_topic,
)
from hostmetrics.streaming.landing import land_topic
from hostmetrics.streaming.monitor import monitor_samples
from hostmetrics.streaming.replay import Replay
from hostmetrics.streaming.runner import StreamRun
from hostmetrics.wire import RESOURCES
from tests.support import (
    assert_same_rows,
    at,
    fetch,
    make_history,
    make_samples,
    make_table,
    values,
)


@pytest.fixture(scope="module")
def with_kafka(spark):
    """Return a session with the "mock_kafka" data source registered.

    Each task writes its records and options to the directory given as ``kafka.bootstrap.servers``.
    """

    class Writer(DataSourceWriter):
        def __init__(self, options: dict):
            self.options = options

        def write(self, iterator):
            records = [
                (row.topic, row.key and row.key.decode(), row.value.decode())
                for row in iterator
            ]
            output_path = Path(
                self.options["kafka.bootstrap.servers"], f"{time.time_ns()}.json"
            )
            output_path.write_text(
                json.dumps({"options": self.options, "sent": records})
            )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def read(self, partition):
            task_files = sorted(
                Path(self.options["kafka.bootstrap.servers"]).glob("*.json")
            )
            records = (
                record
                for path in task_files
                for record in json.loads(path.read_text())["sent"]
            )
            for offset, (topic, key, value) in enumerate(records):
                if topic == self.options["subscribe"]:
                    yield key and key.encode(), value.encode(), topic, 0, offset, datetime.now(
                        timezone.utc
                    )

    class StreamReader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.reader = Reader(options)

        def initialOffset(self):
            return {"records": 0}

        def latestOffset(self):
            return {"records": len(list(self.reader.read(None)))}

        def partitions(self, start, end):
            return [InputPartition((start["records"], end["records"]))]

        def read(self, partition):
            return islice(self.reader.read(None), *partition.value)

    class MockKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mock_kafka"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return Reader(dict(self.options))

        def streamReader(self, schema):
            return StreamReader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    spark.dataSource.register(MockKafkaDataSource)
    return spark


def read_records_by_key(topic_dir: Path) -> list[list[dict]]:
    rows = [
        row
        for path in sorted(topic_dir.rglob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    partition_offsets = [(row["partition_no"], row["log_offset"]) for row in rows]
    assert partition_offsets == sorted(set(partition_offsets))
    by_key = defaultdict(list)
    for row in rows:
        by_key[row["msg_key"]].append(row)
    return list(by_key.values())


def make_multi_file_topic(topic_dir: Path) -> TopicFolder:
    return TopicFolder(str(topic_dir), min_rows_per_task=1)


def test_resolve_topic_parses_broker_and_folder_uris():
    assert resolve_topic("kafka://a:9092,b:9092/metrics", {"x": "1"}) == Broker(
        "a:9092,b:9092", {"x": "1"}, "metrics"
    )
    assert resolve_topic("kafka://a:9092") == Broker("a:9092")
    assert resolve_topic("hdfs:///topic") == TopicFolder("hdfs:///topic")


def test_broker_receives_skewed_key_in_order_with_bounded_task_size(
    with_kafka, tmp_path
):
    overrides = [
        {"host_id": max(n % 4 - 2, 0), "sampled_at": at(n * 37 % 120)}
        for n in range(120)
    ]
    broker = Broker(str(tmp_path), {"kafka.linger.ms": "50"}, connector="mock_kafka")
    with configured(with_kafka, {SLICE_ROWS_CONF: 32}):
        publisher.publish_samples(make_samples(with_kafka, *overrides), broker)
    tasks = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert max(len(task["sent"]) for task in tasks) <= 3 * 32
    assert {
        (task["options"]["kafka.acks"], task["options"]["kafka.linger.ms"])
        for task in tasks
    } == {("all", "50")}

    assert broker.read(with_kafka).dtypes == [
        (field.name, field.dataType.simpleString()) for field in TOPIC_RECORDS
    ]
    received_df = read_metrics(with_kafka, broker).orderBy("server_name", "log_offset")
    expected = sorted(
        (f"Server-0{sample['host_id']}", sample["sampled_at"]) for sample in overrides
    )
    assert values(received_df, "server_name", "published_at", "resource_name") == [
        (*tick, resource) for tick in expected for resource in RESOURCES
    ]


def test_backfill_preserves_per_server_order_across_files(spark, data_dirs, tmp_path):
    samples = load_table(spark, data_dirs["odd"], "host_samples")
    publisher.publish_samples(
        samples,
        make_multi_file_topic(tmp_path),
        keep=["sampled_at", "sample_id", "resource_name"],
    )
    for rows in read_records_by_key(tmp_path):
        sort_keys = [
            (
                row["sampled_at"] or datetime.min,
                row["sample_id"],
                RESOURCES.index(row["resource_name"]),
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert max(row_counts) < sum(row_counts) / 4


def test_duplicate_samples_are_all_published_in_order_across_tasks(spark, tmp_path):
    duplicates_df = make_samples(spark, *[{"sample_id": 1, "sampled_at": at(0)}] * 2000)
    with configured(spark, {SLICE_ROWS_CONF: 500}):
        publisher.publish_samples(
            duplicates_df, make_multi_file_topic(tmp_path), keep=["resource_name"]
        )
    (rows,) = read_records_by_key(tmp_path)
    assert [row["resource_name"] for row in rows] == [
        name for name in RESOURCES for _ in range(2000)
    ]
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 1500
    )


def test_archive_is_republished_in_send_order(spark, data_dirs, tmp_path):
    history = load_table(spark, data_dirs["odd"], "metric_history")
    topic = make_multi_file_topic(tmp_path)
    publisher.republish_archive(history, topic)
    for rows in read_records_by_key(tmp_path):
        assert [row["send_order"] for row in rows] == list(range(1, len(rows) + 1))
    assert_same_rows(
        read_metrics(spark, topic).select(history.columns), history.distinct()
    )


def test_migration_is_ordered_lossless_and_idempotent(spark, data_dirs, tmp_path):
    records = load_table(spark, data_dirs["odd"], "topic_records")
    first_topic = make_multi_file_topic(tmp_path / "once")
    second_topic = make_multi_file_topic(tmp_path / "twice")
    migration.reencode_plain(records, first_topic, f"{tmp_path}/rejected")
    for rows in read_records_by_key(tmp_path / "once"):
        source_offsets = [
            (row["source_partition"], row["source_offset"]) for row in rows
        ]
        assert source_offsets == sorted(source_offsets)
    invalid_sql = (
        "SELECT * FROM topic_records ANTI JOIN {valid} USING (partition_no, log_offset)"
    )
    quarantined_df = Table(spark, f"{tmp_path}/rejected").read()
    assert set(values(quarantined_df, *records.columns)) == set(
        fetch(data_dirs["odd"], invalid_sql, valid="decoded_messages")
    )

    migration.reencode_plain(
        first_topic.read(spark), second_topic, f"{tmp_path}/rejected-again"
    )
    assert_same_rows(
        *(
            topic.read(spark).select("msg_key", "msg_value")
            for topic in (second_topic, first_topic)
        )
    )


def test_monitor_stream_round_trips_through_broker(with_kafka, tmp_path):
    (tmp_path / "broker").mkdir()
    broker = Broker(f"{tmp_path}/broker", connector="mock_kafka")
    replay = Replay.of_rows(
        make_samples(with_kafka, {}, {"host_id": None}), F.col("sample_id")
    )
    replay.run(
        lambda samples, run: monitor_samples(samples, broker, run, repeatable=True),
        crash_in=1,
    )
    assert values(broker.read(with_kafka), "msg_key") == [b"Server-07"] * 3 + [None] * 6
    records = broker.read(with_kafka, streaming=True)
    run = StreamRun(f"{tmp_path}/progress", drain=True)
    land_topic(
        records, f"{tmp_path}/landed", f"{tmp_path}/rejected", run
    ).awaitTermination()
    landed_df = Table(with_kafka, f"{tmp_path}/landed").read().orderBy("log_offset")
    assert values(landed_df, "log_offset", "server_name") == list(
        enumerate(["Server-07"] * 3 + [None] * 3)
    )


def test_unordered_backfill_publishes_single_key_in_parallel(with_kafka, tmp_path):
    samples = make_samples(with_kafka, *[{}] * 40).repartition(4)
    with configured(with_kafka, {SLICE_ROWS_CONF: 4}):
        publisher.publish_samples(
            samples, Broker(str(tmp_path), connector="mock_kafka"), ordered=False
        )
    records_per_task = [
        len(json.loads(path.read_text())["sent"]) for path in tmp_path.iterdir()
    ]
    assert (len(records_per_task), sum(records_per_task)) == (4, 120) and min(
        records_per_task
    ) > 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_offsets_are_contiguous_across_batches_and_reveal_out_of_order_messages(
    spark, tmp_path, partitions
):
    topic = make_multi_file_topic(tmp_path)
    topic.start_empty(spark, partitions)
    publisher.publish_samples(
        make_samples(spark, *({"host_id": n % 9 or None} for n in range(90))), topic
    )
    publisher.publish_samples(
        make_samples(spark, {"sample_id": 999, "sampled_at": at(-1)}),
        topic,
        ordered=False,
    )
    records = topic.read(spark)
    assert set(
        values(compute_partition_stats(records), "first_offset", "missing_offsets")
    ) == {(0, 0)}
    assert records.select("partition_no", "log_offset").distinct().count() == 3 * 91
    assert (
        values(find_out_of_order_messages(records), "server_name", "published_at")
        == [("Server-07", at(-1))] * 3
    )


def test_batch_is_scanned_once_to_count_and_once_to_publish(with_kafka, tmp_path):
    rows_read = with_kafka.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    samples = make_samples(with_kafka, *({"host_id": n % 7} for n in range(100)))
    for topic in (
        Broker(str(tmp_path), connector="mock_kafka"),
        TopicFolder(str(tmp_path), min_rows_per_task=20),
    ):
        rows_read.value = 0
        publisher.publish_samples(samples.mapInArrow(count_rows, samples.schema), topic)
        assert rows_read.value == 200
    assert len(list(tmp_path.rglob("*.parquet"))) > 4


@pytest.mark.parametrize(
    ("order_by", "max_cells"), [(["id"], 1000), ([], 1000), ([], 20)]
)
def test_parallel_tasks_assign_contiguous_offsets_per_partition(
    spark, tmp_path, monkeypatch, order_by, max_cells
):
    monkeypatch.setattr(offsets, "MAX_CELLS", max_cells)
    key = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'busy' WHEN 2 THEN 'busy' ELSE string(id % 97) END"
    messages = spark.range(0, 1200, 1, 12).selectExpr(
        "id", "'t' AS topic", f"{key} AS msg_key", "hex(id) AS msg_value"
    )
    topic = make_multi_file_topic(tmp_path)
    topic.start_empty(spark, 7)
    publish(messages, topic, order_by)
    records = sorted(
        values(topic.read_sent(spark), "partition_no", "log_offset", "msg_key", "id")
    )
    assert sorted(message_id for *_, message_id in records) == list(range(1200))
    for partition, partition_records in groupby(records, key=lambda record: record[0]):
        last_id_by_key = {}
        for expected_offset, (_, offset, key, message_id) in enumerate(
            partition_records
        ):
            assert offset == expected_offset and message_id > last_id_by_key.get(
                key, -1
            )
            assert key is None or murmur2(key.encode()) % 7 == partition
            last_id_by_key[key] = message_id if order_by else -1


@pytest.mark.parametrize("later_key", ["k", "another"])
def test_publish_fails_if_input_grows_after_count(spark, tmp_path, later_key):
    def add_row_on_rescan(batches):
        keys = ["k", later_key] if (tmp_path / "counted").exists() else ["k"]
        (tmp_path / "counted").touch()
        return (
            pa.record_batch({"topic": keys, "msg_key": keys, "msg_value": keys})
            for _ in batches
        )

    messages = spark.range(1, numPartitions=1).mapInArrow(
        add_row_on_rescan, "topic string, msg_key string, msg_value string"
    )
    with pytest.raises(Exception, match="changed after they had been counted"):
        publish(messages, TopicFolder(f"{tmp_path}/topic"), ["msg_value"])


def test_topic_folder_deduplicates_batches_and_rejects_unknown_partitions(
    spark, tmp_path
):
    messages = make_table(
        spark, [("t", "k", "v")], "topic string, msg_key string, msg_value string"
    )
    topic = TopicFolder(str(tmp_path))
    for batch_id in "aab":
        publish(messages, topic, batch=batch_id)
    with pytest.raises(ValueError, match="no partition 1"):
        publish(messages.withColumn("partition", F.lit(1)), topic)
    assert sorted(values(topic.read(spark), "log_offset")) == [0, 1]


def murmur2(key: bytes) -> int:
    def mix(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(key)
    for start in range(0, len(key), 4):
        word = int.from_bytes(key[start : start + 4], "little")
        state = (
            mix(state) ^ mix(mix(word) ^ mix(word) >> 24)
            if start + 4 <= len(key)
            else mix(state ^ word)
        )
    state = mix(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def test_partition_for_key_matches_kafka_default_partitioner(spark):
    keys = [
        b"Server-07",
        b"Server-123",
        *(b"\xff\x80\x00abcdefg"[:length] for length in range(10)),
    ]
    keys_df = make_table(spark, [(key,) for key in [*keys, None]], "key binary")
    assert values(keys_df, partition_for_key("key", 12))[:2] == [5, 4]
    assert values(keys_df, partition_for_key("key", 2**31)) == [
        *map(murmur2, keys),
        None,
    ]


@pytest.mark.parametrize("query", ["repartition_topic"])
def test_repartitioning_matches_log_replay(query, result, data_dir):
    sql = "SELECT partition_no, log_offset, appended_at, msg_key, hex(msg_key), hex(msg_value) FROM topic_records"
    by_dst_partition = defaultdict(list)
    for src_partition, records in groupby(
        fetch(data_dir, f"{sql} ORDER BY 1, 2"), key=lambda record: record[0]
    ):
        records = list(records)
        for log_time, (_, offset, _, key, *hex_fields) in zip(
            accumulate((row[2] for row in records), max), records
        ):
            by_dst_partition[
                (src_partition if key is None else murmur2(key)) % 12
            ].append((log_time, src_partition, offset, *hex_fields))
    expected = {
        (src_partition, offset, dst_partition, dst_offset, *hex_fields)
        for dst_partition, records in by_dst_partition.items()
        for dst_offset, (_, src_partition, offset, *hex_fields) in enumerate(
            sorted(records)
        )
    }
    assert result.num_rows == len(expected)
    assert {tuple(row.values()) for row in result.to_pylist()} == expected


def test_exported_files_are_complete_and_ordered(spark, tmp_path):
    server = 'a"\\n\\\n\r é'
    readings = [
        (minute, name, "CPU", 0.5)
        for minute in range(30, 0, -1)
        for name in ("b", server)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        series_files.export_series(
            make_history(spark, [*readings, (1, server, "CPU", 70)]), f"{tmp_path}/out"
        )
    files = [
        path.read_bytes().decode().split("\n")
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    assert len(files) > 1
    assert {(lines[0], *lines[-2:]) for lines in files} == {
        ("# TYPE host_resource_usage_percent gauge", "# EOF", "")
    }
    points = [line for lines in files for line in lines[1:-2]]
    labels = 'resource="CPU",server="a\\"\\\\n\\\\\\n\r é"'
    assert points[0] == f"host_resource_usage_percent{{{labels}}} 70.000 1740960060.000"
    series_df = series_files.read_series(spark, f"{tmp_path}/out").orderBy(
        "server_name", "epoch_millis"
    )
    assert values(series_df, "server_name", "line_text") == list(
        zip([server] * 30 + ["b"] * 30, points)
    )
