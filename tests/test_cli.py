"""End-to-end tests that chain the CLI commands as in a deployment. The collector files are synthetic."""

import json

import pytest

from hostmetrics.catalog import QUERIES
from hostmetrics.cli import main
from hostmetrics.schemas import HOST_PLACEMENTS, HOST_SAMPLES, SAMPLE_LINES
from hostmetrics.sources.inputs import read_samples
from hostmetrics.sources.table import Table
from hostmetrics.sources.topic import TopicFolder
from tests.support import (
    assert_same_rows,
    at,
    make_history,
    make_samples,
    make_table,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write default samples and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    make_samples(spark, {}, {"host_id": 8, "cpu_ratio": 0.95}).write.parquet(
        f"{tmp_path}/samples"
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table_name: Table(spark, f"{tmp_path}/{table_name}").read()


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_reads_samples_in_each_file_format(spark, tmp_path, fmt):
    samples_df = make_samples(spark, {"sampled_at": at(0.01)}, {"host_id": None})
    samples_df.write.format(fmt).option("header", "true").save(f"{tmp_path}/in")
    assert_same_rows(read_samples(spark, f"{tmp_path}/in", fmt), samples_df)


@pytest.mark.parametrize(
    ("fmt", "junk"),
    [("csv", "stopped"), ("csv", ",,,,,,,,"), ("json", "oops"), ("json", "{}")],
)
def test_backfill_fails_on_malformed_line_without_publishing(tmp_path, run, fmt, junk):
    (tmp_path / "junk").write_text(
        ",".join(HOST_SAMPLES.names) + f"\n{junk}\n" if fmt == "csv" else junk
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|has no sample_id"):
        run(f"backfill --samples @junk --format {fmt} --topic @topic")
    assert not (tmp_path / "topic").exists()


def test_monitor_output_streams_through_topic_into_tables(spark, tmp_path, run, stored):
    run(
        "monitor --samples @samples --topic @topic --checkpoint @p1 --drain --thresholds 10 20 80"
    )
    run("read-topic --topic @topic --output @metrics")
    levels = values(
        spark.read.parquet(f"{tmp_path}/metrics").orderBy("log_offset"), "alert_level"
    )
    assert levels == [
        "warning",
        "warning",
        "critical",
        "critical",
        "warning",
        "critical",
    ]
    run(
        "land --topic @topic --table @landed --quarantine @rejected --checkpoint @p2 --drain"
    )
    run("track-status --topic @topic --table @status --checkpoint @p3 --drain")
    run("track-sliding-usage --topic @topic --table @sliding --checkpoint @p4 --drain")
    run("track-notifications --topic @topic --table @pages --checkpoint @p5 --drain")
    assert [
        stored(name).count()
        for name in ("landed", "rejected", "status", "sliding", "pages")
    ] == [6, 0, 6, 18, 3]
    with pytest.raises(ValueError, match="is a table"):
        run(
            "track-sessions --history @landed --table @sessions --checkpoint @p6 --drain"
        )


def test_backfill_archive_republish_round_trip(spark, tmp_path, run, stored, capsys):
    run("backfill --samples @samples --topic @topic --topic-option compression=zstd")
    assert all(
        ".zstd." in name
        for name in TopicFolder(f"{tmp_path}/topic").read(spark).inputFiles()
    )
    make_history(spark, [(0, "Server-07", "CPU", 5)]).write.parquet(f"{tmp_path}/old")
    run("archive --topic @topic --table @archive --start-from @old")
    assert stored("archive").count() == 7
    run("retention --table @archive --cutoff 2025-04-01")
    run("retired-folders --table @archive")
    assert len(capsys.readouterr().out.splitlines()) == 2
    run("republish --history @archive --topic @again")
    run("reencode --topic @again --target @plain --quarantine @rejected")
    original, reencoded = (
        values(TopicFolder(f"{tmp_path}/{name}").read_sent(spark), "msg_value")
        for name in ("topic", "plain")
    )
    assert sorted(map(json.loads, original)) == sorted(reencoded)


def test_collector_files_are_ingested_validated_and_graded(
    spark, tmp_path, run, stored
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a.csv").write_text(
        ",".join(HOST_SAMPLES.names) + "\r\n1,2025-03-03T00:00:00,7,1,0.5,4,1,4,1\r\n"
    )
    (tmp_path / "drop/b c.jsonl").write_text('{"sample_id": 2}\n\nnot a sample\n')
    run("ingest --drop-folder @drop --table @raw --quarantine @bad-lines")
    assert values(stored("bad-lines"), "file_name", "raw_line") == [
        ("b c.jsonl", "not a sample")
    ]
    run("validate --samples @raw --table @clean --quarantine @faulty")
    run("grade --samples @clean --table @graded")
    run("rollup --samples @clean --table @tiers")
    assert sorted(values(stored("graded"), "usage_percent")) == sorted(
        values(stored("tiers/1d"), "mean_usage")
    )
    assert sorted(values(stored("graded"), "usage_percent")) == [50.0, 75.0, 75.0]
    run(
        "monitor-files --drop-folder @drop --topic @topic --quarantine @bad-again --checkpoint @progress --drain"
    )
    assert TopicFolder(f"{tmp_path}/topic").read(spark).count() == 6
    assert_same_rows(stored("bad-again"), stored("bad-lines"))


def test_ingest_is_incremental_idempotent_and_preserves_corrections(
    spark, tmp_path, run, stored
):
    for drop_dir, lines in (
        ("first", "1,,7,,,,,,\n2,,7,,,,,,\nbad\n"),
        ("second", "2,,8,,,,,,\n3,,7,,,,,,\nworse\n"),
    ):
        (tmp_path / drop_dir).mkdir()
        (tmp_path / drop_dir / "a.csv").write_text(lines)
    make_table(spark, [(1, "a.csv", "2,,8,,,,,,")], SAMPLE_LINES).write.parquet(
        f"{tmp_path}/lines"
    )
    ingest = "ingest --table @raw --quarantine @bad --drop-folder"
    for command in (
        f"{ingest} @first",
        f"{ingest} @second",
        "correct --lines @lines --table @raw",
        f"{ingest} @first",
    ):
        run(command)
    expected = [
        (1, 7, "unchanged"),
        (2, 8, "unchanged"),
        (2, 8, "updated"),
        (3, 7, "unchanged"),
    ]
    assert sorted(values(stored("raw"), "sample_id", "host_id", "outcome")) == expected
    assert sorted(values(stored("bad"), "raw_line")) == ["bad", "worse"]
    run(f"{ingest} @second --overwrite")
    assert (stored("raw").count(), stored("bad").count()) == (2, 1)


def test_validate_and_grade_preserve_existing_rows(spark, tmp_path, run, stored):
    make_samples(
        spark, {}, {"sample_id": 3}, {"sample_id": 4, "subnet": None}
    ).write.parquet(f"{tmp_path}/more")
    for samples_dir in ("samples", "more"):
        run(f"validate --samples @{samples_dir} --table @clean --quarantine @faulty")
        run("grade --samples @clean --table @graded")
    assert sorted(values(stored("clean"), "sample_id")) == [1, 2, 3]
    assert (stored("faulty").count(), stored("graded").count()) == (1, 9)


def test_offsets_continue_after_repartition(spark, tmp_path, run, stored):
    run("backfill --samples @samples --topic @old --unordered")
    run("repartition --topic @old --target @new --partitions 12 --table @positions")
    run("backfill --samples @samples --topic @new")
    host_records_df = (
        TopicFolder(f"{tmp_path}/new").read_sent(spark).where("msg_key = 'Server-07'")
    )
    assert sorted(values(host_records_df, "partition_no", "log_offset")) == [
        (5, offset) for offset in range(6)
    ]
    assert stored("positions").count() == 6
    with pytest.raises(FileExistsError):
        run("repartition --topic @old --target @new --partitions 12 --table @positions")


def test_corrections_and_export(spark, tmp_path, run):
    make_table(spark, [(1, "a.csv", "2,,,,,,,,")], SAMPLE_LINES).write.parquet(
        f"{tmp_path}/lines"
    )
    run("correct --lines @lines --table @table --start-from @samples")
    run("export --table @table --output @copy")
    assert sorted(values(spark.read.parquet(f"{tmp_path}/copy"), "outcome")) == [
        "unchanged",
        "updated",
    ]


def test_message_type_body_and_encoding_are_configurable(spark, tmp_path, run):
    run(
        "publish-counters --samples @samples --topic @topic --body subnet --message-type NET --double-encode"
    )
    envelope = json.loads(
        json.loads(TopicFolder(f"{tmp_path}/topic").read_sent(spark).first().msg_value)
    )
    assert (
        envelope["header"]["type"],
        envelope["header"]["version"],
        envelope["body"],
    ) == ("NET", "v2", {"subnet": 1})


@pytest.mark.parametrize(
    ("tracker", "source", "rows"),
    [
        ("hourly-usage", "samples", 6),
        ("silences", "sparse", 1),
        ("sessions", "history", 1),
        ("notifications", "history", 2),
        ("pressure", "history", 1),
    ],
)
def test_tracker_views_export_expected_row_counts(
    spark, tmp_path, run, tracker, source, rows
):
    make_history(spark, [(0, "s", "CPU", 95), (1, "s", "Memory", 85)]).write.parquet(
        f"{tmp_path}/history"
    )
    make_samples(spark, {}, {"sampled_at": at(9)}).write.parquet(f"{tmp_path}/sparse")
    option = "--history" if source == "history" else "--samples"
    run(
        f"track-{tracker} {option} @{source} --table @table --checkpoint @progress --drain"
    )
    run(f"export --table @table --view {tracker} --output @finished")
    assert spark.read.parquet(f"{tmp_path}/finished").count() == rows


def test_queries_are_listed_with_descriptions_and_run_by_name(run, data_dirs, capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
    run(f"query topic_partition_stats --data {data_dirs['odd']}")
    assert "top_key_records" in capsys.readouterr().out


def test_topic_is_resequenced_archived_and_compacted(
    spark, tmp_path, run, stored, capsys
):
    run("monitor --samples @samples --topic @topic --checkpoint @p1 --drain")
    command = "resequence --topic @topic --target @ordered --waiting @held --quarantine @aside --checkpoint @p2 --grace 0"
    for flag, expected_count in (("--drain", 0), ("--end", 6)):
        run(f"{command} {flag}")
        assert TopicFolder(f"{tmp_path}/ordered").read(spark).count() == expected_count
    run("archive --topic @ordered --table @archive")
    run("compact --table @archive --file-rows 2 --grace 0")
    assert (
        stored("archive").count(),
        len(list(tmp_path.glob("archive/**/*.parquet"))),
    ) == (6, 3)
    assert capsys.readouterr().out == ""


def test_stream_vacuums_superseded_files(tmp_path, run, stored):
    for _ in range(2):
        run("backfill --samples @samples --topic @topic")
        run(
            "track-status --topic @topic --table @status --checkpoint @p --drain --grace 0"
        )
    assert (stored("status").count(), len(list(tmp_path.glob("status/data/*")))) == (
        6,
        1,
    )


def test_consolidate_uses_configured_limit(spark, tmp_path, run):
    placements = [(host_id, host_id, at(0), "north", "r1", "web") for host_id in (7, 8)]
    make_table(spark, placements, HOST_PLACEMENTS).write.parquet(
        f"{tmp_path}/placements"
    )
    run(
        "consolidate --samples @samples --placements @placements --limit 151 --output @plan"
    )
    assert values(spark.read.parquet(f"{tmp_path}/plan"), "target_host_id") == [8, 8]
