"""Tests for table storage and the jobs that modify tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hostmetrics.plans.ingestion import archive, repair, samples
from hostmetrics.plans.usage.rollups import store_tiers
from hostmetrics.schemas import METRIC_HISTORY, SAMPLE_LINES
from hostmetrics.session import PERIOD_HOURS_CONF, configured
from hostmetrics.sources import table as table_module
from hostmetrics.sources.folders import SharedPath
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.table import Table
from tests.support import assert_same_rows, at, make_samples, make_table, values

DAY = 24 * 60


def make_rows_at(spark, *minutes):
    return make_table(
        spark,
        [(m, None if m is None else at(m)) for m in minutes],
        "minute int, time timestamp_ntz",
    )


def read_minutes(spark, path) -> list:
    return values(Table(spark, str(path)).read().orderBy("minute"), "minute")


def test_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    table = Table(spark, str(tmp_path), "time").append(
        make_rows_at(spark, None, 0, 1, DAY)
    )
    first_day = table.period_at(at(0))
    snapshot_df = table.read()
    assert (
        table.periods
        == table.periods_of(snapshot_df)
        == {None, first_day, first_day + 1}
    )
    assert values(table.read([first_day + 1]), "minute") == [DAY]
    assert table.read([]).count() == 0
    table.overwrite_periods(make_rows_at(spark, 5))
    assert read_minutes(spark, tmp_path) == [None, 5, DAY]
    assert snapshot_df.count() == 4
    (retired_dir,) = table.retired_folders()
    assert sorted(values(spark.read.parquet(retired_dir), "minute")) == [0, 1]
    assert table.retired_folders(keep_versions=2) == []


def test_table_keeps_original_partitioning(spark, tmp_path):
    with configured(spark, {PERIOD_HOURS_CONF: 1}):
        Table(spark, str(tmp_path), "time").append(make_rows_at(spark, 0))
    assert (
        len(Table(spark, str(tmp_path)).append(make_rows_at(spark, 59, 60)).periods)
        == 2
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "time").append(make_rows_at(spark, 0, 1))
    failing_df = table.read().withColumn(
        "minute", F.expr("if(minute = 1, raise_error('disk on fire'), 9)")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(failing_df)
    assert read_minutes(spark, tmp_path) == [0, 1]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(make_rows_at(spark, 1))
    with pytest.raises(ValueError, match="don't fit"):
        table.append(make_rows_at(spark, 2).drop("time"))
    assert read_minutes(spark, tmp_path) == [1]


def test_append_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(make_rows_at(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(make_rows_at(spark, 2))
    assert read_minutes(spark, tmp_path) == [1]


def test_appends_are_compacted_by_tier_and_idempotent_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 3)
    for batch_id in range(13):
        for _ in range(2):
            table = Table(spark, str(tmp_path), "time").append(
                make_rows_at(spark, batch_id), str(batch_id)
            )
    assert values(table.read_last_written(), "minute") == [12]
    assert read_minutes(spark, tmp_path) == list(range(13))
    assert len({uri.rpartition("/")[0] for uri in table.read().inputFiles()}) == 3
    # Rows on disk: 13 single-row appends, four 3-row compactions and one 9-row compaction.
    assert (
        spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True).count()
        == 13 + 4 * 3 + 9
    )


def test_time_range_read_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "time").append(
        make_rows_at(spark, None, 0, DAY, DAY + 1, 2 * DAY)
    )
    range_df = table.read_between(at(DAY + 1), at(2 * DAY))
    assert values(range_df, "minute") == [DAY + 1]
    assert set(range_df.inputFiles()) == set(
        table.read([table.period_at(at(DAY))]).inputFiles()
    )


def test_finds_last_sequence_number_without_directory_listing(spark, tmp_path):
    for count in range(20):
        assert SharedPath(spark, str(tmp_path)).last_number("{}.json") == count
        (tmp_path / f"{count + 1}.json").touch()


def test_corrections_move_rows_across_partitions_without_rewriting_unaffected_files(
    spark, tmp_path
):
    original_df = make_samples(
        spark, {}, {"sampled_at": at(DAY)}, {"sampled_at": at(2 * DAY)}
    )
    table = samples.store_samples(original_df, str(tmp_path))
    later_day_files = table.read(table.periods - {table.period_at(at(0))}).inputFiles()
    # Synthetic corrections; the last one is intentionally malformed.
    corrections = [
        "1,,,,,,,,",
        "1,2025-03-04T08:00:00,,,NaN,,,,",
        "4,,,,,,,,",
        "2,oops",
    ]
    lines = make_table(
        spark, [(n, "a.csv", line) for n, line in enumerate(corrections)], SAMPLE_LINES
    )
    expected = [
        (1, at(DAY + 480), "updated"),
        (2, at(DAY), "unchanged"),
        (3, at(2 * DAY), "unchanged"),
    ]
    for _ in range(2):
        merged_df = samples.merge_corrections(table, lines).read().orderBy("sample_id")
        assert values(merged_df, "sample_id", "sampled_at", "outcome") == [
            *expected,
            (4, None, "inserted"),
        ]
    assert set(later_day_files) <= set(table.read().inputFiles())


def test_every_distinct_sample_is_either_clean_or_quarantined(
    spark, data_dirs, tmp_path
):
    raw_df = load_table(spark, data_dirs["odd"], "host_samples")
    clean, quarantine = samples.route_samples_by_validity(
        raw_df, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        clean.read().union(quarantine.read().select(raw_df.columns)), raw_df.distinct()
    )


def test_merge_topic_is_idempotent(spark, data_dirs, tmp_path):
    table = Table(spark, str(tmp_path), "published_at")
    records = load_table(spark, data_dirs["odd"], "topic_records")
    inserted_count = archive.merge_topic(table, records).count()
    assert archive.merge_topic(table, records).count() == 0
    assert table.read().count() == inserted_count > 0


def test_incremental_and_repeated_retention_match_single_run(
    spark, data_dirs, tmp_path
):
    history = load_table(spark, data_dirs["odd"], "metric_history")
    previous_cutoff = datetime(2025, 2, 28)
    cutoff = datetime(2025, 3, 1)
    table = archive.apply_retention(
        archive.store_archive(history, str(tmp_path)), previous_cutoff
    )
    recent_files = table.read([table.period_at(cutoff)]).inputFiles()
    for since in (previous_cutoff, None):
        assert_same_rows(
            archive.apply_retention(table, cutoff, since).read(),
            archive.downsample_history(history, cutoff),
        )
    assert recent_files and set(recent_files) <= set(table.read().inputFiles())


def test_rollup_upserts_only_affected_buckets_and_keeps_tiers_consistent(
    spark, tmp_path
):
    overrides = [
        {"host_id": host, "sampled_at": at(minute)}
        for host in (7, 8)
        for minute in (1, 11, 61, DAY)
    ]
    store_tiers(make_samples(spark, *overrides), str(tmp_path))
    late_df = make_samples(
        spark,
        {"cpu_ratio": 0.1},
        {"cpu_ratio": 0.3},
        {"sampled_at": at(21), "cpu_ratio": 0.7},
    )
    expected = {
        "5m": {
            7: [(2, 20, 30), (1, 50, 50), (1, 70, 70), (1, 50, 50), (1, 50, 50)],
            8: [(1, 50, 50)] * 4,
        },
        "1h": {
            7: [(4, 40, 70), (1, 50, 50), (1, 50, 50)],
            8: [(2, 50, 50), (1, 50, 50), (1, 50, 50)],
        },
        "1d": {7: [(5, 42, 50), (1, 50, 50)], 8: [(3, 50, 50), (1, 50, 50)]},
    }
    for _ in range(2):
        for tier, table in store_tiers(late_df, str(tmp_path)).items():
            cpu_df = (
                table.read()
                .where("resource_name = 'CPU'")
                .orderBy("host_id", "bucket_start")
            )
            assert (
                values(cpu_df, "readings", "mean_usage", "last_usage")
                == expected[tier][7] + expected[tier][8]
            )


def test_archive_repair_is_incremental_and_idempotent(spark, tmp_path):
    cases = [
        (
            (" SERVER-007 ", "cpu ", 90.0, "normal"),
            ("Server-007", "CPU", "critical", "repaired"),
        ),
        (
            ("server-7\t", "Disk", 69.999, "normal"),
            ("server-7\t", "Disk", "normal", "unchanged"),
        ),
        (
            ("ſerver-1", "MEMORY", 0.0, None),
            ("ſerver-1", "Memory", "normal", "repaired"),
        ),
        (("  ", "GPU", None, "x"), ("  ", "GPU", "x", "no_server")),
        (("server-1", "diſk", None, "x"), ("server-1", "diſk", "x", "bad_resource")),
        (("server-1", "cpu", float("nan"), "x"), ("server-1", "cpu", "x", "bad_usage")),
    ]
    rows = [(str(n), at(0), *raw[1:], raw[0], None) for n, (raw, _) in enumerate(cases)]
    for batch in (rows[::2] * 2, rows, rows[:1]):
        history = make_table(spark, batch, METRIC_HISTORY)
        clean, quarantine = repair.repair_archive(
            history, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
        )
    combined_df = clean.read().union(quarantine.read()).orderBy("trace_id")
    assert values(
        combined_df, "server_name", "resource_name", "alert_level", "outcome"
    ) == [expected for _, expected in cases]
    assert values(repair.repair_records(clean.read()), "outcome") == ["unchanged"] * 3
