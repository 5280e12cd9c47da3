"""Tests for archive compaction with concurrent reads and writes, and for vacuuming superseded files."""

import math
import os
import shutil
import time
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hostmetrics.functions.times import HOUR
from hostmetrics.plans.ingestion import compaction
from hostmetrics.plans.ingestion.compaction import (
    FILE_ORDER,
    compact_archive,
    with_file_positions,
)
from hostmetrics.sources import table as table_module
from hostmetrics.sources.folders import SharedPath, search_path
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.table import Table
from tests.support import assert_same_rows, make_history, values

DAY = 24 * 60
NO_DELAY = timedelta(0)


def append(spark, path, *minutes: int) -> Table:
    return Table(spark, str(path), "published_at").append(readings(spark, *minutes))


def readings(spark, *minutes: int):
    return make_history(spark, [(minute, "s", "CPU", minute) for minute in minutes])


def read_stored_usages(spark, path) -> list[float]:
    return sorted(values(Table(spark, str(path)).read(), "usage_percent"))


def list_active_files(spark, path) -> set[Path]:
    return {
        Path(uri.removeprefix("file://"))
        for uri in Table(spark, str(path)).read().inputFiles()
    }


def inject_during_compaction(monkeypatch, callback) -> None:
    """Patch compaction to call ``callback`` after selecting its input files and before writing."""
    original = compaction._in_sorted_files
    monkeypatch.setattr(
        compaction, "_in_sorted_files", lambda *args: (callback(), original(*args))[1]
    )


@pytest.mark.parametrize(("copies", "file_rows"), [(1, 150), (10, 2000)])
def test_compacts_days_into_balanced_sorted_files_despite_skew_and_duplicates(
    spark, data_dirs, tmp_path, copies, file_rows
):
    history_df = load_table(spark, data_dirs["odd"], "metric_history")
    history_df = history_df.withColumn("copy", F.explode(F.lit([0] * copies))).drop(
        "copy"
    )
    Table(spark, str(tmp_path), "published_at").append(history_df.repartition(3))
    compact_archive(spark, str(tmp_path), file_rows, days_per_step=4)
    compacted = with_file_positions(Table(spark, str(tmp_path))).toArrow()
    assert_same_rows(compacted.select(history_df.columns), history_df)
    rows = compacted.sort_by(
        [(name, "ascending") for name in ("reading_day", "file_no", "row_no")]
    ).to_pylist()
    for _, day_rows in groupby(rows, key=lambda row: row["reading_day"]):
        day_rows = list(day_rows)
        sort_keys = [
            (row["server_name"] is not None, *(row[name] or "" for name in FILE_ORDER))
            for row in day_rows
        ]
        assert sort_keys == sorted(sort_keys)
        files = [
            [row["row_no"] for row in file]
            for _, file in groupby(day_rows, key=lambda row: row["file_no"])
        ]
        assert (
            len(files)
            == day_rows[-1]["file_no"]
            == math.ceil(len(day_rows) / file_rows)
        )
        assert all(
            file == list(range(1, len(file) + 1)) and len(file) < 1.25 * file_rows
            for file in files
        )


def test_rerun_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    append(spark, tmp_path, 0, DAY)
    compact_archive(spark, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    compacted = list_active_files(spark, tmp_path)
    compact_archive(spark, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before
    append(spark, tmp_path, DAY + 1)
    compact_archive(spark, str(tmp_path))
    assert (
        len(list_active_files(spark, tmp_path)),
        len(list_active_files(spark, tmp_path) & compacted),
    ) == (2, 1)
    assert read_stored_usages(spark, tmp_path) == [0, DAY, DAY + 1]


def test_preserves_appends_from_concurrent_and_stale_writers(
    spark, tmp_path, monkeypatch
):
    writer = append(spark, tmp_path, 0, 1)
    snapshots = []
    inject_during_compaction(
        monkeypatch,
        lambda: snapshots.append(
            read_stored_usages(spark, writer.append(readings(spark, 2)).path)
        ),
    )
    compact_archive(spark, str(tmp_path), grace=NO_DELAY)
    writer.append(readings(spark, 3))
    assert [*snapshots, read_stored_usages(spark, tmp_path)] == [
        [0, 1, 2],
        [0, 1, 2, 3],
    ]
    assert len(list_active_files(spark, tmp_path)) == 3


@pytest.mark.parametrize(
    ("change", "first_day"), [(Table.overwrite_periods, [5]), (Table.append, [0, 1, 5])]
)
def test_skips_partition_overwritten_or_merged_concurrently(
    spark, tmp_path, monkeypatch, change, first_day
):
    writer = append(spark, tmp_path, 0, DAY).append(readings(spark, 1))
    files_before = list_active_files(spark, tmp_path)
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 2)
    inject_during_compaction(monkeypatch, lambda: change(writer, readings(spark, 5)))
    compact_archive(spark, str(tmp_path))
    assert read_stored_usages(spark, tmp_path) == [*first_day, DAY]
    assert files_before.isdisjoint(list_active_files(spark, tmp_path))


def test_rejects_stale_overwrite_after_compaction(spark, tmp_path):
    writer = append(spark, tmp_path, 0)
    compact_archive(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        writer.overwrite(readings(spark, 5))
    assert read_stored_usages(spark, tmp_path) == [0]


def test_interrupted_compaction_leaves_rows_unchanged(spark, tmp_path, monkeypatch):
    append(spark, tmp_path, 0, 1, DAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "rename", lambda *_: 1 / 0)
        compact_archive(spark, str(tmp_path))
    assert read_stored_usages(spark, tmp_path) == [0, 1, DAY]
    (orphan_dir,) = compact_archive(spark, str(tmp_path), grace=NO_DELAY)
    assert read_stored_usages(spark, tmp_path) == [0, 1, DAY]
    assert set(tmp_path.rglob("*.parquet")) - set(
        Path(orphan_dir).rglob("*")
    ) == list_active_files(spark, tmp_path)


def test_vacuums_superseded_files_and_versions_only_after_grace_period(spark, tmp_path):
    for minute in range(6):
        snapshot_df = append(spark, tmp_path, minute, DAY + minute).read()
    assert compact_archive(spark, str(tmp_path), grace=HOUR) == []
    assert snapshot_df.count() == 12
    assert compact_archive(spark, str(tmp_path), grace=NO_DELAY) == []
    assert set(tmp_path.rglob("*.parquet")) == list_active_files(spark, tmp_path)
    assert {int(path.stem) for path in tmp_path.glob("versions/*.json")} == {
        1,
        2,
        4,
        6,
        7,
    }
    assert append(spark, tmp_path, 9).read().count() == 13


def test_files_from_another_process_are_reported_but_not_deleted(spark, tmp_path):
    append(spark, tmp_path / "original", 0, DAY).overwrite_periods(readings(spark, 1))
    copy_dir = shutil.copytree(tmp_path / "original", tmp_path / "copy")
    external_paths = set(copy_dir.rglob("*"))
    for path in external_paths:
        os.utime(path, (0, time.time() - 7200))
    (expired_dir,) = compact_archive(spark, str(copy_dir), grace=HOUR)
    assert values(spark.read.parquet(expired_dir), "usage_percent") == [0]
    assert len(compact_archive(spark, str(copy_dir), grace=NO_DELAY)) == 2
    assert all(path.exists() for path in external_paths)


def test_finds_latest_version_after_old_versions_are_pruned(spark, tmp_path):
    for latest in range(1, 40):
        (tmp_path / f"{latest}.json").touch()
        oldest = max(latest - latest % 5, 1)
        for version in set(range(1, oldest)) - search_path(oldest):
            (tmp_path / f"{version}.json").unlink(missing_ok=True)
        assert SharedPath(spark, str(tmp_path)).last_number("{}.json") == latest
