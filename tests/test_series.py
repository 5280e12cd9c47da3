"""Tests for the operators that split skewed keys, checked against pure-Python reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hostmetrics.functions.times import MINUTE
from hostmetrics.operators import scans, slicing
from hostmetrics.operators.scans import MAX, MIN, SUM
from hostmetrics.operators.series import Series
from hostmetrics.operators.slicing import SLICE, Cuts
from hostmetrics.operators.trailing import TrailingAggregate, with_trailing_aggregates
from hostmetrics.session import SLICE_ROWS_CONF, configured
from tests.support import at, make_table, values

KEYS = ["busy"] * 8 + [None] * 3 + ["a", "b"]


@pytest.fixture(
    params=[1_000_000, 40, 2], ids=["uncut", "some keys cut", "tiny slices"]
)
def slice_rows(request, spark):
    with configured(spark, {SLICE_ROWS_CONF: request.param}):
        yield request.param


def drop_nulls(items) -> list:
    return [item for item in items if item is not None]


def test_scan_results_are_independent_of_slice_boundaries(spark, slice_rows):
    rng = random.Random(0)
    rows = [
        (rng.choice(KEYS), n // 7, n, rng.choice([None] * 9 + [rng.randrange(99)]))
        for n in range(300)
    ]
    df = make_table(
        spark,
        rng.sample(rows + rows[::3], 400),
        "key string, time int, id int, value int",
    )
    series = Series.of(df, ["key"], ["time", "id"], drop_copies=True)
    assert series.is_sliced == (slice_rows < 400)
    annotated = series.annotate(
        previous=scans.previous("id"),
        following=scans.following("id"),
        last_known=scans.last_non_null("value"),
        next_known=scans.next_non_null("value"),
        lowest_ahead=scans.running(MIN, "value", backward=True),
        highest=scans.overall(MAX, "value"),
    ).annotate(
        recent=scans.recent("id", 5),
        sum_so_far=scans.running(SUM, "value"),
        position=scans.running_count(),
        size=scans.overall_count(),
    )
    rows_by_key, expected = defaultdict(list), {}
    for key, _, row_id, value in rows:
        rows_by_key[key].append((row_id, value))
    for ids, group_values in (map(list, zip(*pairs)) for pairs in rows_by_key.values()):
        for i, row_id in enumerate(ids):
            prefix = drop_nulls(group_values[: i + 1])
            suffix = drop_nulls(group_values[i:])
            expected[row_id] = (
                [None, *ids][i],
                [*ids, None][i + 1],
                [None, *prefix][-1],
                [*suffix, None][0],
                min(suffix, default=None),
                max(drop_nulls(group_values), default=None),
                ids[:i][-5:],
                sum(prefix) if prefix else None,
                i + 1,
                len(ids),
            )
    assert sorted((row.id, row[4:]) for row in annotated.rows.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_only_skewed_key_is_sliced_and_slices_are_balanced(spark, time):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time", "id"
    )
    sliced_df = Cuts.find(df, ["key"], ["time", "id"], rows_per_slice=5_000).apply(df)
    slice_sizes = (
        sliced_df.where(F.col(SLICE).isNotNull())
        .groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert {row.key for row in slice_sizes} == {-1}
    assert sum(row["count"] for row in slice_sizes) == 100_000
    assert max(row["count"] for row in slice_sizes) < 10_000


def test_slice_boundary_count_is_capped_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    df = spark.range(200_000).selectExpr("id % 2 AS key", "id")
    assert 10 < Cuts.find(df, ["key"], ["id"], rows_per_slice=100).table.count() <= 20


def test_heavily_duplicated_rows_are_detected_and_deduplicated(spark):
    df = spark.range(90_000).selectExpr("0 AS key", "if(id % 3 = 0, 0, id) AS id")
    assert Cuts.find(df, ["key"], ["id"], rows_per_slice=5_000).has_mass_copies
    assert not Cuts.find(
        df.where("id > 0"), ["key"], ["id"], rows_per_slice=5_000
    ).has_mass_copies
    assert (
        Series.of(
            df, ["key"], ["id"], drop_copies=True, rows_per_slice=5_000
        ).rows.count()
        == 60_001
    )


@pytest.mark.parametrize(
    "rows_per_task",
    [1_000_000, 360, 2],
    ids=["all sparse", "one dense", "all dense and cut"],
)
def test_trailing_aggregates(spark, rows_per_task):
    rng = random.Random(2)
    rows = [
        (rng.choice(drop_nulls(KEYS)), at(rng.randrange(-90, 90)), n, rng.randrange(99))
        for n in range(300)
    ]
    aggregates = {
        "total": TrailingAggregate(SUM, "value", 7 * MINUTE),
        "peak": TrailingAggregate(MAX, "value", 20 * MINUTE),
    }
    df = make_table(
        spark, rows + rows[:50], "key string, time timestamp_ntz, id int, value int"
    )
    with configured(spark, {SLICE_ROWS_CONF: rows_per_task}):
        result_df = with_trailing_aggregates(
            df, ["key"], "time", "id", aggregates, wanted=F.col("id") < 200
        )

    def get_window_values(key, ts, duration: timedelta) -> list[int]:
        return [
            row[3] for row in rows if row[0] == key and ts - duration < row[1] <= ts
        ]

    expected = [
        (
            sum(get_window_values(key, ts, 7 * MINUTE)),
            max(get_window_values(key, ts, 20 * MINUTE)),
        )
        for key, ts, *_ in rows[:200]
    ]
    assert values(result_df.orderBy("id"), "total", "peak") == expected


def test_trailing_sum_is_null_for_all_null_window(spark):
    rows = [
        ("a", at(minute), minute, value)
        for minute, value in ((0, None), (1, 3), (5, None), (6, None), (7, 0))
    ]
    df = make_table(spark, rows, "key string, time timestamp_ntz, id int, value int")
    result_df = with_trailing_aggregates(
        df,
        ["key"],
        "time",
        "id",
        {"total": TrailingAggregate(SUM, "value", 5 * MINUTE)},
    )
    assert values(result_df.orderBy("id"), "total") == [None, 3, 3, None, 0]
