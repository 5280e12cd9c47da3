"""Boundary tests for the analyses, using small inputs and hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hostmetrics.plans.alerting import episodes, levels
from hostmetrics.plans.capacity import failover, sizing
from hostmetrics.plans.models.forecasts import disk_forecast
from hostmetrics.plans.reliability import early_warning, service_levels
from hostmetrics.plans.topic.completeness import reassemble_ticks
from hostmetrics.plans.usage import smoothing
from hostmetrics.schemas import HOST_OUTAGES, HOST_PLACEMENTS
from tests.support import at, make_history, make_samples, make_table, values

DAY = 24 * 60
SECOND = 1 / 60
MICROSECOND = SECOND / 1e6
GIB = 2**30


def make_series(spark, usages: dict | list):
    """Build one CPU time series from a minute-to-usage mapping or a list of usages at one-minute intervals."""
    by_minute = usages.items() if isinstance(usages, dict) else enumerate(usages)
    return make_history(
        spark, [(minute, "s", "CPU", usage) for minute, usage in by_minute]
    )


def seconds(name: str):
    return F.col(f"{name}_micros") / 1e6


def test_episode_splits_on_gaps_over_five_minutes(spark):
    usages = {
        0: 70,
        5: 90,
        10: 69.999,
        11: 80,
        16 + MICROSECOND: 75,
        21 + 2 * MICROSECOND: 10,
    }
    result_df = episodes.alert_episodes(make_series(spark, usages)).orderBy(
        "started_at"
    )
    assert values(
        result_df,
        "started_at",
        "readings",
        "peak_level",
        "first_critical_at",
        "recovered_at",
    ) == [
        (at(0), 2, "critical", at(5), at(10)),
        (at(11), 1, "warning", None, None),
        (at(16 + MICROSECOND), 1, "info", None, None),
    ]


def test_alert_opens_on_third_consecutive_critical_and_clears_below_warning(spark):
    usages = [90, 90, 89.999, 90, 99, 90, 80, 95, 95, 95, 79.999, 90, 90, 91]
    result_df = episodes.sustained_alerts(make_series(spark, usages)).orderBy(
        "opened_at"
    )
    assert values(result_df, "opened_at", "cleared_at", "readings", "peak_usage") == [
        (at(5), at(10), 5, 95),
        (at(13), None, 1, 91),
    ]


def test_time_in_level_is_capped_at_two_minutes_per_reading_and_split_at_midnight(
    spark,
):
    history = make_series(
        spark, {DAY - 10: 70, DAY - 1: 10, DAY - 0.5: 90, DAY + 5: 80}
    )
    result_df = levels.time_in_level(history).orderBy("level_day")
    assert values(
        result_df,
        "level_day",
        *map(seconds, ("normal", "info", "warning", "critical")),
        "critical_share",
    ) == [
        (date(2025, 3, 3), 30, 120, 0, 30, 30 / 180),
        (date(2025, 3, 4), 0, 0, 120, 90, 90 / 210),
    ]


@pytest.mark.parametrize(
    ("fourth", "expected"), [(5, []), (5 - MICROSECOND, [(date(2025, 3, 4), 2, 4)])]
)
def test_flapping_requires_four_changes_within_15_minutes_even_across_midnight(
    spark, fourth, expected
):
    history = make_series(
        spark,
        {0: 10, DAY - 10: 70, DAY - 5: 80, DAY - 4: 85, DAY: 90, DAY + fourth: 10},
    )
    assert (
        values(levels.flapping_series(history), "change_day", "changes", "peak_burst")
        == expected
    )


def test_concurrent_criticals_reports_net_change_per_timestamp(spark):
    readings = [(0, "a", 90), (1, "b", 95), (2, "c", 90), (2.5, "b", 89.999)]
    history = make_history(
        spark, [(minute, server, "CPU", usage) for minute, server, usage in readings]
    )
    result_df = levels.concurrent_criticals(history).orderBy("changed_at")
    assert values(result_df, "changed_at", "critical_servers") == [
        (at(0), 1),
        (at(1), 2),
        (at(2.5), 1),
        (at(4), 0),
    ]


def test_memory_rightsizing_uses_p95_of_at_least_60_samples(spark):
    threshold = 7 * 4 * GIB // 10
    hosts = {
        1: [0] * 56 + [threshold] + [4 * GIB] * 3,
        2: [0] * 56 + [threshold + 1] * 4,
        3: [0] * 60,
        4: [4 * GIB] * 59,
    }
    overrides = [
        {
            "host_id": host,
            "mem_total_bytes": 4 * GIB,
            "mem_free_bytes": 4 * GIB - used_bytes,
        }
        for host, usages in hosts.items()
        for used_bytes in usages
    ]
    result_df = sizing.rightsize_memory(make_samples(spark, *overrides)).orderBy(
        "host_id"
    )
    assert values(
        result_df, "host_id", "p95_used_bytes", "recommended_gib", "advice"
    ) == [
        (1, threshold, 4, "keep"),
        (2, threshold + 1, 8, "grow"),
        (3, 0, 1, "shrink"),
    ]


def test_memory_leak_requires_20_consecutive_strictly_decreasing_samples(spark):
    last_samples = {
        1: {},
        2: {"mem_free_bytes": 82},
        3: {"sampled_at": at(95 + MICROSECOND)},
        4: {"mem_total_bytes": GIB},
    }
    overrides = [
        {
            "host_id": host,
            "sampled_at": at(5 * step),
            "mem_free_bytes": 100 - step,
            **(last_sample if step == 19 else {}),
        }
        for host, last_sample in last_samples.items()
        for step in range(20)
    ]
    result_df = sizing.detect_memory_leaks(make_samples(spark, *overrides))
    assert values(
        result_df, "host_id", "ended_at", "leaked_bytes", "remaining_bytes"
    ) == [(1, at(95), 19, 81)]


def test_resample_forward_fills_for_less_than_five_minutes(spark):
    result_df = smoothing.resample(
        make_series(spark, {0: 10, 6.25: 20, 6.5: 30})
    ).orderBy("grid_at")
    expected = [(at(minute), 10, minute > 0) for minute in range(5)]
    expected += [(at(minute), 30, minute > 7) for minute in range(7, 12)]
    assert values(result_df, "grid_at", "usage_percent", "is_carried") == expected


@pytest.mark.parametrize(
    ("usages", "expected"),
    [
        ([50] * 19 + [99], []),
        ([50] * 20 + [59.99], []),
        ([50] * 20 + [39.99], [(50, "down")]),
        # The standard deviation of this baseline is 5.13.
        ([45, 55] * 10 + [70.5], []),
        ([45, 55] * 10 + [70.6], [(50, "up")]),
    ],
)
def test_spike_differs_from_20_reading_baseline_by_ten_points_and_four_stddevs(
    spark, usages, expected
):
    assert (
        values(
            smoothing.detect_spikes(make_series(spark, usages)),
            "baseline_mean",
            "direction",
        )
        == expected
    )


def test_tick_ends_on_repeated_resource_or_after_one_second(spark):
    messages = [
        (0, "Memory"),
        (0, "CPU"),
        *[(SECOND, "Disk")] * 2,
        (1, "CPU"),
        (1 + SECOND + MICROSECOND, "Disk"),
    ]
    history = make_history(
        spark,
        [(minute, "s", resource, n) for n, (minute, resource) in enumerate(messages)],
    )
    result_df = reassemble_ticks(history).orderBy("tick_at")
    assert values(
        result_df, "cpu_percent", "memory_percent", "disk_percent", "is_complete"
    ) == [
        (1, 0, 2, True),
        (None, None, 3, False),
        (4, None, None, False),
        (None, None, 5, False),
    ]


def test_disk_forecast_uses_last_week_at_current_disk_size(spark):
    def make_disk_sample(
        host: int, days: float, total_bytes: int, used_bytes: int
    ) -> dict:
        disk_fields = {
            "disk_total_bytes": total_bytes,
            "disk_usable_bytes": total_bytes - used_bytes,
        }
        return {"host_id": host, "sampled_at": at(days * DAY), **disk_fields}

    growth_samples = [
        make_disk_sample(host, step / 10, 1000, 471 + step)
        for host in (1, 2)
        for step in range(host - 1, 30)
    ]
    result_df = disk_forecast(
        make_samples(
            spark,
            *growth_samples,
            make_disk_sample(1, -4.2, 1000, 999),
            make_disk_sample(1, 1, 500, 499),
        )
    )
    (row,) = values(
        result_df,
        "host_id",
        "samples",
        "growth_per_day",
        "fitted_usage",
        "days_to_critical",
        "days_to_full",
    )
    assert row == pytest.approx((1, 30, 1, 50, 40, 50))


def test_downtime_merges_tickets_within_one_minute_and_ends_open_outage_at_next_sample(
    spark,
):
    spans = [(0, at(10)), (0.1, at(5)), (11, at(20)), (21 + MICROSECOND, None)]
    tickets = make_table(
        spark,
        [(n, 7, at(start), end, None) for n, (start, end) in enumerate(spans)],
        HOST_OUTAGES,
    )
    result_df = service_levels.compute_host_downtime(
        make_samples(spark, {"sampled_at": at(31 + MICROSECOND)}), tickets
    )
    duration_cols = map(seconds, ("downtime", "mean_repair", "mean_uptime"))
    assert values(result_df, "tickets", "outages", *duration_cols) == [
        (4, 2, 1800, 900, 60.000001)
    ]


@pytest.mark.parametrize("filed_again", [[], [(2, 7, at(10.1), at(20), None)]])
def test_threshold_precision_and_recall_count_outages_not_tickets(spark, filed_again):
    low_usage = {"mem_free_bytes": 16 * GIB, "disk_usable_bytes": 500 * GIB}
    loads = {0: 0.95, 50: 0.8, 95: 0.6}
    samples = make_samples(
        spark,
        *(
            {"sampled_at": at(m), "cpu_ratio": load, **low_usage}
            for m, load in loads.items()
        ),
    )
    tickets = [
        (0, 7, at(10), at(20), None),
        (1, 7, at(100), at(110), None),
        *filed_again,
    ]
    result_df = early_warning.threshold_tradeoffs(
        samples, make_table(spark, tickets, HOST_OUTAGES)
    ).orderBy("threshold")
    expected = (
        [(2 / 3, 1)] * 61 + [(1 / 2, 1 / 2)] * 20 + [(1, 1 / 2)] * 15 + [(None, 0)] * 5
    )
    assert values(result_df, "precision", "recall") == expected


def test_error_budget_burn_uses_trailing_seven_day_window(spark):
    result_df = service_levels.compute_error_budget_burn(
        make_series(spark, {0: 95, 6 * DAY: 10, 7 * DAY: 10})
    ).orderBy("level_day")
    expected = [(100, 100, True), (0, 50, True), (0, 0, False)]
    assert values(result_df, "daily_burn", "trailing_burn", "is_exhausted") == expected


def test_rack_failover_redistributes_load_to_surviving_hosts_by_role(spark):
    hosts = {
        1: ("a", "web"),
        2: ("b", "web"),
        3: ("b", "web"),
        4: ("a", "db"),
        5: (None, "web"),
    }
    placement_rows = [
        (host, host, at(0), "north", *rack_and_role)
        for host, rack_and_role in hosts.items()
    ]
    placements = make_table(
        spark, [*placement_rows, (9, 1, at(50), "north", "b", "web")], HOST_PLACEMENTS
    )
    samples = make_samples(
        spark,
        {"host_id": 1, "cpu_ratio": 1.0},
        *({"host_id": host} for host in (*hosts, 6)),
    )
    result_df = failover.rack_failover(samples, placements).orderBy("host_role", "rack")
    assert values(
        result_df,
        "host_role",
        "rack",
        "lost_hosts",
        "surviving_hosts",
        "cpu_percent",
        "memory_percent",
    ) == [
        ("db", "a", 1, 0, None, None),
        ("web", "a", 1, 2, 75, 112.5),
        ("web", "b", 2, 1, 150, 225),
    ]
