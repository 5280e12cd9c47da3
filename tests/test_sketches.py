"""Tests that compare sketch estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from hostmetrics.plans.alerting import sketches
from hostmetrics.plans.usage import distributions
from tests.support import fetch, values


def check_quantiles(estimates: pa.Table, usages: dict[tuple, list[float]]) -> None:
    rows = estimates.to_pylist()
    keys = sorted(
        (row["resource_name"], row["sample_day"], row["span_days"]) for row in rows
    )
    assert keys == sorted((*key, span) for key in usages for span in (1, 7))
    for row in rows:
        days = (
            row["sample_day"] - timedelta(days=lag) for lag in range(row["span_days"])
        )
        window_values = np.concatenate(
            [usages.get((row["resource_name"], day), []) for day in days]
        )
        assert row["readings"] == len(window_values)
        assert (
            window_values.min()
            <= row["p50"]
            <= row["p95"]
            <= row["p99"]
            <= window_values.max()
        )
        for percentile in (50, 95, 99):
            assert (window_values < row[f"p{percentile}"]).sum() <= (
                percentile + 0.5
            ) / 100 * len(window_values) + 1
            assert (window_values <= row[f"p{percentile}"]).sum() >= (
                percentile - 0.5
            ) / 100 * len(window_values) - 1


def check_noisy_servers(estimates: pa.Table, alerts: list[tuple[str, str]]) -> None:
    counts = Counter(alerts)
    totals = Counter(resource for resource, _ in alerts)
    reported = {
        (row["resource_name"], row["server_name"]): row for row in estimates.to_pylist()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["total_alerts"] == totals[key[0]]
        assert (
            counts[key]
            >= 0.005 * row["total_alerts"]
            >= abs(row["estimated_alerts"] - counts[key])
        )


@pytest.fixture(scope="module")
def large_archive(spark):
    """Return an archive with far more servers than a sketch can hold. Server n's alert rate is roughly proportional to 1/n."""
    return spark.range(300_000).selectExpr(
        "string(id) AS trace_id",
        "TIMESTAMP_NTZ '2025-03-03 00:00:00' + INTERVAL 1 HOUR * (id % 3) AS published_at",
        "'CPU' AS resource_name",
        "95D AS usage_percent",
        "string(floor(exp(rand(0) * 14))) AS server_name",
    )


@pytest.mark.parametrize("query", ["approx_usage_quantiles"])
def test_usage_quantiles(query, result, data_dir):
    sql = "SELECT resource_name, sampled_at::DATE, list(usage) FROM {readings} GROUP BY ALL"
    check_quantiles(
        result,
        {row[:2]: row[2] for row in fetch(data_dir, sql, readings="sample_readings")},
    )


def test_quantile_sketches_stay_small_and_accurate_for_large_input(spark):
    samples_df = spark.range(400_000).selectExpr(
        "id AS sample_id",
        "id AS host_id",
        "TIMESTAMP_NTZ '2025-03-03 00:00:00' + INTERVAL 1 DAY * (id % 2) AS sampled_at",
        "floor(pow(rand(0), 1 + id % 2) * 1e5) / 1e5 AS cpu_ratio",
        *(
            f"0L AS {name}_bytes"
            for name in ("mem_total", "mem_free", "disk_total", "disk_usable")
        ),
    )
    daily_sketches_df = distributions.build_daily_usage_sketches(samples_df)
    assert max(map(len, values(daily_sketches_df, "sketch"))) < 110_000
    ratios_by_day = samples_df.toPandas().groupby("sampled_at")["cpu_ratio"]
    usages = {
        ("CPU", day.date()): (ratios * 100).round(3) for day, ratios in ratios_by_day
    }
    check_quantiles(
        distributions.estimate_percentiles(daily_sketches_df).toArrow(), usages
    )


@pytest.mark.parametrize("query", ["approx_alerting_servers"])
def test_alerting_servers(query, result, data_dir):
    sql = "SELECT resource_name, date_trunc('hour', published_at), server_name FROM {it} WHERE usage_percent >= 70"
    servers = defaultdict(list)
    for resource, hour, server in fetch(data_dir, sql, it="archive_readings"):
        servers[resource, hour].append(server)
    rows = result.to_pylist()
    assert sorted((row["resource_name"], row["hour_start"]) for row in rows) == sorted(
        servers
    )
    for row in rows:
        hourly_servers = [
            servers[row["resource_name"], row["hour_start"] - timedelta(hours=lag)]
            for lag in range(24)
        ]
        assert row["alerts"] == len(hourly_servers[0])
        assert row["servers_1h"] == len(set(hourly_servers[0]))
        assert row["servers_24h"] == len(set().union(*hourly_servers))


def test_alerting_servers_for_large_fleet(large_archive):
    hourly_sketches_df = sketches.hourly_alert_sketches(large_archive)
    assert max(map(len, values(hourly_sketches_df, "servers"))) < 33_000
    last_hour = (
        sketches.alerting_servers(hourly_sketches_df)
        .orderBy("hour_start")
        .collect()[-1]
    )
    assert last_hour.servers_24h == pytest.approx(
        large_archive.select("server_name").distinct().count(), rel=0.03
    )


@pytest.mark.parametrize("query", ["approx_noisy_servers"])
def test_noisy_servers(query, result, data_dir):
    sql = "SELECT resource_name, server_name FROM {readings} WHERE usage_percent >= 80"
    check_noisy_servers(result, fetch(data_dir, sql, readings="archive_readings"))


def test_noisy_servers_for_large_fleet(large_archive):
    estimates = sketches.noisy_servers(large_archive).toArrow()
    assert estimates.num_rows > 3
    check_noisy_servers(
        estimates, values(large_archive, "resource_name", "server_name")
    )
