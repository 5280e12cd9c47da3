"""Tests that validate models against brute-force references, synthetic ground truth and held-out data."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostmetrics.plans.alerting import incidents
from hostmetrics.plans.capacity.correlation import (
    correlated_pairs,
    replicate_to_tile_pairs,
)
from hostmetrics.plans.models import forecasts, outage_risk, profiles
from hostmetrics.plans.models.change_points import steady_periods
from hostmetrics.plans.models.queries import SAMPLE_CUTOFF
from hostmetrics.plans.usage.smoothing import apply_exponential_smoothing
from hostmetrics.schemas import HOST_OUTAGES, HOST_PLACEMENTS
from hostmetrics.session import SLICE_ROWS_CONF, configured
from hostmetrics.sources.inputs import load_table
from hostmetrics.wire import LEVELS
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    fetch,
    make_history,
    make_samples,
    make_table,
    values,
)

BUCKET_LOADS_SQL = """
    SELECT host_id, time_bucket(INTERVAL {minutes} MINUTE, sampled_at) AS bucket, avg(cpu_ratio) AS ratio
    FROM {{samples}} WHERE cpu_ratio BETWEEN 0 AND 1 GROUP BY ALL ORDER BY ALL
"""


def fetch_bucket_loads(data_dir: str, minutes: int) -> list[tuple]:
    return fetch(
        data_dir, BUCKET_LOADS_SQL.format(minutes=minutes), samples="located_samples"
    )


def split_by_brute_force(points: list[tuple]) -> list[list[tuple]]:
    def cost(segment: list[tuple]) -> float:
        return np.var([load for _, load in segment]) * len(segment)

    gains = {
        split: cost(points) - cost(points[:split]) - cost(points[split:])
        for split in range(4, len(points) - 3)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 0.1:
        return [points]
    return split_by_brute_force(points[:best_split]) + split_by_brute_force(
        points[best_split:]
    )


@pytest.mark.parametrize("query", ["cpu_change_points"])
def test_change_points(query, result, data_dir):
    points = defaultdict(list)
    for host, start, load in fetch_bucket_loads(data_dir, 15):
        points[host].append((start, load))
    expected = {
        (host, segment[0][0], segment[-1][0], len(segment)): np.mean(
            [load for _, load in segment]
        )
        for host in points
        for segment in split_by_brute_force(points[host])
    }
    assert {
        tuple(row.values())[:4]: row["mean_cpu_ratio"] for row in result.to_pylist()
    } == pytest.approx(expected)


def test_change_points_match_brute_force_when_history_spans_multiple_tasks(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set(SLICE_ROWS_CONF, "30")
    levels = {
        1: [(0.2, 70), (0.8, 9), (0.4, 12), (0.9, 40), (0.1, 3)],
        2: [(0.5, 31)],
        3: [(0.1, 15), (0.7, 15)],
    }
    points = {}
    for host, steps in levels.items():
        loads = np.repeat(*map(list, zip(*steps)))
        points[host] = [
            (at(15 * n), float(load + rng.uniform(-0.02, 0.02)))
            for n, load in enumerate(loads)
        ]
    overrides = (
        {"host_id": host, "sampled_at": ts, "cpu_ratio": load}
        for host in points
        for ts, load in points[host]
    )
    expected = {
        (host, segment[0][0], segment[-1][0], len(segment)): np.mean(
            [load for _, load in segment]
        )
        for host in points
        for segment in split_by_brute_force(points[host])
    }
    periods = steady_periods(make_samples(session, *overrides)).collect()
    assert len(periods) == len(expected)
    assert {row[:4]: row.mean_cpu_ratio for row in periods} == pytest.approx(expected)


@pytest.mark.parametrize("query", ["escalation_odds"])
def test_escalation_probabilities_match_transition_matrix_powers(
    query, result, data_dir
):
    sql = "SELECT resource_name, previous_level, level FROM {it} WHERE published_at <= previous_at + INTERVAL 90 SECOND"
    transition_counts = defaultdict(lambda: np.zeros((4, 4)))
    for resource, source, target in fetch(data_dir, sql, it="archive_readings"):
        transition_counts[resource][LEVELS.index(source), LEVELS.index(target)] += 1
    expected = {}
    for resource, counts in transition_counts.items():
        transition_matrix = np.eye(4)
        observed_levels = np.flatnonzero(counts[:3].sum(axis=1))
        transition_matrix[observed_levels] = counts[observed_levels] / counts[
            observed_levels
        ].sum(axis=1, keepdims=True)
        for level in observed_levels:
            for horizon in (1, 5, 15, 60):
                key = (resource, LEVELS[level], horizon, counts[level].sum())
                expected[key] = np.linalg.matrix_power(transition_matrix, horizon)[
                    level, 3
                ]
    assert {
        tuple(row.values())[:4]: row["probability"] for row in result.to_pylist()
    } == pytest.approx(expected)


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def check_profiles(hosts_pdf: pd.DataFrame) -> None:
    points = hosts_pdf[["mean_cpu", "mean_memory", "mean_disk"]].to_numpy()
    rng = np.random.default_rng(1)
    costs = []
    for _ in range(20):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(clustering_cost(points, labels))
    assert set(hosts_pdf["profile"]) == set(range(5))
    assert clustering_cost(points, hosts_pdf["profile"].to_numpy()) <= 1.05 * min(costs)


@pytest.mark.parametrize("query", ["host_profile_clusters"])
def test_profiles(query, result, data_dir):
    sql = "SELECT host_id, avg(cpu), avg(memory), avg(disk) FROM {usage} GROUP BY 1 ORDER BY 1"
    hosts_pdf = result.to_pandas().sort_values("host_id")
    assert hosts_pdf.to_numpy()[:, :4] == pytest.approx(
        np.array(fetch(data_dir, sql, usage="complete_usage"))
    )
    check_profiles(hosts_pdf)


@pytest.mark.parametrize(
    "width", [1.0, 1e-6], ids=["spread out", "a tight crowd and two outliers"]
)
def test_profiles_for_large_fleet(spark, width):
    ratios = np.random.default_rng(0).uniform(0, width, (3000, 2))
    inliers = [
        {"cpu_ratio": cpu_ratio, "mem_free_bytes": int(free_ratio * 2**34)}
        for cpu_ratio, free_ratio in ratios
    ]
    hosts = [
        {"host_id": n, **usage}
        for n, usage in enumerate([*inliers, {"cpu_ratio": 1.0}, {"cpu_ratio": 0.5}])
    ]
    check_profiles(profiles.workload_profiles(make_samples(spark, *hosts)).toPandas())


def test_distinct_workloads_get_separate_profiles_when_fewer_than_k(spark):
    hosts = (
        {"host_id": n, "cpu_ratio": ratio}
        for n, ratio in enumerate([0.9, 0.1, 0.9, 0.5])
    )
    assert values(
        profiles.workload_profiles(make_samples(spark, *hosts)).orderBy("host_id"),
        "profile",
    ) == [2, 0, 2, 1]


@pytest.mark.parametrize("query", ["cpu_forecast"])
def test_cpu_forecast_outperforms_naive_baseline(spark, query, result, data_dir):
    loads = {
        (host, start): load for host, start, load in fetch_bucket_loads(data_dir, 10)
    }
    holdout_keys = [
        key
        for key in loads
        if key[1] >= SAMPLE_CUTOFF and (key[0], key[1] - forecasts.BUCKET) in loads
    ]
    forecast_pdf = (
        result.to_pandas().set_index(["host_id", "bucket_start"]).sort_index()
    )
    assert list(forecast_pdf.index) == holdout_keys
    assert list(forecast_pdf["actual_load"]) == pytest.approx(
        [loads[key] for key in holdout_keys]
    )
    assert list(forecast_pdf["previous_load"]) == pytest.approx(
        [loads[h, start - forecasts.BUCKET] for h, start in holdout_keys]
    )
    assert forecast_pdf["predicted_load"].between(0, 1).all()
    errors = forecasts.backtest_errors(spark.createDataFrame(result)).first()
    assert errors.model_rmse == pytest.approx(
        forecast_pdf.eval("(predicted_load - actual_load) ** 2").mean() ** 0.5
    )
    assert errors.model_rmse < 0.9 * errors.previous_load_rmse


def test_cpu_forecast_does_not_leak_future_data(spark, data_dirs):
    samples_df = load_table(spark, data_dirs["fleet"], "host_samples")
    noon = "TIMESTAMP_NTZ '2025-03-08 12:00:00'"
    perturbed_df = samples_df.withColumn(
        "cpu_ratio", F.expr(f"if(sampled_at >= {noon}, 1 - cpu_ratio, cpu_ratio)")
    )
    predictions = [
        forecasts.cpu_forecast(df, SAMPLE_CUTOFF)
        .where(f"bucket_start <= {noon}")
        .drop("actual_load")
        for df in (samples_df, perturbed_df)
    ]
    assert not predictions[0].isEmpty()
    assert_same_rows(*predictions)


@pytest.mark.parametrize("pairs_to_learn_from", [0, 1, 3])
def test_cpu_forecast_handles_minimal_training_data(spark, pairs_to_learn_from):
    constant_load_df = make_samples(
        spark, *({"sampled_at": at(10 * n)} for n in range(-1 - pairs_to_learn_from, 2))
    )
    assert values(
        forecasts.cpu_forecast(constant_load_df, at(0)), "predicted_load"
    ) == pytest.approx([0.5, 0.5])


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("query", ["outage_risk_model"])
def test_outage_risk_on_held_out_days(query, result, data_dir, dataset):
    sql = """
        SELECT sample_id, greatest(cpu, memory, disk), EXISTS (
            SELECT 1 FROM host_outages outage
            WHERE outage.host_id = it.host_id
              AND started_at > sampled_at AND started_at <= sampled_at + INTERVAL 10 MINUTE
        )
        FROM {usage} it WHERE sampled_at >= '2025-03-08' ORDER BY 1
    """
    scored_pdf = result.to_pandas().sort_values("sample_id")
    actual = scored_pdf[["sample_id", "worst_usage", "fails_soon"]].itertuples(
        index=False
    )
    assert list(map(tuple, actual)) == fetch(data_dir, sql, usage="complete_usage")
    assert scored_pdf["risk"].between(0, 1).all()
    if dataset == "fleet":
        risk_auc, usage_auc = (
            area_under_curve(scored_pdf[col], scored_pdf["fails_soon"])
            for col in ("risk", "worst_usage")
        )
        assert risk_auc > max(0.75, usage_auc - 0.05)
        assert scored_pdf["risk"].mean() == pytest.approx(
            scored_pdf["fails_soon"].mean(), rel=0.5
        )


def test_outage_risk_ignores_data_after_cutoff_and_trains_without_outages(
    spark, tmp_path
):
    samples_df = make_samples(
        spark,
        *(
            {"cpu_ratio": n % 10 / 9, "disk_usable_bytes": 400 * 2**30}
            for n in range(60)
        ),
    )
    future_outage_df = make_table(spark, [(1, 7, at(30), None, None)], HOST_OUTAGES)
    outage_risk.train_risk_model(
        samples_df, future_outage_df, at(30), f"{tmp_path}/knowing"
    )
    outage_risk.train_risk_model(
        samples_df.limit(29), future_outage_df.limit(0), at(30), f"{tmp_path}/unknowing"
    )
    with_future_df, without_future_df = (
        outage_risk.score_risk(samples_df, f"{tmp_path}/{name}")
        for name in ("knowing", "unknowing")
    )
    assert_same_rows(with_future_df, without_future_df)
    risks = values(with_future_df.orderBy("worst_usage"), "risk")
    assert 0 <= risks[0] < risks[-1] <= 1


@pytest.mark.parametrize("query", ["incident_root_causes"])
def test_every_multi_server_incident_has_complete_ranking(query, result, data_dir):
    groups_pdf = (
        run_reference_query("incident_groups", data_dir)
        .to_pandas()
        .query("servers > 1")
        .set_index("incident_id")
    )
    rankings = result.to_pandas().sort_values("cause_rank").groupby("incident_id")
    assert set(rankings.groups) == set(groups_pdf.index)
    for incident_id, candidates_pdf in rankings:
        assert list(candidates_pdf["cause_rank"]) == list(
            range(1, len(candidates_pdf) + 1)
        )
        assert candidates_pdf["score"].is_monotonic_decreasing
        assert (
            candidates_pdf[[*incidents.EVIDENCE_WEIGHTS, "score"]]
            .stack()
            .between(0, 1)
            .all()
        )
        assert candidates_pdf["readings"].sum() == groups_pdf["readings"][incident_id]
        assert (
            candidates_pdf["server_name"].nunique()
            == groups_pdf["servers"][incident_id]
            == candidates_pdf["servers"].max()
        )


def test_root_cause_of_synthetic_cascade_ranks_first(spark):
    rng = random.Random(0)
    readings = []
    root_causes = []
    for hour in range(20):
        servers = [f"Server-{host:02d}" for host in rng.sample(range(12), 4)]
        root_causes.append((servers[0], "Memory"))
        for step, server in enumerate(servers):
            onset, resource = 60 * hour + step * rng.uniform(0.5, 1), (
                "CPU" if step else "Memory"
            )
            readings += [
                (onset + minute, server, resource, 30, "gateway")
                for minute in range(-9, 0)
            ]
            readings += [
                (onset + minute, server, resource, rng.uniform(90, 100), "gateway")
                for minute in range(4)
            ]
    history_df = make_history(spark, readings)
    placements_df = make_table(
        spark,
        [(n, n, at(-99), "north", f"r{n % 3}", None) for n in range(12)],
        HOST_PLACEMENTS,
    )
    ranking_df = incidents.rank_root_causes(
        incidents.incident_members(history_df), history_df, placements_df
    )
    assert (
        values(
            ranking_df.where("cause_rank = 1").orderBy("onset_at"),
            "server_name",
            "resource_name",
        )
        == root_causes
    )


def collect_cause_ranking(spark, readings: list[tuple]) -> list[tuple]:
    history_df = make_history(spark, [(*reading, "gateway") for reading in readings])
    placements_df = make_table(spark, [], HOST_PLACEMENTS)
    ranking_df = incidents.rank_root_causes(
        incidents.incident_members(history_df), history_df, placements_df
    )
    return values(ranking_df.orderBy("cause_rank"), "server_name", "spread", "score")


def test_servers_with_same_onset_have_equal_spread_regardless_of_name(spark):
    ranking, swapped_ranking = (
        collect_cause_ranking(
            spark, [(0, mild, "CPU", 91), (0, severe, "CPU", 100), (1, "m", "CPU", 95)]
        )
        for mild, severe in ("az", "za")
    )
    assert [row[:2] for row in ranking] == [("z", 1 / 6), ("a", 1 / 6), ("m", 0)]
    assert [row[1:] for row in ranking] == [row[1:] for row in swapped_ranking]


def test_sudden_spike_outranks_constantly_full_disk_with_earlier_onset(spark):
    full_disk = [(minute, "early", "Disk", 91) for minute in range(3)]
    memory_spike = [
        (minute + 0.5, "later", "Memory", 100 if minute >= 0 else 30)
        for minute in range(-20, 2)
    ]
    assert [
        row[0] for row in collect_cause_ranking(spark, full_disk + memory_spike)
    ] == ["later", "early"]


def test_outage_risk_is_learned_from_differences_below_one_percent(spark, tmp_path):
    overrides = (
        {"host_id": n, "cpu_ratio": 0.946 + n % 2 * 0.008, "disk_usable_bytes": 2**38}
        for n in range(4000)
    )
    samples_df = make_samples(spark, *overrides)
    outages_df = make_table(
        spark, [(n, n, at(n + 2), None, None) for n in range(0, 4000, 2)], HOST_OUTAGES
    )
    outage_risk.train_risk_model(samples_df, outages_df, at(5000), f"{tmp_path}/model")
    scored_df = outage_risk.score_risk(
        samples_df.limit(2), f"{tmp_path}/model"
    ).orderBy("host_id")
    failing_host_risk, healthy_host_risk = values(scored_df, "risk")
    assert failing_host_risk > 0.5 > healthy_host_risk


@pytest.mark.parametrize("alpha", [0.2, 0.9])
def test_exponential_smoothing_across_blocks_matches_pandas_ewm(spark, alpha):
    usages = np.random.default_rng(0).uniform(0, 100, 8000)
    history_df = make_history(
        spark, [(minute, "s", "CPU", usage) for minute, usage in enumerate(usages)]
    )
    with configured(spark, {SLICE_ROWS_CONF: 1000}):
        smoothed = values(
            apply_exponential_smoothing(history_df, alpha).orderBy("published_at"),
            "smoothed",
        )
    assert smoothed == pytest.approx(
        list(pd.Series(usages).ewm(alpha=alpha, adjust=False).mean()), rel=1e-12
    )


@pytest.mark.parametrize(
    "minutes_apart", [1, 50, 700], ids=["one day", "a few days", "two samples a day"]
)
def test_tiled_correlation_matches_pandas_pairwise_correlation(spark, minutes_apart):
    rng = np.random.default_rng(0)
    loads_pdf = pd.DataFrame(
        rng.uniform(0, 0.6, (80, 4))[:, np.arange(60) % 4]
        + rng.uniform(0, 0.4, (80, 60))
    )
    loads_pdf[0], loads_pdf[1], loads_pdf.loc[:60, 2] = (
        0.1,
        0.5 + loads_pdf[5] * 1e-9,
        0.3,
    )
    loads_pdf = loads_pdf.mask(rng.random(loads_pdf.shape) < 0.3).set_axis(
        np.arange(80) * minutes_apart
    )
    overrides = [
        {"host_id": h, "sampled_at": at(m), "cpu_ratio": ratio}
        for (m, h), ratio in loads_pdf.stack().items()
    ]
    placements_df = make_table(
        spark, [(n, n, at(0), None, "big", None) for n in range(60)], HOST_PLACEMENTS
    )
    pairs_df = correlated_pairs(
        make_samples(spark, *overrides), placements_df, hosts_per_tile=11
    )
    actual = values(pairs_df, "host_a", "host_b", "correlation")
    expected = {
        (a, b): r
        for (a, b), r in loads_pdf.corr(min_periods=30).stack().items()
        if 0 < a < b and r >= 0.7
    }
    assert len(actual) == len(expected) > 50
    assert {pair[:2]: pair[2] for pair in actual} == pytest.approx(expected)


def test_tiles_are_paired_only_on_shared_days_given_sufficient_total_overlap(spark):
    # Hosts 0 and 1 overlap for 30 minutes around midnight, and hosts 1 and 2 for 29. Host 3 overlaps with no other host.
    minute_ranges = [
        range(0, 1455),
        range(1425, 1500),
        range(1471, 3000),
        range(3100, 3200),
    ]
    overrides = [
        {"host_id": host, "sampled_at": at(minute), "cpu_ratio": minute % 7 / 7}
        for host, minutes in enumerate(minute_ranges)
        for minute in minutes
    ]
    samples_df = make_samples(spark, *overrides)
    placements_df = make_table(
        spark, [(n, n, at(0), None, "rack", None) for n in range(4)], HOST_PLACEMENTS
    )
    tile_pairs_df = replicate_to_tile_pairs(
        samples_df, placements_df, min_minutes=30, hosts_per_tile=1
    ).where("first_tile < second_tile")
    assert sorted(values(tile_pairs_df, "host_id", F.size("minutes"))) == [
        (0, 15),
        (0, 1440),
        (1, 15),
        (1, 60),
    ]
    pairs_df = correlated_pairs(samples_df, placements_df, hosts_per_tile=1)
    assert values(pairs_df, "host_a", "host_b", "shared_minutes") == [(0, 1, 30)]
