"""Tests for the physical plans of performance-critical queries."""

import pytest

from hostmetrics.catalog import QUERIES
from hostmetrics.operators.decoding import decode_messages, rejection_reason
from hostmetrics.session import SLICE_ROWS_CONF, configured
from hostmetrics.sources.folders import SharedPath
from hostmetrics.sources.inputs import load_table
from hostmetrics.sources.scratch import (
    broadcast_if_small,
    materialize_and_clean_shuffles,
    interim_phase,
    materialize,
    new_scratch_path,
)
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


@pytest.fixture
def plan_of(spark, data_dirs):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dirs["fleet"]))


@pytest.mark.parametrize(
    "name",
    ["metric_records", "encode_messages", "read_metrics", "message_contract_audit"],
)
def test_encoding_and_decoding_use_single_scan_without_shuffles_or_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)
    assert "Python" not in plan


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, data_dirs):
    decoded_df = decode_messages(load_table(spark, data_dirs["fleet"], "topic_records"))
    filtered_plan = get_physical_plan(
        decoded_df.where(rejection_reason().isNull()).where("partition_no = 3")
    )
    assert (
        filtered_plan.count("from_json")
        == get_physical_plan(decoded_df).count("from_json")
        > 0
    )
    assert "EqualTo(partition_no,3)" in filtered_plan


def test_scans_use_column_pruning_and_filter_pushdown(plan_of):
    assert "ReadSchema: struct<sample_id:bigint,cpu_ratio:double>" in plan_of(
        "cpu_usage"
    )
    scan = plan_of("level_transitions").partition("FileScan")[2]
    assert "LessThanOrEqual(usage_percent,100.0)" in scan
    assert "ip_address" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "sustained_critical_alerts",
        "memory_leak_runs",
        "time_in_level",
    ],
)
def test_deduplication_windows_and_aggregation_share_one_shuffle_and_sort(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("- Sort ")) == (
        1,
        1,
        1,
    )


def test_slicing_skewed_series_adds_no_extra_shuffle(spark, plan_of):
    with configured(spark, {SLICE_ROWS_CONF: 200}):
        plan = plan_of("level_transitions")
    assert "_slice" in plan
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("- Sort ")) == (
        1,
        1,
        1,
    )


def test_daily_top_servers_applies_window_group_limit_before_shuffle(plan_of):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of("top_servers_daily").splitlines()
    )


@pytest.mark.parametrize(("key_length", "is_broadcast"), [(10, True), (50_000, False)])
def test_keys_are_broadcast_based_on_measured_size(spark, key_length, is_broadcast):
    keys_df = spark.range(1000).selectExpr(f"lpad(id, {key_length}, 'x') AS key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "Broadcast"
            in get_physical_plan(
                keys_df.join(broadcast_if_small(keys_df), "key", "left_semi")
            )
        ) == is_broadcast


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_interim_phase_deletes_only_its_own_directory(spark):
    with interim_phase(spark.range(3)) as interim_df:
        materialized_df = materialize_and_clean_shuffles(interim_df.groupBy().count())
    assert not any(SharedPath(spark, path).exists() for path in interim_df.inputFiles())
    assert materialized_df.first()[0] == 3
