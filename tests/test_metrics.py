"""Tests for converting raw counters into metric records with alert levels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import parse_host_id, ipv4_to_int
from hostmetrics.operators import metrics
from hostmetrics.session import configured
from hostmetrics.wire import LEVELS, METRIC_COLUMNS, Thresholds
from tests.support import make_samples, make_table, values

MEMORY, DISK = 16 * 2**30, 500 * 2**30


def test_usage_is_rounded_before_alert_classification(spark):
    cases = [
        (0.5005, 0.5, "normal"),
        (-0.0015, -0.001, "normal"),
        (69.9994, 69.999, "normal"),
        (69.9995, 70.0, "info"),
        (79.999, 79.999, "info"),
        (79.9995, 80.0, "warning"),
        (89.999, 89.999, "warning"),
        (89.9995, 90.0, "critical"),
        (99.9995, 100.0, "critical"),
        (150.0, 150.0, "critical"),
        (math.nan, 0.0, "normal"),
        (None, None, None),
    ]
    raw_df = make_table(spark, [case[:1] for case in cases], "usage_percent double")
    classified_df = metrics.classify_alerts(
        metrics.round_usage(raw_df, ["usage_percent"])
    )
    assert values(classified_df, "usage_percent", "alert_level") == [
        case[1:] for case in cases
    ]


def test_ties_round_in_floating_point_and_alert_levels_are_monotonic(spark):
    ties_df = spark.range(100_000).selectExpr("(id * 10 + 5) / 1e4 AS usage_percent")
    classified_pdf = metrics.classify_alerts(
        metrics.round_usage(ties_df, ["usage_percent"])
    ).toPandas()
    expected = np.floor((np.arange(100_000) * 10 + 5) / 1e4 * 1000 + 0.5) / 1000
    assert (classified_pdf["usage_percent"] == expected).all()
    assert classified_pdf["alert_level"].map(LEVELS.index).is_monotonic_increasing


def test_custom_thresholds_apply_and_nan_is_classified_as_normal(spark):
    usage_df = make_table(
        spark, [(9.9,), (10.0,), (20.0,), (30.0,), (math.nan,)], "load double"
    )
    classified_df = metrics.classify_alerts(usage_df, "load", Thresholds(10, 20, 30))
    assert values(classified_df, "alert_level") == [*LEVELS, "normal"]
    with pytest.raises(ValueError):
        Thresholds(80, 70, 90)


def test_cpu_usage(spark):
    cases = {
        0.0: 0.0,
        0.123456: 12.346,
        0.699994: 69.999,
        0.699996: 70.0,
        0.999999: 100.0,
        -1.0: -100.0,
    }
    ratios_df = make_table(spark, [(ratio,) for ratio in cases], "busy double")
    assert values(metrics.cpu_usage(ratios_df, "busy"), "CPU") == list(cases.values())


@pytest.mark.parametrize("ansi", [True, False])
def test_memory_and_disk_usage(spark, ansi):
    cases = {
        (MEMORY, 0): 100.0,
        (MEMORY, MEMORY - 1): 0.0,
        (MEMORY, 268435456): 98.438,
        (MEMORY, 21474836480): -25.0,
        (DISK, 162135015424): 69.8,
        (DISK, 161061273600): 70.0,
        (2**63 - 1, -(2**63)): 200.0,
        (0, 0): None,
        (None, 1): None,
    }
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        counters_df = make_table(spark, list(cases), "total long, free long")
        usage_df = metrics.disk_usage(
            metrics.memory_usage(counters_df, "total", "free"), "total", "free"
        )
        assert (
            values(usage_df, "Memory")
            == values(usage_df, "Disk")
            == list(cases.values())
        )


def test_host_labels(spark):
    hosts_df = make_table(
        spark, [(7, 0), (123, 255), (None, None)], "host_id long, subnet long"
    )
    assert values(metrics.label_hosts(hosts_df), "server_name", "ip_address") == [
        ("Server-07", "192.168.0.204"),
        ("Server-123", "192.168.255.204"),
        (None, None),
    ]
    labeled_df = metrics.label_hosts(
        hosts_df.limit(1).withColumn("server_name", F.lit("db")), ip_format="10.0.%d.1"
    )
    assert values(labeled_df, "server_name", "ip_address") == [("db", "10.0.0.1")]


def test_parse_host_id_requires_canonical_server_name(spark):
    cases = {
        "Server-07": 7,
        "Server-123": 123,
        "Server--1": -1,
        "Server-7": None,
        "Server-007": None,
        "x-07": None,
    }
    names_df = make_table(spark, [(name,) for name in cases], "name string")
    assert values(names_df, parse_host_id("name")) == list(cases.values())


def test_ipv4_to_int(spark):
    cases = {
        "0.0.0.1": 1,
        "255.255.255.255": 2**32 - 1,
        "0.0.010.0": 2560,
        "0.0.0.256": None,
        "1.2.3": None,
        "": None,
    }
    addresses_df = make_table(
        spark, [(address,) for address in cases], "address string"
    )
    assert values(
        addresses_df.repartition(1).orderBy("address"), ipv4_to_int("address")
    ) == [cases[address] for address in sorted(cases)]


def test_sample_produces_three_records_in_publish_order(spark):
    records_df = metrics.to_metrics(
        make_samples(spark, {"cpu_ratio": None}), keep=["sample_id"]
    )
    assert records_df.columns == ["sample_id", *METRIC_COLUMNS]
    assert values(records_df, *METRIC_COLUMNS) == [
        ("CPU", None, None, "Server-07", "192.168.1.204"),
        ("Memory", 75.0, "info", "Server-07", "192.168.1.204"),
        ("Disk", 90.0, "critical", "Server-07", "192.168.1.204"),
    ]


def test_unpivots_subset_of_resources(spark):
    disk_df = metrics.unpivot_resources(
        metrics.disk_usage(make_samples(spark, {})), ["host_id"], ["Disk"]
    )
    assert values(disk_df, *disk_df.columns) == [(7, "Disk", 90.0)]
