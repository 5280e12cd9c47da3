"""Consolidation plans, checked against their rules pair by pair."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

import pytest

from hostmetrics.plans.capacity.consolidation import plan_consolidation
from hostmetrics.session import SLICE_ROWS_CONF, configured
from tests.support import assert_same_rows, run_reference_query, make_table

DEMANDS_SCHEMA = "host_id long, site string, cpu_demand double, memory_demand long, memory_capacity long"


def plan(spark, hosts: list[tuple], **settings) -> list[dict]:
    demands = make_table(
        spark, [(number, *host) for number, host in enumerate(hosts)], DEMANDS_SCHEMA
    )
    return (
        plan_consolidation(demands, **settings).toArrow().sort_by("host_id").to_pylist()
    )


def assert_feasible_and_locally_optimal(rows: list[dict]) -> None:
    hosts = {row["host_id"]: row for row in rows}
    work = defaultdict(list)
    for row in rows:
        work[row["target_host_id"]].append(row)

    def can_do(host: dict, assigned: list[dict], slack: float) -> bool:
        return (
            all(other["site"] == host["site"] is not None for other in assigned)
            and sum(other["cpu_demand"] for other in assigned) < 0.7 + slack
            and Fraction(
                sum(other["memory_demand"] for other in assigned),
                host["memory_capacity"],
            )
            < 0.7 + slack
        )

    for kept, assigned in work.items():
        assert hosts[kept] in assigned and (
            len(assigned) == 1 or can_do(hosts[kept], assigned, 1e-9)
        )
    assert not any(
        can_do(hosts[taker], work[giver] + work[taker], -1e-9)
        for giver, taker in permutations(work, 2)
    )


@pytest.mark.parametrize("query", ["host_consolidation_plan"])
def test_the_fleet_is_planned_from_its_true_demands(query, result, data_dir):
    assert_same_rows(
        result.drop_columns("target_host_id"),
        run_reference_query("host_demands", data_dir),
    )
    assert_feasible_and_locally_optimal(result.to_pylist())


def test_limits_are_strict_and_work_stays_at_its_site(spark):
    hosts = [
        ("cpu", 0.3, 0, 10),
        ("cpu", 0.4, 0, 10),
        ("memory", 0.0, 30, 100),
        ("memory", 0.0, 40, 100),
    ]
    hosts += [
        ("fits", 0.3, 9, 10),
        ("fits", 0.399, 60, 100),
        ("Fits", 0.0, 0, 1),
        (None, 0.0, 0, 1),
        (None, 0.0, 0, 1),
    ]
    hosts += [("huge", 0.0, 2**62, 2**63 - 1), ("huge", 0.0, 2**63 - 1, 2**63 - 1)]
    assert [row["target_host_id"] for row in plan(spark, hosts)] == [
        0,
        1,
        2,
        3,
        5,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_a_site_of_many_blocks_is_packed_to_the_end_and_about_as_tightly(spark):
    draw, hosts = random.Random(0), []
    for _ in range(900):
        size = draw.choice([16, 32, 256]) * 2**30
        hosts.append(
            (
                draw.choice("aab"),
                draw.random() ** 2 * 0.8,
                int(draw.random() ** 2 * size),
                size,
            )
        )
    with configured(spark, {SLICE_ROWS_CONF: 200}):
        in_blocks = plan(spark, hosts, hosts_per_block=60)
    assert_feasible_and_locally_optimal(in_blocks)
    kept, at_best = (
        len({row["target_host_id"] for row in rows})
        for rows in (in_blocks, plan(spark, hosts))
    )
    assert len(in_blocks) == 900 and kept <= 1.15 * at_best < 600


def test_hosts_that_fit_only_one_other_find_it_across_blocks(spark):
    givers = [("a", 0.4 + n / 1000, 5000 - 10 * n, 5000) for n in range(100)]
    takers = [
        ("a", 0.2995 - n / 1000, 65_000 + 10 * n - 5, 100_000) for n in range(100)
    ]
    rows = plan(spark, givers + takers, hosts_per_block=4)
    assert [row["target_host_id"] for row in rows] == [*range(100, 200)] * 2
