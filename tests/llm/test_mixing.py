import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostmetrics.llm.mixing import (
    apply_mix,
    measure_documents,
    plan_mix,
    assign_weights_round_robin,
)
from hostmetrics.llm.recipe import plan_standard_mix
from tests.llm.corpora import collect_by_id, make_documents
from tests.support import make_table, values


def make_sized_documents(spark, sizes_by_source: dict):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def make_weights(spark, weights: dict):
    return make_table(spark, list(weights.items()), "source string, weight double")


def collect_source_totals(plan) -> dict:
    return collect_by_id(
        plan.groupBy("source", "target").agg(F.sum("taken").alias("taken")),
        "target",
        "taken",
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Split 1500 words 5:2:1:5. The null source is capped first, B after one redistribution, leaving 780 to split 2:1.
    docs = make_sized_documents(
        spark, {"B": [10] * 31, "a": [10] * 30, "é": [10] * 34, None: [10] * 5}
    )
    expected = {"B": (620, 620), "a": (520, 520), "é": (260, 260), None: (100, 100)}
    assert collect_source_totals(plan_standard_mix(docs)) == expected


def test_exponentially_tilted_rates_meet_targets_within_rounding_error(spark):
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(4, 1.2)) + 1 for _ in range(150)]
    factors = {
        "rare": 0.002,
        "less": 0.6,
        "same": 1.0,
        "more": 1.7,
        "nearly full": 2.999,
    }
    sizes = measure_documents(
        make_sized_documents(spark, dict.fromkeys(factors, lengths))
    )
    plan = plan_mix(
        sizes, make_weights(spark, factors), sum(factors.values()) / 5, max_copies=3
    ).collect()
    for source, factor in factors.items():
        rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row["size"]
        )
        tilt = math.log(rows[0].rate) / rows[0]["size"]
        assert [row.rate for row in rows] == pytest.approx(
            [min(math.exp(tilt * row["size"]), 3) for row in rows]
        )
        assert sum(row.rate * row["size"] for row in rows) == pytest.approx(
            factor * sum(lengths), abs=0.02
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            factor * sum(lengths), abs=5
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )


def test_rounds_long_document_so_shorter_documents_can_compensate(spark):
    # The long document's sampling rate is above 1.6, but a second copy would overshoot the target by 30 words.
    sizes = measure_documents(make_sized_documents(spark, {"a": [100] + [10] * 10}))
    assert collect_source_totals(
        plan_mix(sizes, assign_weights_round_robin(sizes, [1]), budget=1.35)
    ) == {"a": (270, 270)}


def test_samples_equal_sized_documents_deterministically(spark):
    sizes = measure_documents(
        make_sized_documents(spark, {"a": [7] * 3000, "b": [3] * 10})
    )
    plans = [
        plan_mix(df, assign_weights_round_robin(df, [1, 0]), 0.5)
        for df in (sizes, sizes.repartition(5))
    ]
    assert collect_by_id(plans[0].drop("key"), "copies") == collect_by_id(
        plans[1].drop("key"), "copies"
    )
    assert collect_source_totals(plans[0]) == {
        "a": (10515, pytest.approx(10515, rel=0.005)),
        "b": (0, 0),
    }


def test_mix_contains_planned_copies_of_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "blank"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "p q", "a"),
        (None, "r", "a"),
    ]
    docs = make_documents(spark, [*rows, (4, "long\ttext " * 100_000, None)])
    plan = plan_standard_mix(docs)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == {1: 1, 2: 1, 3: 2, None: 4, 4: 1}
    assert collect_source_totals(plan) == {
        "a": (10, 10),
        "blank": (0, 0),
        None: (299_997.5, 200_000),
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, {})
    assert apply_mix(docs, plan_standard_mix(docs)).count() == 0
