import pytest

from hostmetrics.llm.batches import map_values
from hostmetrics.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.corpora import (
    mutate_text,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_table, get_physical_plan, values


def make_benchmark(spark, items):
    return with_conflicting_columns(
        make_table(spark, items, "item_id long, text string")
    )


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


@pytest.mark.parametrize("broadcast_bytes", [2**24, 8000])
def test_matches_brute_force_with_single_scan(spark, broadcast_bytes):
    items = {
        size: make_random_text(size, size)
        for size in (3, 5, 6, 9, 14, 20, 21, 24, 36, 37, 59, 130, 1000)
    } | {0: None, 1: ""}
    items |= {-size: make_random_text(size + 70, size) for size in (1, 2, 4)}
    texts = [None, "", make_random_text(7, 3000), items[3], items[59].upper()]
    for seed, item in enumerate(filter(None, items.values())):
        words = item.split()
        first_half = " ".join(words[: len(words) // 2])
        second_half = " ".join(words[len(words) // 2 :])
        for passage in (
            item,
            mutate_text(item, seed, 1),
            " ".join(words[2:]),
            first_half,
            f"{second_half} {make_random_text(8, 500)} {first_half}",
        ):
            texts.append(
                f"{make_random_text(-seed - 5000, 41 * seed)}\n{passage} {make_random_text(seed + 6000, 300)}"
            )
    texts.append(f"{make_random_text(9, 100_000)} {items[14]}")
    shingle_sets = [
        set().union(*(shingles(text, width) for width in range(1, 6))) for text in texts
    ]
    expected = {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for item_id, item_shingles in (
            (item_id, shingles(item)) for item_id, item in items.items()
        )
        for doc_id, doc_shingles in enumerate(shingle_sets)
        if item_shingles
        and 10 * len(item_shingles & doc_shingles) >= 8 * len(item_shingles)
    }
    docs = make_documents(spark, dict(enumerate(texts)))
    benchmark = make_benchmark(spark, list(items.items()))
    rows_read = spark.sparkContext.accumulator(0)
    docs = docs.withColumn(
        "text",
        map_values(docs["text"], lambda text: rows_read.add(1) or text, "string"),
    )
    matches = find_benchmark_items(docs, benchmark, broadcast_bytes=broadcast_bytes)
    assert sorted(
        values(matches, "doc_id", "item_id", "n_item_shingles", "n_shared")
    ) == sorted(expected)
    assert {(len(texts) - 1, 14, 10, 10), (27, 14, 10, 8)} <= expected
    assert "Exchange" not in get_physical_plan(matches)
    assert rows_read.value == len(texts)


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
def test_handles_duplicate_rows_and_null_ids(spark, broadcast_bytes):
    item = make_random_text(1, 30)
    benchmark = make_benchmark(spark, [(None, item), (None, item)])
    docs = make_documents(
        spark,
        [(1, item), (1, item), (None, item), (None, "clean"), (2, None), (2, None)],
    )
    matches = find_benchmark_items(docs, benchmark, broadcast_bytes=broadcast_bytes)
    match_rows = values(matches, "doc_id", "item_id", "containment")
    assert sorted(match_rows, key=str) == [
        (1, None, 1.0),
        (1, None, 1.0),
        (None, None, 1.0),
    ]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(values(clean, "doc_id", "text"), key=str) == [
        (2, None),
        (2, None),
        (None, "clean"),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents(spark, {1: make_random_text(1, 30)})
    benchmark = make_benchmark(spark, [(1, make_random_text(1, 30))])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
