import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hostmetrics.llm.fingerprints import (
    serialize_sketch,
    estimate_containment,
    estimate_corpus_containment,
    compute_fingerprint,
    serialize_fingerprint,
    fingerprint_similarity,
    merge,
    compute_sketch,
    downsample_sketch,
)
from tests.llm.corpora import collect_by_id, make_documents, make_random_text
from tests.support import make_table, values


def reference_sketch(text: str) -> set[int]:
    """Hash each shingle independently and return the hashes in the lowest eighth of the hash range."""
    words = text.encode().lower().split()
    hashes = set()
    for start in range(max(len(words) - 4, bool(words))):
        state = 0
        for word in words[start : start + 5]:
            state = (state + xxh3_64_intdigest(word)) * 0x9E3779B97F4A7C15 % 2**64
        hashes.add((state ^ state >> 32) * 0xBF58476D1CE4E5B9 % 2**64 // 2)
    return {value for value in hashes if value < 2**63 // 8}


def reference_containment(left: str, right: str) -> float:
    if left.encode().lower().split() == right.encode().lower().split():
        return 1
    return len(reference_sketch(left) & reference_sketch(right)) / max(
        len(reference_sketch(left)), 1
    )


def make_sketch_pairs(spark, pairs):
    texts = make_table(spark, pairs, "one string, other string")
    return texts.withColumns({"a": compute_sketch("one"), "b": compute_sketch("other")})


def test_estimates_containment_for_very_different_text_lengths(spark):
    long_text = make_random_text(1, 200_000)
    words = long_text.split()
    short_texts = [
        f"{' '.join(words[-overlap:])} {make_random_text(2, 2000 - overlap)}"
        for overlap in (2000, 1500, 500, 4)
    ]
    pairs = make_sketch_pairs(
        spark, [(short_text, long_text) for short_text in short_texts]
    )
    assert values(pairs, estimate_containment("a", "b")) == [
        1,
        pytest.approx(0.75, abs=0.08),
        pytest.approx(0.25, abs=0.08),
        0,
    ]
    assert max(values(pairs, estimate_containment("b", "a"))) < 0.02
    assert values(pairs, F.size("b"))[0] == pytest.approx(200_000 / 8, rel=0.02)


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    words = make_random_text(3, 3000).split()
    pair = make_sketch_pairs(spark, [(" ".join(words[:1004]), " ".join(words[1000:]))])
    assert values(pair, merge("a", "b") == compute_sketch(F.lit(" ".join(words)))) == [
        True
    ]
    assert values(
        pair, downsample_sketch("b", 50) == compute_sketch("other", scale=50)
    ) == [True]


def test_handles_equal_empty_and_null_texts(spark):
    text = make_random_text(4, 100)
    pairs = make_sketch_pairs(
        spark, [(text, text.upper()), (None, ""), ("", text), (text, None)]
    )
    assert values(pairs, estimate_containment("a", "b")) == [1, 0, 0, 0]
    assert values(
        pairs,
        fingerprint_similarity(
            compute_fingerprint("one"), compute_fingerprint("other")
        ),
    ) == [1, 1, 0, 0]
    assert values(pairs, serialize_sketch("a") == serialize_sketch("b")) == [
        True,
        True,
        False,
        False,
    ]
    assert values(make_sketch_pairs(spark, []), "a") == []


def test_short_text_fingerprints_match_only_for_equal_texts(spark):
    texts = [
        (make_random_text(n, n % 40), make_random_text(n + n % 2, n % 40))
        for n in range(200)
    ]
    fingerprints = make_sketch_pairs(spark, texts).withColumns(
        {"x": compute_fingerprint("one"), "y": compute_fingerprint("other")}
    )
    actual = values(
        fingerprints,
        "a",
        fingerprint_similarity("x", "y"),
        serialize_fingerprint("x") == serialize_fingerprint("y"),
    )
    assert actual == [
        (sorted(reference_sketch(left)), left == right, left == right)
        for left, right in texts
    ]


def test_corpus_containment_uses_union_of_all_documents(spark):
    corpus = make_documents(
        spark, {1: make_random_text(5, 2000), 2: make_random_text(6, 2000), 3: None}
    )
    concatenated = f"{make_random_text(5, 1000)} {make_random_text(6, 1000)}"
    docs = make_documents(
        spark,
        [
            (7, concatenated),
            (7, concatenated),
            (8, make_random_text(7, 500)),
            (9, ""),
            (None, make_random_text(6, 500)),
        ],
    )
    containment_by_id = collect_by_id(
        estimate_corpus_containment(docs, corpus), "containment"
    )
    assert containment_by_id == {7: pytest.approx(1, abs=0.02), 8: 0, 9: 0, None: 1}
    assert set(
        values(estimate_corpus_containment(docs, corpus.limit(0)), "containment")
    ) == {0}
