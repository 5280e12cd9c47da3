import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hostmetrics.llm import near_duplicates
from hostmetrics.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hostmetrics.llm.rare_shingles import group_by_rare_shingles
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_set
from hostmetrics.llm.skip_merge import InvertedLists, SimilarityConfig, link_groups
from tests.llm.corpora import (
    collect_by_id,
    mutate_text,
    make_documents,
    make_random_text,
)
from tests.support import make_table, values


def brute_force_duplicate_groups(texts: dict, width: int) -> dict:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
    groups = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * (n_shared := len(left & right)) >= 80 * (
            len(left) + len(right) - n_shared
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    }


def make_near_duplicate_corpus() -> dict:
    base = make_random_text(1, 150)
    long_text = make_random_text(2, 50_000)
    texts = [
        None,
        "",
        "",
        " ",
        "Two words",
        "two  WORDS",
        "words two",
        "É b c d",
        "é b c d",
        base,
        base,
        base.upper(),
    ]
    # Variants near the similarity threshold: some match the original, some only another variant, and some nothing.
    variants = [mutate_text(base, seed, 2 + seed % 5) for seed in range(80)]
    texts += variants + [
        mutate_text(text, 1000 + n, 1) for n, text in enumerate(variants[::3])
    ]
    chain_words = make_random_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{make_random_text(4, 60)} {make_random_text(seed, 30)}"
        for seed in range(100, 130)
    ]
    texts += [
        long_text,
        mutate_text(long_text, 0, 100),
        long_text[: len(long_text) // 2],
    ]
    return dict(zip(random.Random(0).sample(range(-100, 10**6), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [2**16, 3000])
def test_groups_match_brute_force_for_any_block_size(spark, block_shingles):
    texts = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(shingle_words=4), block_shingles
    )
    assert collect_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 4)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pages = [
        f"{make_random_text(7, 120)} {make_random_text(1000 + n, 16 + n % 25)}"
        for n in range(600)
    ]
    # Some pages have a near-duplicate, and one has so little unique content that the shorter pages match it.
    texts = dict(
        enumerate(
            [
                *pages,
                *(f"{page} more" for page in pages[::7]),
                f"{make_random_text(7, 120)} {make_random_text(8, 11)}",
            ]
        )
    )
    texts |= {
        -1 - n: mutate_text(make_random_text(9, 150), n, 2 + n % 5) for n in range(50)
    }
    original_links = near_duplicates._links
    input_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: input_counts.append(args[0].count()) or original_links(*args),
    )
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), block_shingles=3000
    )
    assert collect_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 5)
    assert sum(input_counts) < 4 * len(texts)


def test_templated_documents_are_compared_by_signature_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    paragraphs = [make_random_text(n, 40) for n in range(16)]
    texts = {
        n: " ".join(paragraphs[index] for index in sorted(rng.sample(range(16), 8)))
        for n in range(500)
    }
    texts |= {-n: f"{texts[n]} {make_random_text(n + 99, 79)}" for n in range(1, 60)}
    original_links = near_duplicates._links
    input_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: input_counts.append(args[0].count()) or original_links(*args),
    )
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), block_shingles=3000
    )
    assert collect_by_id(
        groups, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts, 5)
    assert sum(input_counts[1::2]) < 2 * len(texts)


def test_every_matching_pair_shares_a_rare_shingle_group(spark):
    texts = [
        text.encode()
        for text in make_near_duplicate_corpus().values()
        if text and text.strip()
    ]
    for size in (10, 45, 100):
        words = make_random_text(size, size + 4).encode().split()
        texts += [b" ".join(words), b" ".join(words[size // 5 :])]
    docs = make_table(spark, list(enumerate(texts)), "doc_id long, text binary")
    members = group_by_rare_shingles(
        docs.selectExpr("*", "doc_id AS label", "1 AS weight"), SimilarityConfig()
    )
    hubs_by_doc = defaultdict(set)
    for doc_id, hub in values(members, "doc_id", "hub"):
        hubs_by_doc[doc_id].add(hub)
    shingle_sets = [shingle_set(tokenize_lowercase(text), 5) for text in texts]
    matching_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if SimilarityConfig().holds(shingle_sets[a], shingle_sets[b])
    ]
    assert (len(texts) - 2, len(texts) - 1) in matching_pairs
    assert all(hubs_by_doc[a] & hubs_by_doc[b] for a, b in matching_pairs)


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = {}
    for case in range(300):
        words = [f"c{case}w{index}" for index in range(104)]
        texts |= {
            2 * case: " ".join(words),
            2 * case + 1: " ".join(words[: 84 - case % 2]),
        }
    duplicates = find_near_duplicate_groups(make_documents(spark, texts)).where(
        "NOT kept"
    )
    assert collect_by_id(duplicates, "component_id") == {
        2 * case + 1: 2 * case for case in range(0, 300, 2)
    }


def test_deduplication_preserves_columns_and_keeps_one_row_per_id(spark):
    text = make_random_text(5, 50)
    docs = make_documents(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (3, None, None),
            (4, "a"),
            (4, "b"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text") == {None: text, 1: text, 3: None, 4: "b"}


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(make_documents(spark, {})), "doc_id") == []


def test_skip_merge_matches_brute_force_counting():
    signatures = np.random.default_rng(0).integers(0, 3, (60, 12))
    inverted_lists = InvertedLists(signatures)
    for probe in range(60):
        candidates = np.arange(probe % 2, probe, 2)
        matches = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1) >= 7
        ]
        assert inverted_lists.next_match(probe, candidates, 7) == next(
            iter(matches), None
        )


def test_near_duplicate_cluster_needs_one_comparison_per_added_member(monkeypatch):
    similarity, comparisons = SimilarityConfig(), []
    monkeypatch.setattr(
        similarity,
        "holds",
        lambda *pair: comparisons.append(pair) or SimilarityConfig().holds(*pair),
    )
    texts = [
        mutate_text(make_random_text(6, 300), seed, 1).encode() for seed in range(200)
    ]
    assert (
        len(list(link_groups(texts, range(200), 0, similarity)))
        == len(comparisons)
        == 199
    )
