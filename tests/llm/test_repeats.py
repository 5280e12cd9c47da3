import random
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostmetrics.llm.repeats.deep_shallow import sort_suffixes
from hostmetrics.llm.repeats.lempel_ziv import remove_copied_passages
from hostmetrics.llm.repeats.suffix_arrays import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    mutate_text,
    make_documents,
    make_random_text,
)


def brute_force_remove_repeats(
    tokens_by_id: dict, window: int, within_documents: bool
) -> dict:
    """Return the retained tokens (bytes or words), total count, removed count and removed spans per document."""
    first_seen, results = {}, {}
    for doc_id, tokens in sorted(tokens_by_id.items()):
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            first_occurrence = first_seen.setdefault(
                tokens[start : start + window], (doc_id, start)
            )
            if first_occurrence[0] < doc_id or (
                within_documents and first_occurrence[1] < start
            ):
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if removed
        ]
        retained = [
            token for token, removed in zip(tokens, removed_mask) if not removed
        ]
        results[doc_id] = (
            retained,
            len(tokens),
            sum(removed_mask),
            [(run[0], run[-1] + 1) for run in runs],
        )
    return results


def check_bytes(spark, texts: dict, window: int, **options) -> None:
    expected = brute_force_remove_repeats(
        {n: (text or "").encode() for n, text in texts.items()},
        window,
        within_documents=True,
    )
    result_df = remove_repeated_bytes(make_documents(spark, texts), window, **options)
    actual = collect_by_id(result_df, "text", "n_bytes", "n_removed", "spans")
    assert actual == {
        doc_id: (bytes(retained), *rest)
        for doc_id, (retained, *rest) in expected.items()
    }


def check_words(spark, texts: dict, window: int, **options) -> None:
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    expected = brute_force_remove_repeats(words, window, within_documents=False)
    result_df = remove_copied_passages(make_documents(spark, texts), window, **options)
    actual = collect_by_id(result_df, "text", "n_words", "n_removed", "spans")
    assert actual == {
        doc_id: (b" ".join(retained).decode(), *rest)
        for doc_id, (retained, *rest) in expected.items()
    }


def make_edge_case_corpus() -> dict:
    passage = make_random_text(1, 60)
    base = make_random_text(2, 200)
    texts = [
        None,
        "",
        " \n ",
        "short",
        base,
        base,
        base.upper(),
        base.replace(" ", "\t\n"),
        f"{passage} {passage}",
    ]
    texts += [mutate_text(base, seed, 6) for seed in range(12)]
    texts += [
        f"{make_random_text(seed, 20)} {passage} {make_random_text(-seed - 99, 20)}"
        for seed in range(100, 160)
    ]
    texts += [
        "a" * 400,
        "ab " * 300,
        "ab " * 20,
        "é€\0" * 90,
        "\0" * 150,
        "no break " * 30,
        make_random_text(3, 70_000),
    ]
    texts += [
        texts[-1][-700:],
        texts[-1][65_400:65_700],
        " ".join(texts[-1].split()[65_520:65_560]),
    ]
    texts += [f"{make_random_text(4, 40)} {make_random_text(4, 40)}"]
    ids = random.Random(0).sample(range(-50, 1000), len(texts) - 1)
    return dict(zip([*ids, 2**63 - 1], texts))


@pytest.mark.parametrize(("check", "window"), [(check_bytes, 100), (check_words, 13)])
@pytest.mark.parametrize("block_stretches", [10_000, 24])
def test_repeats_match_brute_force_regardless_of_block_size(
    spark, check, window, block_stretches
):
    check(spark, make_edge_case_corpus(), window, block_stretches=block_stretches)


@pytest.mark.parametrize(
    ("check", "window"), [(check_bytes, 30), (check_bytes, 14), (check_words, 9)]
)
def test_finds_overlapping_matches_from_multiple_sources(spark, check, window):
    check(
        spark,
        {seed: make_random_text(seed, 40, vocabulary=2) for seed in range(40)},
        window,
    )


def test_finds_match_starting_inside_greedy_factor(spark):
    words_by_case = [
        [f"d{case}w{position}" for position in range(40)] for case in range(20)
    ]
    texts = {}
    for case, words in enumerate(words_by_case):
        parts = words[:20], words[8 + case % 12 : 21 + case % 12], words
        texts |= {3 * case + index: " ".join(part) for index, part in enumerate(parts)}
    check_words(spark, texts, 13)


def test_removes_repeats_at_minimum_length_but_not_below(spark):
    text = make_random_text(5, 13, vocabulary=10**9)
    docs_df = make_documents(
        spark,
        {1: text, 2: text.rsplit(" ", 1)[0], 3: text, 4: text[:99], 5: text[:100]},
    )
    assert collect_by_id(remove_copied_passages(docs_df), "n_removed") == {
        1: 0,
        2: 0,
        3: 13,
        4: 0,
        5: 0,
    }
    assert collect_by_id(
        remove_repeated_bytes(docs_df.where("doc_id > 2")), "n_removed"
    ) == {3: 0, 4: 0, 5: 100}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_copied_passages])
def test_handles_duplicate_ids_null_ids_and_empty_input(spark, remove):
    text = make_random_text(6, 50)
    docs_df = make_documents(
        spark,
        [(None, text), (1, text), (1, text), (2, "less"), (2, text), (None, "other")],
    )
    removed = [(row.doc_id, row.n_removed > 0) for row in remove(docs_df).collect()]
    assert sorted(removed, key=str) == [
        (1, False),
        (2, True),
        (None, False),
        (None, False),
    ]
    assert remove(docs_df.limit(0)).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 20), st.lists(st.sampled_from([0, 1, 255]), max_size=6)
        ),
        min_size=1,
    )
)
def test_deep_shallow_sort_matches_builtin_sort(suffix_specs):
    suffixes = list(
        {b"\1" * prefix_length + bytes(tail) for prefix_length, tail in suffix_specs}
    )
    order, lcp_lengths = sort_suffixes(suffixes, shallow_bytes=8)
    expected = sorted(suffixes)
    assert [suffixes[index] for index in order] == expected
    assert list(lcp_lengths) == [
        0,
        *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]
