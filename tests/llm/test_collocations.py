import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostmetrics.llm.phrases import collocations
from hostmetrics.llm.phrases.collocations import mine_collocations
from hostmetrics.llm.phrases.counting import count_frequent_phrases
from hostmetrics.llm.phrases.misra_gries import Summary, merge
from hostmetrics.llm.phrases.ngrams import Chunk, iter_chunks
from tests.llm.corpora import make_random_text, with_conflicting_columns
from tests.support import make_table, values

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def make_texts(spark, rows: list[tuple]):
    return with_conflicting_columns(make_table(spark, rows, "lang string, text string"))


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^ \t]+", segment)]
            for n in range(max_words + 1):
                ngrams = (
                    tuple(words[i : i + n]) for i in range(len(words) - max(n - 1, 0))
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, max_words: int, top: int
) -> list[tuple]:
    counts, ranked = count_ngrams(rows, max_words), []
    for lang in {lang for lang, _ in counts}:
        freq = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang
        }
        candidates, scored = {
            " ".join(ngram): ngram
            for ngram in freq
            if len(ngram) > 1 and freq[ngram] >= min_count
        }, []
        for phrase, ngram in candidates.items():
            containing_counts = (
                freq[other]
                for text, other in candidates.items()
                if other != ngram and f" {phrase} " in f" {text} "
            )
            if all(100 * count < 50 * freq[ngram] for count in containing_counts):
                score, k = min(
                    (10**6 * freq[ngram] ** 2 // (freq[ngram[:k]] * freq[ngram[k:]]), k)
                    for k in range(1, len(ngram))
                )
                scored.append(
                    (
                        phrase,
                        freq[ngram],
                        freq[ngram[:k]],
                        freq[ngram[k:]],
                        freq[()],
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return sorted(ranked)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "the",
        "é",
        "É",
        "😀",
        "￮",
        "new york",
        "in vitro test",
        "a b",
        "\0",
        "it's",
        "x-y",
        "z",
    ]
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r", ". ", "\x1c"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(500)
    ]
    rows = [(rng.choice(["en", "en", "de", "und", None, ""]), text) for text in texts]
    return [
        *rows,
        *rows[:20],
        ("en", None),
        ("xx", ""),
        (None, "..."),
        ("en", "ha " * 1_500_000),
        ("yy", "once only"),
    ]


@pytest.mark.parametrize(
    ("min_count", "max_words", "top"), [(10, 3, 2000), (3, 4, 150)]
)
def test_collocations_match_brute_force(spark, min_count, max_words, top):
    rows = [(lang, text and text[:3000]) for lang, text in make_corpus()]
    actual = mine_collocations(make_texts(spark, rows), min_count, max_words, top=top)
    assert sorted(values(actual, *COLUMNS)) == brute_force_collocations(
        rows, min_count, max_words, top
    )


def test_counts_are_exact_for_long_texts_with_saturated_summaries_and_prefilter(spark):
    suffixes = [
        "rare pair " + "just ten " * (i < 10) + "only nine" * (i < 9) for i in range(40)
    ]
    rows = [
        ("en", f"{make_random_text(i, 3000, 10**5)} {suffix}")
        for i, suffix in enumerate(suffixes)
    ]
    docs = make_texts(spark, [*rows, *make_corpus()[-3:]])
    expected = {
        (lang, " ".join(ngram)): count
        for (lang, ngram), count in count_ngrams(rows, 3).items()
        if count >= 10
    }
    expected |= {
        ("en", " ".join(["ha"] * n_words)): 1_500_001 - n_words for n_words in (1, 2, 3)
    } | {("yy", ""): 2}
    expected["en", ""] += 1_500_000
    counts = values(
        count_frequent_phrases(docs, sieve_bytes=0), "lang", "phrase", "count"
    )
    assert sorted(counts) == sorted((*key, count) for key, count in expected.items())
    assert ("en", "just ten") in expected and ("en", "only nine") not in expected


def test_scores_are_exact_beyond_64_bits_and_subsumption_threshold_is_inclusive(
    spark, monkeypatch
):
    scale = 3 * 10**14
    freq = {
        "": 9 * scale,
        "a": 3 * scale,
        "b": 3 * scale + 1,
        "c": 3 * scale,
        "a b": 2 * scale,
        "b c": 2 * scale + 1,
        "a b c": scale,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in freq.items()
    ]
    counts = make_table(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "count_frequent_phrases", lambda *_: counts)
    assert sorted(
        values(mine_collocations(counts), "rank", "phrase", "l", "r", "score")
    ) == [
        (1, "b c", freq["b"], freq["c"], 444_444),
        (2, "a b c", freq["a"], freq["b c"], 166_666),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(mine_collocations(make_texts(spark, [])), *COLUMNS) == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 5) | st.integers(0, 60), max_size=40)),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_merge_retains_frequent_keys_for_any_grouping(streams, threshold, split):
    counts = Counter(key for stream in streams for key in stream)
    capacity = counts.total() // threshold + 1
    summaries = [Summary.of(np.array(stream, np.int64)) for stream in streams]
    merged = merge(
        [merge(summaries[:split], capacity), merge(summaries[split:], capacity)],
        capacity,
    )
    assert len(merged.keys) <= capacity
    assert all(
        0 <= counts[key] - count <= merged.error
        for key, count in zip(merged.keys, merged.counts)
    )
    assert {key for key in counts if counts[key] >= threshold} <= set(
        merged.may_reach(threshold)
    )


def test_phrases_with_hash_collisions_are_counted_separately():
    chunk = Chunk(b"en", [b"a b. a b c", b"A b"])
    starts, keys = chunk.phrases(2)
    counts = chunk.count(2, starts, np.zeros_like(keys)).drop_columns("key").to_pylist()
    assert [tuple(row.values()) for row in counts] == [(b"a b", 3), (b"b c", 1)]


def count_ngrams_in_chunks(
    rows: list[tuple], max_words: int, chunk_bytes: int
) -> tuple[Counter, int]:
    """Return the same counts as ``count_ngrams``, computed in chunks, and the word count of the largest chunk."""
    batch = pa.record_batch(
        [pa.array(column, pa.binary()) for column in zip(*rows)], ["lang", "text"]
    )
    counts = Counter()
    chunks = list(iter_chunks(iter([batch]), max_words, chunk_bytes))
    for chunk in chunks:
        counts[chunk.lang.decode(), ()] += chunk.n_words
        for n in range(1, max_words + 1):
            for row in chunk.count(n, *chunk.phrases(n)).to_pylist():
                counts[
                    chunk.lang.decode(), tuple(row["phrase"].decode().split(" "))
                ] += row["count"]
    return +counts, max(chunk.n_words for chunk in chunks)


@pytest.mark.parametrize("gaps", [".,;:!?", " \t"])
def test_long_text_is_split_into_small_chunks_without_changing_counts(gaps):
    rows = [
        (
            "en",
            "".join(f"é{i % 7} b{i % 3} c d{gaps[i % len(gaps)]}" for i in range(1000)),
        )
    ]
    counts, max_chunk_words = count_ngrams_in_chunks(rows, max_words=3, chunk_bytes=100)
    assert (counts, counts["en", ()]) == (
        count_ngrams(rows, 3),
        4000,
    ) and max_chunk_words <= 40


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["en", "de"]), st.text("aBé \t.\n", max_size=60)),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
    st.integers(1, 20),
)
def test_phrase_counts_are_independent_of_chunk_boundaries(
    rows, max_words, chunk_bytes
):
    assert count_ngrams_in_chunks(rows, max_words, chunk_bytes)[0] == count_ngrams(
        rows, max_words
    )
