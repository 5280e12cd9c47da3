"""Find benchmark items in documents with a single scan, using the search described in the ``containment`` module.

A benchmark whose measured size is within the threshold is broadcast to avoid a shuffle. For a larger one, the
signatures of both sides are joined on partition, coordinate and value, and texts are compared only for candidate pairs.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_rows
from hostmetrics.llm.containment import Containment, Partition, SignatureIndex
from hostmetrics.llm.corpus import document_key, encode_utf8
from hostmetrics.llm.lookups import skew_aware_join
from hostmetrics.llm.shingles import tokenize_lowercase, shingle_set
from hostmetrics.llm.sieve import BloomFilter
from hostmetrics.sources.scratch import (
    broadcast_if_small,
    materialize_and_clean_shuffles,
    interim_phase,
    materialize,
)

BROADCAST_THRESHOLD_BYTES = 16 * 2**20
_MATCHES_SCHEMA = "key string, doc_id long, item_id long, n_item_shingles long, n_shared long, containment double"
_POSTINGS_SCHEMA = "lists array<long>, coordinates array<long>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Containment = Containment(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and ``containment`` for each match.

    The threshold is inclusive. Null and empty texts match nothing. An item shorter than a shingle matches wherever its
    words appear consecutively, so exclude items such as "yes". Long texts are searched in full. Each document row is
    searched independently, so duplicate rows produce duplicate matches; items are deduplicated. Null ids are preserved.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, rule, broadcast_bytes).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Containment = Containment(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Drop the documents in which ``find_benchmark_items`` finds a match, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated on their own text.
    """
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, rule, broadcast_bytes).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: Containment, broadcast_bytes: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), encode_utf8().alias("text")
    ).distinct()
    schema = f"item_id long, text binary, width long, segment long, signature binary, {_POSTINGS_SCHEMA}"
    items = materialize(map_rows(items, partial(_sketch_items, rule), schema))
    texts = docs.select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        encode_utf8().alias("text"),
    )
    if (
        items.selectExpr(
            "coalesce(sum(length(text) + length(signature) + 32), 0)"
        ).first()[0]
        > broadcast_bytes
    ):
        return _find_matches_by_join(
            texts,
            items.withColumn("item", F.xxhash64("item_id", "text")),
            rule,
            broadcast_bytes,
        )
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        items.drop("lists", "coordinates").toArrow()
    )
    return map_rows(
        texts, partial(_search_broadcast_index, rule, broadcast_items), _MATCHES_SCHEMA
    )


def _find_matches_by_join(
    texts: DataFrame, items: DataFrame, rule: Containment, bloom_filter_bytes: int
) -> DataFrame:
    # There is one partition for each width below the shingle width and one for each power of two.
    partitions = sorted(
        Partition(*row) for row in items.select(*Partition._fields).distinct().collect()
    )
    item_postings = items.selectExpr(
        "item", "inline(arrays_zip(lists, coordinates)) AS (list, wanted)"
    )
    build_postings = partial(
        _build_document_postings,
        rule,
        partitions,
        BloomFilter(item_postings, "list", bloom_filter_bytes),
    )
    docs_with_postings = map_rows(
        texts,
        build_postings,
        f"key string, doc_id long, text binary, {_POSTINGS_SCHEMA}",
    )
    with interim_phase(
        docs_with_postings.withColumn("row", F.monotonically_increasing_id())
    ) as prefiltered_docs:
        doc_postings = prefiltered_docs.selectExpr(
            "row", "inline(arrays_zip(lists, coordinates)) AS (list, found)"
        )
        collisions = skew_aware_join(
            doc_postings, item_postings, ["list"], spread_by="row"
        ).where("found & wanted != 0")
        candidates = materialize_and_clean_shuffles(
            collisions.select("row", "item").distinct()
        )
        candidate_docs = prefiltered_docs.join(
            broadcast_if_small(candidates.select("row")), "row", "left_semi"
        )
        candidate_items = skew_aware_join(
            candidates,
            items.select("item", "item_id", "text"),
            ["item"],
            spread_by="row",
        ).drop("item")
        docs_and_items = candidate_docs.select(
            "row", "key", "doc_id", "text"
        ).unionByName(candidate_items, allowMissingColumns=True)
        sorted_doc_first = docs_and_items.repartition("row").sortWithinPartitions(
            "row", F.isnull("key")
        )
        return materialize_and_clean_shuffles(
            map_rows(
                sorted_doc_first, partial(_verify_candidates, rule), _MATCHES_SCHEMA
            )
        )


def _sketch_items(rule: Containment, items: Iterator[tuple]) -> Iterator[tuple]:
    for item_id, text in items:
        if words := tokenize_lowercase(text):
            sketch = rule.sketch_item(words)
            yield item_id, text, *sketch.partition, sketch.signatures.tobytes(), *sketch.postings()


def _search_broadcast_index(
    rule: Containment, shared: Broadcast, texts: Iterator[tuple]
) -> Iterator[tuple]:
    items = shared.value
    partitions = sorted(
        set(map(Partition, *(items[name].to_pylist() for name in Partition._fields)))
    )
    indexes = {partition: SignatureIndex(items, partition) for partition in partitions}
    for key, doc_id, text in texts:
        words = tokenize_lowercase(text)
        sketches = rule.sketch_document(words, partitions)
        if rows := {
            row
            for sketch in sketches
            for row in indexes[sketch.partition].colliding(sketch.signatures)
        }:
            candidates = (
                (items["text"][row].as_py(), items["item_id"][row].as_py())
                for row in rows
            )
            yield from (
                (key, doc_id, *match)
                for match in _find_contained_items(rule, words, candidates)
            )


def _build_document_postings(
    rule: Containment,
    partitions: list[Partition],
    sieve: BloomFilter,
    texts: Iterator[tuple],
) -> Iterator[tuple]:
    for key, doc_id, text in texts:
        postings = [
            sketch.postings(sieve.passes)
            for sketch in rule.sketch_document(tokenize_lowercase(text), partitions)
        ]
        if any(len(posting_keys) for posting_keys, _ in postings):
            yield key, doc_id, text, *map(np.concatenate, zip(*postings))


def _verify_candidates(rule: Containment, rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, key, doc_id, text, _ = next(group)
        yield from (
            (key, doc_id, *match)
            for match in _find_contained_items(
                rule, tokenize_lowercase(text), (row[3:] for row in group)
            )
        )


def _find_contained_items(
    rule: Containment, doc_words: list[bytes], candidates: Iterable[tuple[bytes, int]]
) -> Iterator[tuple]:
    get_doc_shingles = cache(partial(shingle_set, doc_words))
    for text, item_id in candidates:
        item_words = tokenize_lowercase(text)
        item_shingles = shingle_set(item_words, rule.shingle_words)
        n_shared = len(item_shingles & get_doc_shingles(rule.width(item_words)))
        if 100 * n_shared >= rule.percent * len(item_shingles):
            yield item_id, len(item_shingles), n_shared, n_shared / len(item_shingles)
