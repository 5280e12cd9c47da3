"""Exact frequent-phrase counting, with memory use that does not grow with the number of distinct rare phrases.

Each phrase is hashed to a key made of a partition ID and 32 additional bits. The first pass uses only keys: every text
chunk sends each partition a summary of that partition's keys, and these are merged into one Misra-Gries summary. Its
capacity exceeds the partition's mass (total occurrences) divided by the threshold, so every frequent phrase's key is
retained as a candidate. The second pass shuffles the phrases themselves and counts those with a candidate key, so
neither approximation error nor hash collisions affect the result.

Both passes pre-aggregate within a chunk, so even the most common phrase is shuffled only once per chunk, and both pack
a chunk's data into one row per partition. Document text is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.corpus import encode_utf8
from hostmetrics.llm.phrases.misra_gries import Summary, merge
from hostmetrics.llm.phrases.ngrams import iter_chunks
from hostmetrics.llm.sieve import MAX_FILTER_BYTES, BloomFilter
from hostmetrics.sources.scratch import materialize_and_clean_shuffles

UNDETERMINED_LANGUAGE = "und"

# Target number of counters per partition, and the average word size used to estimate it.
_COUNTERS_PER_PARTITION = 2_000_000
_BYTES_PER_WORD = 6
_KEYS_PER_PARTITION = 2**32


class _ShuffleRecord(NamedTuple):
    """A row sent to one partition: either a task's mass, or packed keys with optional counts and phrases."""

    partition: int
    mass: int | None = None
    keys: bytes | None = None
    counts: bytes | None = None
    lang: bytes | None = None
    phrases: bytes | None = None


_SHUFFLE_SCHEMA = (
    "partition int, mass long, keys binary, counts binary, lang binary, phrases binary"
)
_SHUFFLE_ARROW_TYPES = _ShuffleRecord(pa.int32(), pa.int64(), *[pa.binary()] * 4)


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sieve_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``.

    ASCII letters are lowercased. Text is split into segments at ``.,;:!?`` and line breaks, and segments into words at
    spaces and tabs. A phrase is one to ``max_words`` consecutive words of a segment, joined by spaces. Overlapping
    occurrences are all counted. The empty phrase holds a language's total word count, even if below ``min_count``.

    A null ``lang`` becomes ``und``. Null and empty texts contribute nothing, and long texts are not truncated. Rows
    are not deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNDETERMINED_LANGUAGE)).cast("binary").alias("lang"),
        encode_utf8().alias("text"),
    )
    estimated_counters = (
        texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
        / _BYTES_PER_WORD
        * max_words
        / min_count
    )
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(
        math.ceil(estimated_counters / _COUNTERS_PER_PARTITION), min_partitions
    )

    def repartition_and_sort(records: DataFrame) -> DataFrame:
        """Shuffle records to their partitions, sorting masses or candidate keys (which have a null ``lang``) first."""
        repartitioned = records.repartitionById(partitions, "partition")
        return repartitioned.sortWithinPartitions("partition", F.desc("mass"), "lang")

    summaries = repartition_and_sort(
        texts.mapInArrow(
            partial(_build_summaries, partitions, max_words), _SHUFFLE_SCHEMA
        )
    )
    candidate_keys = materialize_and_clean_shuffles(
        summaries.mapInArrow(
            partial(_merge_summaries, min_count),
            f"{_SHUFFLE_SCHEMA}, unpacked array<long>",
        )
    )
    bloom_filter = BloomFilter(
        candidate_keys.select(F.explode("unpacked").alias("key")), "key", sieve_bytes
    )
    candidate_phrases = texts.mapInArrow(
        partial(_emit_candidate_phrases, partitions, max_words, bloom_filter),
        _SHUFFLE_SCHEMA,
    )
    keys_and_phrases = repartition_and_sort(
        candidate_keys.drop("unpacked").union(candidate_phrases)
    )
    counts = keys_and_phrases.mapInArrow(
        partial(_count_candidate_phrases, min_count),
        "phrase binary, count long, lang binary",
    )
    n_words = "regexp_count(string(phrase), '[^ ]+') AS n_words"
    return materialize_and_clean_shuffles(
        counts.selectExpr(
            "string(lang) AS lang", "string(phrase) AS phrase", n_words, "count"
        )
    )


def _build_summaries(
    partitions: int, max_words: int, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_totals = np.zeros(partitions, np.int64)
    for chunk in iter_chunks(texts, max_words):
        hashes = np.concatenate(
            [chunk.phrases(ngram_size)[1] for ngram_size in range(1, max_words + 1)]
        )
        keys, counts, _ = Summary.of(hashes % (partitions * _KEYS_PER_PARTITION))
        partition_ids, offsets = _partition_boundaries(keys)
        partition_totals[partition_ids] += np.add.reduceat(counts, offsets[:-1])
        yield _to_record_batch(
            _ShuffleRecord(
                partition_ids,
                keys=_pack_uint32(keys, offsets),
                counts=_pack_uint32(counts, offsets),
            )
        )
    yield _to_record_batch(
        _ShuffleRecord(
            np.flatnonzero(partition_totals), partition_totals[partition_totals > 0]
        )
    )


def _merge_summaries(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (partition, has_mass), records in groupby(
        _iter_shuffle_records(batches),
        lambda record: (record.partition, record.mass is not None),
    ):
        if has_mass:
            capacity = sum(record.mass for record in records) // min_count + 1
            continue
        summaries = (
            Summary(_unpack_uint32(record.keys), _unpack_uint32(record.counts))
            for record in records
        )
        keys = merge(summaries, capacity).may_reach(min_count)
        candidate_batch = _to_record_batch(
            _ShuffleRecord([partition], keys=[keys.astype(np.uint32).tobytes()])
        )
        yield candidate_batch.append_column(
            "unpacked", pa.array([keys + partition * _KEYS_PER_PARTITION])
        )


def _emit_candidate_phrases(
    partitions: int, max_words: int, sieve: BloomFilter, texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_space_size = partitions * _KEYS_PER_PARTITION
    for chunk in filter(lambda chunk: chunk.n_words, iter_chunks(texts, max_words)):
        tables = [
            pa.table(
                {
                    "key": [chunk.seed % key_space_size],
                    "phrase": [b""],
                    "count": [chunk.n_words],
                }
            )
        ]
        for ngram_size in range(1, max_words + 1):
            starts, hashes = chunk.phrases(ngram_size)
            passes_filter = sieve.passes(keys := hashes % key_space_size)
            tables.append(
                chunk.count(ngram_size, starts[passes_filter], keys[passes_filter])
            )
        table = pa.concat_tables(tables)
        keys, phrases, counts = (
            column.combine_chunks()
            for column in table.take(table["key"].to_numpy().argsort()).columns
        )
        partition_ids, offsets = _partition_boundaries(keys.to_numpy())
        packed_phrases = pc.binary_join(
            pa.ListArray.from_arrays(offsets, phrases), b"\n"
        )
        packed_keys_and_counts = (
            _pack_uint32(column.to_numpy(), offsets) for column in (keys, counts)
        )
        yield _to_record_batch(
            _ShuffleRecord(
                partition_ids,
                None,
                *packed_keys_and_counts,
                [chunk.lang] * len(partition_ids),
                packed_phrases,
            )
        )


def _count_candidate_phrases(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidate_keys = _unpack_uint32(b"")
    for (_, lang), records in groupby(
        _iter_shuffle_records(batches), lambda record: (record.partition, record.lang)
    ):
        if lang is None:
            candidate_keys = _unpack_uint32(next(records).keys)
            continue
        totals = _sum_counts(
            (_filter_candidates(record, candidate_keys) for record in records),
            rows_at_a_time=4 * len(candidate_keys),
        )
        frequent = totals.filter(
            pc.or_(
                pc.greater_equal(totals["count"], min_count),
                pc.equal(totals["phrase"], b""),
            )
        )
        yield from frequent.append_column(
            "lang", pa.repeat(lang, len(frequent))
        ).to_batches()


def _filter_candidates(record: _ShuffleRecord, candidate_keys: np.ndarray) -> pa.Table:
    keys = _unpack_uint32(record.keys)
    phrases = pc.split_pattern(pa.array([record.phrases]), b"\n").flatten()
    is_candidate = (
        candidate_keys.take(candidate_keys.searchsorted(keys), mode="clip") == keys
        if len(candidate_keys)
        else False
    )
    table = pa.table(
        {"phrase": phrases, "count": _unpack_uint32(record.counts).astype(np.int64)}
    )
    return table.filter(is_candidate | (pc.binary_length(phrases).to_numpy() == 0))


def _sum_counts(tables: Iterable[pa.Table], rows_at_a_time: int) -> pa.Table:
    def sum_by_phrase(partial_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"phrase": sums["phrase"], "count": sums["count_sum"]})

    buffer, n_pending_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_pending_rows += len(table)
        if n_pending_rows > rows_at_a_time:
            buffer = [sum_by_phrase(buffer)]
            n_pending_rows = 0
    return sum_by_phrase(buffer)


def _partition_boundaries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct partition IDs of sorted keys, and their start offsets followed by the final end offset."""
    partition_ids = keys // _KEYS_PER_PARTITION
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    return partition_ids[starts], np.append(starts, len(keys)).astype(np.int32)


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of the values into one binary element per pair of consecutive offsets."""
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(values.astype(np.uint32))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_uint32(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint32)


def _to_record_batch(columns: _ShuffleRecord) -> pa.RecordBatch:
    n_rows = len(columns.partition)
    arrays = [
        pa.nulls(n_rows, dtype) if column is None else pa.array(column, dtype)
        for column, dtype in zip(columns, _SHUFFLE_ARROW_TYPES)
    ]
    return pa.record_batch(arrays, _ShuffleRecord._fields)


def _iter_shuffle_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_ShuffleRecord]:
    return (
        _ShuffleRecord(*(value.as_py() for value in row))
        for batch in batches
        for row in zip(*batch.columns)
    )
