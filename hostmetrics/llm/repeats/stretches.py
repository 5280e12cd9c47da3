"""Partition a corpus into small blocks so that identical text windows are always compared.

A window is a fixed number of consecutive units (bytes or words). Its anchor (minimizer) is the shorter run inside it
with the smallest hash, so identical windows have identical anchors. Adjacent windows usually share an anchor, and
together they form a segment. Segments whose anchor occurs once in the corpus can't contain duplicates and are never
extracted. The rest are partitioned into blocks by anchor, where a ``Matcher`` compares the actual text: hashes only
select candidates and never decide what is removed.

The segments of a skewed anchor are salted into buckets of bounded size. The first occurrence of each window in a bucket
goes on to another pass, partitioned by its own text, until a single bucket remains.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_rows
from hostmetrics.llm.corpus import select_document_bytes
from hostmetrics.sources.scratch import materialize_and_clean_shuffles, interim_phase

SEGMENTS_PER_BLOCK = 10_000
_BUCKETS_PER_BLOCK = 4
_WINDOW_BATCH_SIZE = 2**16
# The metadata shuffled with each segment. These small integers take far less space than the anchor hash would.
_SEGMENT_FIELDS = ("start", "windows", "anchor", "heats", "heat", "block")


@dataclass(frozen=True)
class Matcher(ABC):
    """Strategy for splitting text into units and finding the repeated windows in a block."""

    window: int

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def join(self, parts: list[Sequence]) -> bytes:
        """Concatenate sequences of units into a text."""

    @abstractmethod
    def anchor_hashes(self, units: Sequence) -> np.ndarray:
        """Hash every anchor-length run of units. An anchor is at most as long as a window."""

    @abstractmethod
    def repeated_windows(self, block: pa.Table) -> np.ndarray:
        """Return a segment-by-window mask of the windows that duplicate an earlier one in the block.

        The block has ``doc_id``, ``text``, the number of ``windows`` and the ``anchor`` offset, in corpus order.
        """


def remove_repeats(
    docs: DataFrame, matcher: Matcher, segments_per_block: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Return each document's ``doc_id``, remaining ``text`` bytes, ``n_units``, ``n_removed`` and removed ``spans``."""
    if matcher.window < 1:
        raise ValueError(f"a window needs at least one unit, not {matcher.window}")
    texts = select_document_bytes(docs)
    segments = _candidate_segments(
        texts.where("doc_id IS NOT NULL"), matcher, segments_per_block
    )
    passes = [_find_repeats(segments, matcher)]
    while count := (candidates := passes[-1].where("text IS NOT NULL")).count():
        passes.append(
            _find_repeats(
                _merge_buckets(candidates, count, segments_per_block), matcher
            )
        )
    spans = reduce(DataFrame.union, passes).where("text IS NULL")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("spans")
    )
    return map_rows(
        texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left"),
        partial(_remove_spans, matcher),
        "doc_id long, text binary, n_units long, n_removed long, spans array<struct<start: long, end: long>>",
    )


def _candidate_segments(
    texts: DataFrame, matcher: Matcher, segments_per_block: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their text, bucket (``heat``) and block."""
    metadata = _candidate_segment_metadata(texts, matcher, segments_per_block)
    schema = f"doc_id long, text array<binary>, {', '.join(f'{name} array<int>' for name in _SEGMENT_FIELDS)}"
    segments = map_rows(
        texts.join(metadata.hint("shuffle_hash"), "doc_id"),
        partial(_extract_segments, matcher),
        schema,
    )
    return segments.select("doc_id", F.inline(F.arrays_zip("text", *_SEGMENT_FIELDS)))


def _candidate_segment_metadata(
    texts: DataFrame, matcher: Matcher, segments_per_block: int
) -> DataFrame:
    """Return the metadata of each document's candidate segments, flattened into a single ``places`` array."""
    schema = "doc_id long, key array<long>, start array<int>, windows array<int>, anchor array<int>"
    with (
        interim_phase(
            map_rows(texts, partial(_generate_segment_metadata, matcher), schema)
        ) as metadata,
        interim_phase(
            metadata.selectExpr("explode(key) AS key")
            .groupBy("key")
            .count()
            .where("count > 1")
        ) as counts,
    ):
        return materialize_and_clean_shuffles(
            metadata.select(
                "doc_id", F.inline(F.arrays_zip("key", "start", "windows", "anchor"))
            )
            .join(counts.hint("shuffle_hash"), "key")
            .withColumn(
                "heats",
                F.ceil(F.col("count") / _bucket_size(segments_per_block)).cast("int"),
            )
            .withColumn("heat", F.pmod(F.hash("doc_id", "start"), F.col("heats")))
            .withColumn(
                "block",
                _block_id(
                    counts.agg(F.sum("count")).first()[0] or 1, segments_per_block
                ),
            )
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list(F.array(*_SEGMENT_FIELDS))).alias("places"))
        )


def _merge_buckets(
    candidates: DataFrame, count: int, segments_per_block: int
) -> DataFrame:
    """Merge buckets for the next pass.

    Each bucket emits one candidate per distinct text, so ``_bucket_size`` buckets can be merged without overflowing.
    """
    size = _bucket_size(segments_per_block)
    bucket_columns = {
        "heats": F.expr(f"int(ceil(heats / {size}))"),
        "heat": F.expr(f"int(heat DIV {size})"),
    }
    windows = candidates.withColumns(
        {"key": F.xxhash64("text"), "windows": F.lit(1), **bucket_columns}
    )
    return windows.withColumn("block", _block_id(count, segments_per_block)).select(
        "doc_id", "text", *_SEGMENT_FIELDS
    )


def _bucket_size(segments_per_block: int) -> int:
    return max(segments_per_block // _BUCKETS_PER_BLOCK, 2)


def _block_id(num_segments: int, segments_per_block: int) -> Column:
    return F.pmod(
        F.xxhash64("key", "heat"), F.lit(math.ceil(num_segments / segments_per_block))
    ).cast("int")


def _generate_segment_metadata(
    matcher: Matcher, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in texts:
        units = matcher.split(text)
        for offset in range(0, len(units) - matcher.window + 1, _WINDOW_BATCH_SIZE):
            batch = units[offset : offset + _WINDOW_BATCH_SIZE + matcher.window - 1]
            hashes = matcher.anchor_hashes(batch)
            anchors = _sliding_argmin(hashes, windows=len(batch) - matcher.window + 1)
            edges = np.concatenate(
                [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]],
                dtype="i4",
            )
            starts, anchors = edges[:-1], anchors[edges[:-1]]
            yield doc_id, hashes[anchors].view(np.int64), offset + starts, edges[
                1:
            ] - starts, anchors - starts


def _sliding_argmin(hashes: np.ndarray, windows: int) -> np.ndarray:
    """Return the index of the first minimum hash in each of ``windows`` sliding windows.

    The index is packed into the low 32 bits of each hash.
    """
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, len(minima) - windows):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.int32)


def _extract_segments(matcher: Matcher, texts: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, metadata in texts:
        units, columns = (
            matcher.split(text),
            metadata.reshape(-1, len(_SEGMENT_FIELDS)).T.copy(),
        )
        starts, ends = columns[0], columns[0] + columns[1] + matcher.window - 1
        yield doc_id, [
            matcher.join([units[start:end]])
            for start, end in zip(starts.tolist(), ends.tolist())
        ], *columns


def _find_repeats(segments: DataFrame, matcher: Matcher) -> DataFrame:
    """Return repeated spans (null ``text``) and the windows that still need comparing across buckets."""

    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        ).combine_chunks()
        repeated = matcher.repeated_windows(block)
        tables = [
            _repeated_spans(block, repeated, matcher.window),
            _remaining_candidate_windows(block, repeated, matcher),
        ]
        return pa.concat_tables(tables, promote_options="default")

    schema = (
        "doc_id long, start int, end int, heats int, heat int, anchor int, text binary"
    )
    # Blocks are equal in size, so round-robin assignment balances partitions better than hashing the block id.
    partitioned = segments.repartitionById(
        int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    )
    return materialize_and_clean_shuffles(
        partitioned.groupBy("block").applyInArrow(process_block, schema)
    )


def _repeated_spans(block: pa.Table, repeated: np.ndarray, window: int) -> pa.Table:
    """Merge each segment's repeated windows into one span. They all overlap at the anchor, so it has no gaps."""
    starts = block["start"].to_numpy()
    first = repeated.argmax(axis=1)
    last = repeated.shape[1] - 1 - repeated[:, ::-1].argmax(axis=1)
    bounds = {
        "start": (starts + first).astype(np.int32),
        "end": (starts + last + window).astype(np.int32),
    }
    return pa.table({"doc_id": block["doc_id"], **bounds}).filter(repeated.any(axis=1))


def _remaining_candidate_windows(
    block: pa.Table, repeated: np.ndarray, matcher: Matcher
) -> pa.Table:
    in_bounds = np.arange(repeated.shape[1]) < block["windows"].to_numpy()[:, None]
    rows, offsets = np.nonzero(
        in_bounds & ~repeated & (block["heats"].to_numpy() > 1)[:, None]
    )
    segments, offsets = block.take(rows), offsets.astype(np.int32)
    texts = [
        matcher.join([matcher.split(text)[offset : offset + matcher.window]])
        for text, offset in zip(segments["text"].to_pylist(), offsets.tolist())
    ]
    inherited = {name: segments[name] for name in ("doc_id", "heats", "heat")}
    shifted = {
        "start": segments["start"].to_numpy() + offsets,
        "anchor": segments["anchor"].to_numpy() - offsets,
    }
    return pa.table({**inherited, **shifted, "text": pa.array(texts, pa.binary())})


def _remove_spans(matcher: Matcher, texts: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, bounds in texts:
        units = matcher.split(text)
        spans = [] if bounds is None else _merge_spans(bounds[0::2], bounds[1::2])
        edges = [0, *(edge for span in spans for edge in span), len(units)]
        remaining = matcher.join(
            [
                units[start:end]
                for start, end in zip(edges[0::2], edges[1::2])
                if start < end
            ]
        )
        yield doc_id, remaining, len(units), sum(
            end - start for start, end in spans
        ), spans


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )
