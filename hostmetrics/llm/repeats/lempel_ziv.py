"""Deduplicate passages across documents with relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference and is partitioned into blocks, each with a suffix array. Every block that could
supply a long factor for a document receives the segment that would contain that factor. The segment is then parsed
greedily: each factor is the longest word sequence found in an earlier document within the block. Long factors are
duplicates. A greedy parse can skip the start of a longer match, so windows that cross a factor boundary are also
checked.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hostmetrics.llm.repeats.stretches import (
    SEGMENTS_PER_BLOCK,
    Matcher,
    remove_repeats,
)
from hostmetrics.llm.shingles import shingle_hashes

_NO_WORD = -1


def remove_copied_passages(
    docs: DataFrame, min_words: int = 13, block_stretches: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Matches are evaluated against the original
    input, and passages repeated only within one document are kept.

    Returns one row per document with ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and the maximal removed ``spans``, measured in words.

    Null text is treated as empty, and texts shorter than ``min_words`` keep all their words. Long texts are distributed
    across many blocks. Rows with the same ID are deduplicated (see ``deduplicate_documents``). Documents with a null ID
    cannot be ordered, so they keep their words and cause no removals elsewhere. Other columns are ignored, and empty
    input produces empty output.
    """
    deduplicated = remove_repeats(docs, LempelZivMatcher(min_words), block_stretches)
    return deduplicated.selectExpr(
        "doc_id", "string(text) AS text", "n_units AS n_words", "n_removed", "spans"
    )


class LempelZivMatcher(Matcher):
    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, parts: list[list[bytes]]) -> bytes:
        return b" ".join(map(b" ".join, parts))

    def anchor_hashes(self, units: list[bytes]) -> np.ndarray:
        return shingle_hashes(units, self.window // 3 + 1)

    def repeated_windows(self, block: pa.Table) -> np.ndarray:
        window_counts = block["windows"].to_numpy()
        offsets = np.arange(window_counts.max())
        is_window_start = offsets < window_counts[:, None]
        reference = _ReferenceBlock(block, is_window_start)
        is_duplicate = np.zeros_like(is_window_start)
        is_factor_start = np.zeros_like(is_window_start)
        rows = np.arange(len(block))
        cursors = np.zeros(len(block), np.intp)
        while len(rows):
            match_lengths = reference.longest_earlier_match(rows, cursors)
            is_factor_start[rows, cursors] = True
            is_duplicate[rows] |= (offsets >= cursors[:, None]) & (
                offsets + self.window <= (cursors + match_lengths)[:, None]
            )
            cursors = cursors + np.maximum(match_lengths, 1)
            unfinished = cursors < window_counts[rows]
            rows = rows[unfinished]
            cursors = cursors[unfinished]
        boundary_windows = np.nonzero(
            is_window_start & ~is_duplicate & ~is_factor_start
        )
        is_duplicate[boundary_windows] = (
            reference.longest_earlier_match(*boundary_windows) >= self.window
        )
        return is_duplicate


class _ReferenceBlock:
    """A word-level suffix array over a block, with one suffix per window start position."""

    def __init__(self, block: pa.Table, is_window_start: np.ndarray):
        words = pc.split_pattern(block["text"].chunk(0), b" ")
        row_boundaries = words.offsets.to_numpy()
        width = np.diff(row_boundaries).max() + 1
        word_ids = np.pad(
            words.values.dictionary_encode().indices.to_numpy(), (0, width)
        )
        rows, offsets = np.nonzero(is_window_start)
        positions = row_boundaries[rows] + offsets
        suffixes = sliding_window_view(word_ids, width)[positions]
        suffixes[
            np.arange(width) >= (row_boundaries[rows + 1] - positions)[:, None]
        ] = _NO_WORD
        order = np.argsort(suffixes.view(f"S{suffixes[0].nbytes}").ravel())
        # Pad both ends with an empty sentinel suffix that precedes every document, so each search finds a neighbour.
        self._suffixes = np.pad(
            suffixes[order], ((1, 1), (0, 0)), constant_values=_NO_WORD
        )
        doc_ranks = np.unique(block["doc_id"].to_numpy(), return_inverse=True)[
            1
        ].astype(np.int32)
        suffix_doc_ranks = np.pad(doc_ranks[rows[order]], 1, constant_values=-1)
        self._ranks = np.zeros(is_window_start.shape, np.intp)
        self._ranks[rows[order], offsets[order]] = np.arange(1, len(order) + 1)
        self._above = _nearest_smaller_before(suffix_doc_ranks)
        self._below = (
            len(suffix_doc_ranks)
            - 1
            - _nearest_smaller_before(suffix_doc_ranks[::-1])[::-1]
        )

    def longest_earlier_match(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length in words of each position's longest match in an earlier document.

        Only the nearest suffix from an earlier document on each side in the suffix array needs to be compared.
        """
        ranks = self._ranks[rows, offsets]
        suffixes = self._suffixes[ranks]
        neighbours = (
            self._suffixes[self._above[ranks]],
            self._suffixes[self._below[ranks]],
        )
        return np.maximum(
            *(
                ((suffixes != neighbour) | (suffixes == _NO_WORD)).argmax(axis=1)
                for neighbour in neighbours
            )
        )


def _nearest_smaller_before(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none, using binary lifting."""
    sparse_table = [values]
    while (step := 2 ** (len(sparse_table) - 1)) < len(values):
        sparse_table.append(
            np.concatenate(
                [
                    sparse_table[-1][:step],
                    np.minimum(sparse_table[-1][step:], sparse_table[-1][:-step]),
                ]
            )
        )
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (
            sparse_table[level].take(positions, mode="clip") >= values
        ) * 2**level
    return np.maximum(positions, 0)
