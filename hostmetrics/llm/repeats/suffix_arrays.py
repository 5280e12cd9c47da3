"""Exact substring deduplication using sparse suffix arrays.

Only the suffixes that start at an anchor (about one in 35) are sorted. A second array sorts the reversed text before
each anchor. Two windows with the same anchor offset are identical if and only if both arrays place them in the same run
of sufficiently long common prefixes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostmetrics.llm.repeats.deep_shallow import sort_suffixes
from hostmetrics.llm.repeats.stretches import (
    SEGMENTS_PER_BLOCK,
    Matcher,
    remove_repeats,
)
from hostmetrics.llm.shingles import run_hashes

_SHALLOW_BYTES = 48


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, block_stretches: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document, where the two
    occurrences may overlap. Substrings are matched against the original input and never cross document boundaries.

    Returns each document's ``doc_id``, remaining ``text``, ``n_bytes``, ``n_removed`` and maximal removed ``spans``.
    The text is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Long texts are distributed across
    many blocks of about ``block_stretches`` segments. Rows are deduplicated by id (see ``deduplicate_documents``).
    Documents with a null id can't be ordered, so they are left unchanged and excluded from matching. Other columns are
    ignored, and empty input returns an empty result.
    """
    return remove_repeats(
        docs, SuffixMatcher(min_bytes), block_stretches
    ).withColumnRenamed("n_units", "n_bytes")


class SuffixMatcher(Matcher):
    def split(self, text: bytes) -> bytes:
        return text

    def join(self, parts: list[bytes]) -> bytes:
        return b"".join(parts)

    def anchor_hashes(self, units: bytes) -> np.ndarray:
        """Hash anchors of a third of the window length, reading eight bytes at a time where possible."""
        anchor_length = max(self.window // 3, 1)
        step = 8 if anchor_length >= 8 else 1
        values = np.ndarray(
            len(units) - step + 1, f"<u{step}", units, strides=1
        ).astype(np.uint64)
        return run_hashes(values, anchor_length // step, step)

    def repeated_windows(self, block: pa.Table) -> np.ndarray:
        anchors = block["anchor"].to_numpy()
        window_counts = block["windows"].to_numpy()
        segments = list(zip(block["text"].to_numpy(), anchors.tolist()))
        forward = _SuffixArray([text[anchor:] for text, anchor in segments])
        backward = _SuffixArray([text[:anchor][::-1] for text, anchor in segments])
        repeated = np.zeros((len(block), window_counts.max()), bool)
        for offset in range(anchors.max() + 1):
            rows = np.flatnonzero(
                (anchors >= offset) & (anchors - offset < window_counts)
            )
            window_keys = forward.runs(rows, self.window - offset) * len(
                block
            ) + backward.runs(rows, offset)
            window_keys, rows = np.divmod(
                np.sort(window_keys * len(block) + rows), len(block)
            )
            duplicate_rows = rows[1:][window_keys[1:] == window_keys[:-1]]
            repeated[duplicate_rows, anchors[duplicate_rows] - offset] = True
        return repeated


class _SuffixArray:
    """Sorted suffixes with their longest common prefix (LCP) lengths. Identical suffixes share an entry."""

    def __init__(self, suffixes: list[bytes]):
        encoded = pa.array(suffixes, pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        order, self._common = sort_suffixes(distinct, _SHALLOW_BYTES)
        self._ranks = np.argsort(order)[encoded.indices.to_numpy()]

    def runs(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return a run id for each given suffix. Suffixes with the same first ``length`` bytes share an id."""
        is_run_start = self._common < length
        is_run_start[0] = False
        return np.cumsum(is_run_start)[self._ranks[rows]]
