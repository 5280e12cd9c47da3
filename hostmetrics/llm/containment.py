"""Size-partitioned MinHash containment search (based on Zhu et al., 2016), applied to one text at a time.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Items are
therefore partitioned by size, in powers of two, and for each partition a document is sketched in segments of that size.
An item then makes up more than a third of its union with any segment. If a fraction t of its shingles occurs anywhere
in the document, each coordinate of its signature collides with some segment's with probability above t / 3, which
determines the signature length. One collision makes a pair a candidate, to be verified on the exact shingle sets.

An item with fewer words than a shingle is treated as a single shingle of its own width, in a partition for that width.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hostmetrics.llm.shingles import minhash_permutations, shingle_hashes, high_32_bits

_SHINGLE_BATCH_SIZE = 2**14
_SLOTS_PER_VALUE = 16


class Partition(NamedTuple):
    """A size bucket of items with ``width`` words per shingle and a shingle count in ``(segment / 2, segment]``."""

    width: int
    segment: int


class Sketch(NamedTuple):
    """Shingle hashes, their permuted values per coordinate (``places``), and each segment's MinHash signature."""

    partition: Partition
    hashes: np.ndarray
    places: np.ndarray
    signatures: np.ndarray

    def postings(
        self, key_filter: Callable[[np.ndarray], np.ndarray] = np.isfinite
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a posting list key and a coordinate bitmask for each shingle that appears in a signature."""
        posting_keys = self.hashes.view(np.int64) ^ (
            xxh3_64_intdigest(b"%d %d" % self.partition) >> 1
        )
        rows = np.flatnonzero(key_filter(posting_keys))
        is_minimum = (
            self.places[rows] == self.signatures[rows // self.partition.segment]
        )
        coordinate_masks = np.bitwise_or.reduce(
            is_minimum << np.arange(is_minimum.shape[1]) % 63, axis=1
        )
        return (
            posting_keys[rows[coordinate_masks != 0]],
            coordinate_masks[coordinate_masks != 0],
        )


class Containment:
    """A document contains an item if it has at least ``percent`` of the item's distinct shingles, ignoring case."""

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        max_false_negative_rate: float = 1e-6,
    ):
        """``max_false_negative_rate`` bounds the probability that a pair exactly at the threshold has no collision."""
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the containment must be from 1 to 100 percent"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self._permutations = minhash_permutations(
            math.ceil(math.log(max_false_negative_rate) / math.log(1 - percent / 300))
        )

    def width(self, item_words: list[bytes]) -> int:
        return min(len(item_words), self.shingle_words)

    def sketch_item(self, words: list[bytes]) -> Sketch:
        hashes = np.unique(shingle_hashes(words, self.shingle_words))
        partition = Partition(self.width(words), 2 ** (len(hashes) - 1).bit_length())
        permuted_hashes = self._places(hashes, partition.width)
        return Sketch(
            partition,
            hashes,
            permuted_hashes,
            permuted_hashes.min(axis=0, keepdims=True),
        )

    def sketch_document(
        self, words: list[bytes], partitions: Sequence[Partition]
    ) -> Iterator[Sketch]:
        """Yield sketches for each partition by merging the previous one's segments. ``partitions`` must be sorted."""
        for width, width_partitions in groupby(
            partitions, key=lambda partition: partition.width
        ):
            width_partitions = list(width_partitions)
            all_hashes = shingle_hashes(words, width)
            for start in range(0, len(all_hashes), _SHINGLE_BATCH_SIZE):
                hashes = all_hashes[start : start + _SHINGLE_BATCH_SIZE]
                permuted_hashes = self._places(hashes, width)
                signatures, segment_size = permuted_hashes, 1
                for partition in width_partitions:
                    signatures = _segment_minima(
                        signatures, partition.segment // segment_size
                    )
                    segment_size = partition.segment
                    yield Sketch(partition, hashes, permuted_hashes, signatures)

    def _places(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Permute the hashes. A short item needs only one coordinate, as its single shingle collides in all or none."""
        return (
            high_32_bits(hashes)[:, None]
            * self._permutations[: None if width == self.shingle_words else 1]
        )


class SignatureIndex:
    """A sorted index of one partition's item signatures, with a bitmap prefilter that rejects most lookups."""

    def __init__(self, items: pa.Table, partition: Partition):
        widths, segment_sizes = (items[name].to_numpy() for name in Partition._fields)
        self._rows = np.flatnonzero(
            (widths == partition.width) & (segment_sizes == partition.segment)
        )
        values = np.frombuffer(
            b"".join(items["signature"].take(self._rows).to_pylist()), np.uint32
        )
        self._coordinates = len(values) // len(self._rows)
        keys = self._keys(values, np.arange(len(values)))
        self._order = np.argsort(keys)
        self._sorted_keys = keys[self._order]
        self._occupied = np.zeros(
            2 ** (_SLOTS_PER_VALUE * len(values)).bit_length(), bool
        )
        self._occupied[values & (len(self._occupied) - 1)] = True

    def _keys(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return (
            values[indices].astype(np.int64) * self._coordinates
            + indices % self._coordinates
        )

    def colliding(self, signatures: np.ndarray) -> Iterator[int]:
        """Yield the row indices of items that match any of the signatures in at least one coordinate."""
        values = signatures.ravel()
        keys = self._keys(
            values,
            np.flatnonzero(self._occupied.take(values & (len(self._occupied) - 1))),
        )
        starts = self._sorted_keys.searchsorted(keys)
        for start in set(
            starts[self._sorted_keys.take(starts, mode="clip") == keys].tolist()
        ):
            end = self._sorted_keys.searchsorted(self._sorted_keys[start], "right")
            yield from self._rows[self._order[start:end] // self._coordinates].tolist()


def _segment_minima(rows: np.ndarray, segment_size: int) -> np.ndarray:
    """Return the column-wise minima of each segment of ``segment_size`` rows, including a final partial segment."""
    aligned_length = len(rows) - len(rows) % segment_size
    minima = rows[:aligned_length].reshape(-1, segment_size, rows.shape[1]).min(axis=1)
    return (
        minima
        if aligned_length == len(rows)
        else np.concatenate([minima, rows[aligned_length:].min(axis=0, keepdims=True)])
    )
