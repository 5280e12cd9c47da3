"""Find near-duplicate documents within a single task by merging inverted lists (Li, Lu and Lu, 2008)."""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np

from hostmetrics.llm.shingles import (
    tokenize_lowercase,
    minhash_permutations,
    shingle_hashes,
    shingle_set,
    sorted_distinct,
    high_32_bits,
)

_SHINGLE_BATCH_SIZE = 4096


class SimilarityConfig:
    """The near-duplicate threshold, and the number of MinHash collisions a pair needs before it is verified."""

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        coordinates: int = 128,
        max_miss_rate: float = 1e-6,
    ):
        """``max_miss_rate`` bounds the false negative rate for pairs at exactly ``percent`` Jaccard similarity."""
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.coordinates = coordinates
        outcomes = 100**coordinates
        miss_pct = 100 - percent
        terms = (
            math.comb(coordinates, n) * percent**n * miss_pct ** (coordinates - n)
            for n in range(coordinates)
        )
        self.min_collisions = sum(
            cumulative / outcomes <= max_miss_rate for cumulative in accumulate(terms)
        )
        if self.min_collisions == 0:
            raise ValueError(
                f"{coordinates} coordinates are too few to find pairs of {percent}% similarity"
            )
        self._permutations = minhash_permutations(coordinates)[:, None]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the full hash of the minimum shingle under each permutation."""
        batches = [
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        ]
        minima = [self._first_shingles(batch) for batch in batches]
        return (
            minima[0]
            if len(minima) == 1
            else self._first_shingles(np.concatenate(minima))
        )

    def short_signature(self, hashes: np.ndarray) -> bytes:
        """Return one byte per coordinate. True collisions are preserved; false ones occur with probability 1/256."""
        batches = np.array_split(
            high_32_bits(hashes), len(hashes) // _SHINGLE_BATCH_SIZE + 1
        )
        return (
            np.min(
                [(self._permutations * batch).min(axis=1) for batch in batches], axis=0
            )
            .astype(np.uint8)
            .tobytes()
        )

    def _first_shingles(self, hashes: np.ndarray) -> np.ndarray:
        return hashes[(self._permutations * high_32_bits(hashes)).argmin(axis=1)]

    def holds(self, left: set, right: set) -> bool:
        return self.suffices(len(left & right), len(left) + len(right))

    def suffices(
        self, overlap: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)


class InvertedLists:
    """Inverted index from each signature coordinate and value to a sorted posting list of document indices."""

    def __init__(self, signatures: np.ndarray):
        num_docs, coordinates = signatures.shape
        value_ids = np.unique(signatures, return_inverse=True)[1].reshape(
            signatures.shape
        )
        # All posting lists share one sorted array. Each has a disjoint value range that starts at its base offset.
        self._origins = (value_ids * coordinates + np.arange(coordinates)) * num_docs
        postings = self._origins + np.arange(num_docs)[:, None]
        self._postings = np.append(np.sort(postings, axis=None), np.iinfo(np.int64).max)

    def next_match(
        self, probe: int, candidates: np.ndarray, min_collisions: int
    ) -> int | None:
        """Return the first of the ascending ``candidates`` on at least ``min_collisions`` of the probe's lists.

        No document before the n-th smallest head can be on n lists, so all lists skip ahead to that head.
        """
        offsets = self._origins[probe]
        while len(candidates):
            heads = (
                self._postings[self._postings.searchsorted(offsets + candidates[0])]
                - offsets
            )
            heads.partition(min_collisions - 1)
            if heads[min_collisions - 1] == candidates[0]:
                return int(candidates[0])
            candidates = candidates[
                candidates.searchsorted(heads[min_collisions - 1]) :
            ]
        return None


def link_groups(
    texts: Sequence[bytes],
    groups: Sequence[int],
    first_probe: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Compare each text from ``first_probe`` onwards with earlier texts, and yield the pairs of groups to merge.

    Texts in the same group are never compared, so a cluster of n near-duplicates costs about n comparisons. Pairs are
    also skipped if either text has too many shingles unique to it, which prunes most near misses.
    """
    width = similarity.shingle_words
    hashes = [
        sorted_distinct(shingle_hashes(tokenize_lowercase(text), width))
        for text in texts
    ]
    index = InvertedLists(
        np.stack([similarity.signature(doc_hashes) for doc_hashes in hashes])
    )
    sizes, shared = _count_distinct_and_shared_shingles(hashes)
    get_shingles = cache(lambda i: shingle_set(tokenize_lowercase(texts[i]), width))
    groups = np.array(groups)
    for probe in range(first_probe, len(texts)):
        can_match = similarity.suffices(
            np.minimum(shared[:probe], shared[probe]), sizes[:probe] + sizes[probe]
        )
        candidates = np.flatnonzero(can_match & (groups[:probe] != groups[probe]))
        while (
            match := index.next_match(probe, candidates, similarity.min_collisions)
        ) is not None:
            candidates = candidates[candidates.searchsorted(match) + 1 :]
            if similarity.holds(get_shingles(probe), get_shingles(match)):
                yield int(groups[probe]), int(groups[match])
                groups[groups == groups[probe]] = groups[match]
                candidates = candidates[groups[candidates] != groups[probe]]


def _count_distinct_and_shared_shingles(
    hashes: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's distinct shingles, and how many of them also occur in another text."""
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    return sizes, np.add.reduceat(
        doc_frequencies[shingle_ids] > 1, sizes.cumsum() - sizes, dtype=np.intp
    )
