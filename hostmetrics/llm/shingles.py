"""Tokenization, shingling and hashing helpers that operate on a single text."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Two multipliers from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FINALIZER = np.uint64(0xBF58476D1CE4E5B9)


def tokenize_lowercase(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_set(words: list[bytes], width: int) -> set[bytes]:
    """Return the distinct shingles of ``width`` words. Shorter input gives one shingle, and empty input gives none."""
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``shingle_set``, in text order and including duplicates."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return run_hashes(hashes, min(width, len(words))) if words else hashes


def run_hashes(values: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Return a well-mixed hash for each sliding window of ``width`` values spaced ``stride`` apart."""
    count = len(values) - (width - 1) * stride
    hashes = np.zeros(count, np.uint64)
    for start in range(0, width * stride, stride):
        hashes += values[start : start + count]
        hashes *= _GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FINALIZER
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on document-sized arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def minhash_permutations(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.array(
        [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(count)], np.uint32
    )


def high_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Return the high 32 bits of each hash, used as input to the MinHash permutations."""
    return (hashes >> np.uint64(32)).astype(np.uint32)
