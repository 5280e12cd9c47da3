"""Mergeable Misra-Gries summaries for finding heavy hitters (Agarwal et al., 2012)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Summary(NamedTuple):
    """Sorted keys with counts that are underestimated by at most ``error``. Missing keys have a count of 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> "Summary":
        return cls(*np.unique(keys, return_counts=True))

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return all keys that occur at least ``threshold`` times, plus false positives at most ``error`` below it."""
        if self.error >= threshold:
            raise ValueError(
                f"with an error of {self.error}, keys that occur {threshold} times may have been lost"
            )
        return self.keys[self.counts + self.error >= threshold]


def merge(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge summaries into one with at most ``capacity`` keys, buffering about twice that many in memory.

    Each unit of error decrements the counts of more than ``capacity`` keys. The error is therefore bounded by the
    total number of occurrences divided by ``capacity + 1``, regardless of merge order.
    """
    buffer = [Summary.of(np.zeros(0, np.int64))]
    n_pending_keys = 0
    for summary in summaries:
        buffer.append(summary)
        n_pending_keys += len(summary.keys)
        if n_pending_keys > capacity:
            buffer = [_merge_and_prune(buffer, capacity)]
            n_pending_keys = 0
    return _merge_and_prune(buffer, capacity)


def _merge_and_prune(summaries: list[Summary], capacity: int) -> Summary:
    keys, counts, errors = zip(*summaries)
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = keys.argsort(kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.add.reduceat(counts[order], group_starts)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(counts) > capacity
        else 0
    )
    return Summary(
        keys[group_starts[counts > cutoff]],
        counts[counts > cutoff] - cutoff,
        sum(errors) + cutoff,
    )
