"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes of one block."""

from typing import NamedTuple

import numpy as np

_CHARACTER_BYTES = 8


def sort_suffixes(
    suffixes: list[bytes], shallow_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of distinct suffixes and their longest common prefix (LCP) array, in bytes.

    Multikey quicksort orders the suffixes by roughly their first ``shallow_bytes`` bytes. Remaining ties have long
    common prefixes, so they are sorted with a blind trie to avoid rescanning the prefix on every comparison.
    """
    depth = -(-shallow_bytes // _CHARACTER_BYTES)
    characters = (
        np.array(suffixes, f"S{depth * _CHARACTER_BYTES}")
        .view(">u8")
        .reshape(-1, depth)
        .astype(np.uint64)
    )
    group_starts = _multikey_quicksort(characters)
    order = np.argsort(group_starts)
    group_sizes = np.bincount(group_starts)
    for start in np.flatnonzero(group_sizes > 1).tolist():
        group = slice(start, start + group_sizes[start])
        order[group] = _blind_sort(suffixes, order[group].tolist())
    return order, _compute_lcp_array(suffixes, order)


def _multikey_quicksort(characters: np.ndarray) -> np.ndarray:
    """Return each row's rank, defined as the number of strictly smaller rows.

    Each iteration splits all unsorted partitions three ways around a pivot.
    """
    n_rows, max_depth = characters.shape
    starts = np.zeros(n_rows, np.intp)
    depths = np.zeros(n_rows, np.intp)
    pivots = np.empty(n_rows, characters.dtype)
    # The last member written becomes its partition's pivot, so permuting the rows randomises pivot selection.
    unsorted = np.random.default_rng(0).permutation(n_rows)
    while len(unsorted):
        partition = starts[unsorted]
        character = characters[unsorted, depths[unsorted]]
        pivots[partition] = character
        ge_pivot = character >= pivots[partition]
        gt_pivot = character > pivots[partition]
        bucket = 3 * partition + ge_pivot + gt_pivot
        bucket_sizes = np.bincount(bucket, minlength=3 * n_rows)
        starts[unsorted] += (
            ge_pivot * bucket_sizes[3 * partition]
            + gt_pivot * bucket_sizes[3 * partition + 1]
        )
        depths[unsorted] += ge_pivot & ~gt_pivot
        unsorted = unsorted[(bucket_sizes[bucket] > 1) & (depths[unsorted] < max_depth)]
    return starts


class _TrieNode(NamedTuple):
    """A blind trie node, which stores its branching depth but not the common prefix. Leaves are suffix indices."""

    depth: int
    children: dict


def _blind_sort(suffixes: list[bytes], indices: list[int]) -> list[int]:
    sentinel = {b"": indices[0]}
    for index in indices[1:]:
        suffix, path = suffixes[index], [(sentinel, b"")]
        node = sentinel[b""]
        while isinstance(node, _TrieNode):
            edge = suffix[node.depth : node.depth + 1]
            edge = edge if edge in node.children else next(iter(node.children))
            path.append((node.children, edge))
            node = node.children[edge]
        # A single comparison with the leaf reached by the blind search gives the new suffix's branching depth.
        depth = _common_prefix_length(suffix, suffixes[node])
        for parent, edge in path:
            child = parent[edge]
            if not isinstance(child, _TrieNode) or child.depth > depth:
                parent[edge] = _TrieNode(
                    depth, {suffixes[node][depth : depth + 1]: child}
                )
            if parent[edge].depth == depth:
                parent[edge].children[suffix[depth : depth + 1]] = index
                break
    return _collect_leaves(sentinel[b""])


def _collect_leaves(root: _TrieNode | int) -> list[int]:
    leaves, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.children[edge] for edge in sorted(node.children, reverse=True)
            ]
        else:
            leaves.append(node)
    return leaves


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differing_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (differing_bits.bit_length() + 7) // 8


def _compute_lcp_array(suffixes: list[bytes], order: np.ndarray) -> np.ndarray:
    lengths = np.fromiter(map(len, suffixes), np.intp, len(suffixes))[order]
    padded = (
        np.array(suffixes, f"S{lengths.max() + 1}")[order]
        .view(np.uint8)
        .reshape(len(order), -1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return np.append(0, mismatches.argmax(axis=1))
