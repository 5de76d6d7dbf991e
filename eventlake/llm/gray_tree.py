"""Lower levels of the Gray-order index: a task-local tree over one page of fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

DOUBLING_SHIFTS = (1, 2, 4, 8, 16, 32)

_MAX_VISITS = 1 << 17


class _Level(NamedTuple):
    # Bits common to all codes under a node, excluding those already covered by an ancestor's mask.
    mask: np.ndarray
    pattern: np.ndarray
    first_code: np.ndarray
    # Index of the first of the node's two children in the next level, or -1 for a leaf.
    first_child: np.ndarray


class GrayTree:
    """A binary tree over distinct 64-bit codes that are sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        ranks = compute_gray_ranks(codes)
        padded = np.append(codes, np.uint64(0))
        starts = np.array([0])
        ends = np.array([len(codes)])
        ancestor_mask = np.zeros(1, np.uint64)
        self._levels = []
        while len(starts):
            spans = _interleave(starts, ends)
            pattern = np.bitwise_and.reduceat(padded, spans)[::2]
            common_mask = ~(pattern ^ np.bitwise_or.reduceat(padded, spans)[::2])
            is_internal = ends - starts > 1
            children = np.where(is_internal, 2 * np.cumsum(is_internal) - 2, -1)
            self._levels.append(
                _Level(common_mask & ~ancestor_mask, pattern, starts, children)
            )
            starts = starts[is_internal]
            ends = ends[is_internal]
            ancestor_mask = np.repeat(common_mask[is_internal], 2)
            splits = _find_split_points(ranks, starts, ends)
            starts = _interleave(starts, splits)
            ends = _interleave(splits, ends)

    def matches(
        self, probes: np.ndarray, max_distance: int, max_prefix_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe indices and code indices of matching pairs in bounded batches.

        A pair matches if its Hamming distance is at most `max_distance` overall and at most
        `max_prefix_distance` in the upper 32 bits. Differing bits accumulate node by node, and a
        subtree is pruned once either limit is exceeded.
        """
        count = len(probes)
        stack = [
            (0, np.arange(count), np.zeros(count, np.intp), np.zeros(count, np.uint64))
        ]
        while stack:
            depth, probe_idx, node_idx, diff_bits = stack.pop()
            level = self._levels[depth]
            diff_bits = (
                diff_bits
                | (probes[probe_idx] ^ level.pattern[node_idx]) & level.mask[node_idx]
            )
            in_range = np.bitwise_count(diff_bits) <= max_distance
            in_range &= np.bitwise_count(diff_bits >> 32) <= max_prefix_distance
            child_idx = level.first_child[node_idx]
            if len(leaf_matches := np.flatnonzero(in_range & (child_idx < 0))):
                yield probe_idx[leaf_matches], level.first_code[node_idx[leaf_matches]]
            to_expand = np.flatnonzero(in_range & (child_idx >= 0))
            for offset in range(0, len(to_expand), _MAX_VISITS):
                batch = to_expand[offset : offset + _MAX_VISITS]
                parents = np.repeat(batch, 2)
                children = _interleave(child_idx[batch], child_idx[batch] + 1)
                stack.append(
                    (depth + 1, probe_idx[parents], children, diff_bits[parents])
                )


def find_spanning_edges(
    probes: np.ndarray, codes: np.ndarray, max_distance: int, max_prefix_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per code, preserving the connected components of the match graph."""
    vertices = np.concatenate([probes, codes])
    roots = np.arange(len(vertices))
    for probe_idx, code_idx in GrayTree(codes).matches(
        probes, max_distance, max_prefix_distance
    ):
        left = roots[probe_idx]
        right = roots[code_idx + len(probes)]
        while len(unmerged := np.flatnonzero(left != right)):
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            left, right = roots[left], roots[right]
    has_edge = vertices != vertices[roots]
    return vertices[has_edge], vertices[roots[has_edge]]


def compute_gray_ranks(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray sequence, where neighbours differ by one bit."""
    for shift in DOUBLING_SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


def _find_split_points(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Find the index in each span where the highest differing rank bit flips from 0 to 1."""
    diff_bits = ranks[starts] ^ ranks[ends - 1]
    for shift in DOUBLING_SHIFTS:
        diff_bits |= diff_bits >> shift
    return np.searchsorted(ranks, ranks[ends - 1] & ~(diff_bits >> 1))


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
