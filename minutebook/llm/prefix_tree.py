"""A prefix tree for Jaccard similarity search over the sorted sets of a single task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes traverse the tree in batches, sized to keep their membership matrix within this many bytes.
_TABLE_BYTES = 16 << 20


class SortedSets(NamedTuple):
    """Each set's ascending ``elements`` and its full size, including elements unique to that set."""

    elements: list[np.ndarray]
    sizes: np.ndarray


class _Node(NamedTuple):
    label: np.ndarray
    ending_here: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list


class PrefixTree:
    """A compressed trie (radix tree): each non-branching path is one edge with a multi-element label."""

    def __init__(self, sets: SortedSets) -> None:
        self._sizes = sets.sizes
        self._alphabet, ranks = np.unique(
            np.concatenate(sets.elements), return_inverse=True
        )
        lengths = np.array([len(elements) for elements in sets.elements])
        paths = np.split(ranks, np.cumsum(lengths)[:-1])
        order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        prefix_lengths = np.array(
            [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)], int
        )
        lengths, sizes = lengths[order], sets.sizes[order]
        self._roots: list[_Node] = []
        stack = [(0, len(order), 0, self._roots)]
        while stack:
            low, high, parent_depth, siblings = stack.pop()
            depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
            child_start = low + np.count_nonzero(lengths[low:high] == depth)
            label = paths[order[low]][parent_depth:depth]
            max_suffix = lengths[low:high].max() - parent_depth
            node = _Node(
                label, order[low:child_start], max_suffix, sizes[low:high].min(), []
            )
            siblings.append(node)
            if child_start < high:
                split_points = (
                    child_start
                    + 1
                    + np.flatnonzero(prefix_lengths[child_start : high - 1] == depth)
                )
                child_ranges = pairwise([child_start, *split_points, high])
                stack += [
                    (start, end, depth, node.children) for start, end in child_ranges
                ]

    def matches(
        self, probes: SortedSets, threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) where similarity is at least ``threshold_percent``."""
        batch_size = max(1, _TABLE_BYTES // len(self._alphabet))
        for start in range(0, len(probes.sizes), batch_size):
            batch = SortedSets(
                probes.elements[start : start + batch_size],
                probes.sizes[start : start + batch_size],
            )
            for set_idx, probe_idx, overlaps in self._walk(batch, threshold_percent):
                yield set_idx, start + probe_idx, overlaps

    def _walk(
        self, probes: SortedSets, threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Accumulate the probes' overlaps depth-first, so each shared prefix is compared only once.

        A probe is pruned from a subtree if its overlap upper bound misses the threshold even for the
        smallest set there. The bound assumes a full match of the probe's remaining elements or of
        the longest remaining path, whichever is shorter.
        """
        alphabet_size = len(self._alphabet)
        n_probes = len(probes.sizes)
        elements = np.concatenate(probes.elements)
        probe_idx = np.repeat(
            np.arange(n_probes), [len(probe) for probe in probes.elements]
        )
        ranks = np.minimum(np.searchsorted(self._alphabet, elements), alphabet_size - 1)
        in_alphabet = self._alphabet[ranks] == elements
        probe_idx = probe_idx[in_alphabet]
        ranks = ranks[in_alphabet]
        membership = np.zeros((alphabet_size, n_probes), bool)
        membership[ranks, probe_idx] = True
        element_keys = probe_idx * alphabet_size + ranks
        ends = np.searchsorted(probe_idx, np.arange(n_probes), side="right")

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + threshold_percent) * overlaps >= threshold_percent * (
                probes.sizes[active] + size
            )

        stack = [(self._roots[0], np.arange(n_probes), np.zeros(n_probes, np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if len(node.label):
                n_remaining = ends[active] - np.searchsorted(
                    element_keys, active * alphabet_size + node.label[0]
                )
                upper_bounds = overlaps + np.minimum(n_remaining, node.longest_rest)
                is_candidate = meets_threshold(upper_bounds, active, node.smallest_size)
                if not is_candidate.any():
                    continue
                active = active[is_candidate]
                overlaps = overlaps[is_candidate] + membership[node.label].take(
                    active, axis=1
                ).sum(axis=0)
            for set_idx in node.ending_here:
                is_similar = meets_threshold(overlaps, active, self._sizes[set_idx])
                if is_similar.any():
                    yield set_idx, active[is_similar], overlaps[is_similar]
            stack += [(child, active, overlaps) for child in node.children]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return np.flatnonzero(first[:length] != second[:length]).min(initial=length)
