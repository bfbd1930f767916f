"""Jaccard similarity join for one tile: index sorted sets in a prefix tree and traverse it with batches of probe sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from tallyline.llm.arrays import find_run_starts

# Maximum shingles per edge, so that the pruning bounds are checked early on a long unbranched path.
_EDGE_SHINGLES = 128
_BITMAP_WORDS = 1 << 21


@dataclass
class Node:
    """A prefix tree node with the shingles on its incoming edge and pruning bounds for the sets in its subtree."""

    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending_here: Sequence[int] = ()
    children: list["Node"] = field(default_factory=list)


def find_similar_pairs(
    sets: list[np.ndarray], candidate_mask: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the mask of candidate (probe, indexed) pairs of sorted sets with Jaccard >= `threshold_percent` / 100."""
    linked = np.zeros_like(candidate_mask)
    probes = np.flatnonzero(candidate_mask.any(axis=1))
    indexed_ids = np.flatnonzero(candidate_mask.any(axis=0))
    if not len(probes):
        return linked
    sizes = np.array([len(shingles) for shingles in sets])
    paths, n_words = _rank_shared_shingles(sets)
    root = _build_tree(paths, sizes, indexed_ids)
    for batch in np.array_split(
        probes, min(len(probes), 1 + len(probes) * n_words // _BITMAP_WORDS)
    ):
        bitmaps = np.zeros((n_words, len(batch)), np.uint64)
        for column, probe in enumerate(batch):
            words, bits = _to_sparse_bitmap(paths[probe])
            bitmaps[words, column] = bits
        for matches, set_id in _search_tree(
            root, bitmaps, sizes[batch], sizes, threshold_percent
        ):
            linked[batch[matches], set_id] = True
    return linked & candidate_mask


def _rank_shared_shingles(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Return each set as ranks among the shingles found in two or more sets, and the bitmap size in 64-bit words.

    Other shingles count towards a set's size but never towards an overlap, so the tree can omit them.
    """
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    ranks = np.where(is_shared, np.cumsum(is_shared) - 1, -1).astype(np.int32)[inverse]
    ranks_by_set = np.split(ranks, np.cumsum([len(shingles) for shingles in sets[:-1]]))
    return [set_ranks[set_ranks >= 0] for set_ranks in ranks_by_set], int(
        is_shared.sum()
    ) // 64 + 1


def _to_sparse_bitmap(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted ranks as the indices of the non-zero bitmap words and the bits set in each."""
    starts = find_run_starts(ranks >> 6)
    return ranks[starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (ranks & 63).astype(np.uint64), starts
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    differences = np.flatnonzero(left[:length] != right[:length])
    return differences[0] if len(differences) else length


def _build_tree(
    paths: list[np.ndarray], sizes: np.ndarray, indexed_ids: np.ndarray
) -> Node:
    """Build the path-compressed prefix tree. Sorting lexicographically makes each subtree's sets contiguous."""
    order = np.array(
        sorted(indexed_ids, key=lambda set_id: paths[set_id].astype(">i4").tobytes())
    )
    lengths = np.array([len(paths[set_id]) for set_id in order])
    adjacent_prefix_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in zip(order, order[1:])
        ],
        int,
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, start, end, depth = stack.pop()
        prefix_lengths = adjacent_prefix_lengths[start : end - 1]
        edge_end = prefix_lengths.min(
            initial=min(lengths[start], depth + _EDGE_SHINGLES)
        )
        node = Node(
            paths[order[start]][depth:edge_end],
            sizes[order[start:end]].min(),
            lengths[start:end].max() - edge_end,
        )
        siblings.append(node)
        node.ending_here = order[start:end][lengths[start:end] == edge_end]
        splits = [start, *(start + 1 + np.flatnonzero(prefix_lengths == edge_end)), end]
        stack += [
            (node.children, low, high, edge_end)
            for low, high in zip(splits, splits[1:])
            if lengths[low] > edge_end
        ]
    return roots[0]


def _search_tree(
    root: Node,
    bitmaps: np.ndarray,
    probe_sizes: np.ndarray,
    sizes: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (matching probes, set id) for each indexed set that is not pruned.

    A probe's overlap with a path is computed once for the whole subtree. The probe is pruned when it would miss the
    threshold against the subtree's smallest set even if all its remaining shingles, or the whole longest suffix, matched.
    """

    def meets_threshold(
        overlaps: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_percent * (
            probe_sizes[probes] + size - overlaps
        )

    suffix_counts = np.cumsum(np.bitwise_count(bitmaps)[::-1], axis=0, dtype=np.int32)[
        ::-1
    ]
    stack = [(root, np.arange(len(probe_sizes)), np.zeros(len(probe_sizes), np.int64))]
    while stack:
        node, probes, overlaps = stack.pop()
        words, bits = _to_sparse_bitmap(node.edge)
        matched_bits = bitmaps[words[:, None], probes] & bits[:, None]
        overlaps = overlaps + np.bitwise_count(matched_bits).sum(axis=0, dtype=np.int64)
        remaining = np.minimum(
            suffix_counts[words.max(initial=0), probes], node.most_remaining
        )
        can_match = meets_threshold(overlaps + remaining, probes, node.least_size)
        probes, overlaps = probes[can_match], overlaps[can_match]
        if len(probes):
            yield from (
                (probes[meets_threshold(overlaps, probes, sizes[set_id])], set_id)
                for set_id in node.ending_here
            )
            stack += [(child, probes, overlaps) for child in node.children]
