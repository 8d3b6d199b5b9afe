"""Set similarity join using signature trees and dual-tree traversal.

Each node stores the bitwise OR of its descendants' bitmaps and the range of their set sizes. Every token that two
sets could share has a dedicated bit, so the number of bits common to two nodes is an upper bound on the intersection
size of any pair below them. For two leaves, it is the exact intersection size.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, segment_ids

_FAN_OUT = 4
_WORDS_AT_ONCE = 1 << 20


class TreeLevel(NamedTuple):
    """The nodes at one tree level. The children of node i start at index `i * _FAN_OUT` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token that occurs in at least two sets."""
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    mask = is_shared[token_ids]
    row = segment_ids(lengths_to_offsets([len(tokens) for tokens in sets]))[mask]
    bit = (np.cumsum(is_shared) - 1)[token_ids[mask]]
    words = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(words, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    return words


def count_common_bits(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Count the bits set in both `left[i]` and `right[j]` for each pair of rows."""
    counts = np.zeros(len(i), np.int64)
    batch_size = max(1, _WORDS_AT_ONCE // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[i[batch]] & right[j[batch]]).sum(axis=1)
    return counts


def find_similar_pairs(
    sets: list[np.ndarray], split: int | None, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the unique set pairs with a Jaccard similarity of at least `min_percent` percent.

    If `split` is given, compare `sets[:split]` against `sets[split:]`. Otherwise, consider all pairs.
    """
    signatures = bitmaps(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    leaves = TreeLevel(
        signatures,
        sizes,
        sizes,
        np.bitwise_count(signatures).sum(axis=1, dtype=np.int64),
    )
    # Sort by shared token count, then size, so that siblings are similar and their parent's bounds stay tight.
    order = np.lexsort((sizes, leaves.most_bits))
    left, right = (
        (order, order)
        if split is None
        else (order[order < split], order[order >= split])
    )
    trees = [
        _build_tree(
            TreeLevel(*(column[side] for column in leaves)), max(len(left), len(right))
        )
        for side in (left, right)
    ]
    i = j = np.zeros(1, np.int64)
    for left_level, right_level in zip(*trees):
        i, j = _expand_child_pairs(
            i, j, len(left_level.smallest), len(right_level.smallest)
        )
        if split is None:
            i, j = i[i <= j], j[i <= j]
        i, j = _promising(left_level, i, right_level, j, min_percent)
    is_distinct = left[i] != right[j]
    return left[i][is_distinct], right[j][is_distinct]


def _build_tree(leaves: TreeLevel, capacity: int) -> list[TreeLevel]:
    """Build a tree deep enough for `capacity` leaves and return its levels top-down, excluding the root."""
    levels = [leaves]
    while _FAN_OUT ** len(levels) < capacity:
        child_starts = np.arange(0, len(levels[-1].smallest), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        levels.append(
            TreeLevel(
                *(
                    op.reduceat(column, child_starts)
                    for op, column in zip(reducers, levels[-1])
                )
            )
        )
    return levels[::-1]


def _expand_child_pairs(
    i: np.ndarray, j: np.ndarray, ours: int, theirs: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    i = (i[:, None] * _FAN_OUT + left_offsets).ravel()
    j = (j[:, None] * _FAN_OUT + right_offsets).ravel()
    in_bounds = (i < ours) & (j < theirs)
    return i[in_bounds], j[in_bounds]


def _promising(
    ours: TreeLevel, i: np.ndarray, theirs: TreeLevel, j: np.ndarray, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the node pairs that could contain similar sets, pruning first by size and then by bitmap overlap."""
    min_sizes = ours.smallest[i], theirs.smallest[j]
    # For two leaves, the first bound is exactly the overlap required by the threshold.
    min_overlap = -(-min_percent * sum(min_sizes) // (100 + min_percent))
    min_overlap = np.maximum(
        min_overlap, -(-min_percent * np.maximum(*min_sizes) // 100)
    )
    sizes_compatible = (100 * ours.largest[i] >= min_percent * min_sizes[1]) & (
        100 * theirs.largest[j] >= min_percent * min_sizes[0]
    )
    is_candidate = sizes_compatible & (
        np.minimum(ours.most_bits[i], theirs.most_bits[j]) >= min_overlap
    )
    i, j = i[is_candidate], j[is_candidate]
    has_min_overlap = (
        count_common_bits(ours.bitmaps, i, theirs.bitmaps, j)
        >= min_overlap[is_candidate]
    )
    return i[has_min_overlap], j[has_min_overlap]
