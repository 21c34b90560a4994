"""An R-tree self-join over count vectors that finds candidate pairs of similar sets.

A set's count vector is a histogram of its elements over a fixed number of hash buckets. Two sets
share at most the smaller count in each bucket, so the sum of the element-wise minima bounds their
overlap. The same bound on the upper corners of two bounding boxes holds for all points inside them.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np

from ledgersieve.llm.ragged import Ragged

NUM_GROUPS = 128

_LEAF_SIZE = 64
_FAN_OUT = 4


def count_vectors(sets: Ragged) -> Ragged:
    """Return the count vector of each set of hashes."""
    flat_indices = sets.owners() * NUM_GROUPS + (sets.values & (NUM_GROUPS - 1))
    counts = np.bincount(flat_indices, minlength=len(sets) * NUM_GROUPS).astype(
        np.int32
    )
    return Ragged(counts, np.arange(len(sets) + 1) * NUM_GROUPS)


def is_similar(overlap: np.ndarray, size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``percent``, given the sum of the set sizes."""
    return 100 * overlap >= percent * (size_sum - overlap)


class _Node:
    """An R-tree node and its bounding box, bulk-loaded by splitting along the widest axis."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        node_points = points[rows]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.children = []
        if len(rows) > _LEAF_SIZE:
            order = np.argsort(
                node_points[:, np.argmax(self.high - self.low)], kind="stable"
            )
            self.children = [
                _Node(points, part) for part in np.array_split(rows[order], _FAN_OUT)
            ]

    def may_link(self, other: "_Node", percent: int) -> bool:
        """Check whether any pair across the two nodes may be similar. The last axis is set size."""
        min_high = np.minimum(self.high, other.high)
        max_overlap = min(min_high[:-1].sum(), min_high[-1])
        gaps = np.maximum(self.low, other.low) - min_high
        min_difference = max(
            gaps[:-1].clip(min=0).sum(), self.low[-1] + other.low[-1] - 2 * max_overlap
        )
        return is_similar(max_overlap, 2 * max_overlap + min_difference, percent)


def iter_candidate_pairs(
    counts: np.ndarray, percent: int, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, candidates) batches whose similarity upper bound meets the threshold.

    Each pair is yielded once, and rows with equal labels are not compared. The caller may merge
    labels between yields, which resolves a large cluster without comparing most of its pairs.
    """
    sizes = counts.sum(axis=1, dtype=np.int64)
    root = _Node(np.column_stack([counts, sizes]), np.arange(len(counts)))
    # No sum of minima exceeds a set's size, so the narrowest type that holds the sizes is enough.
    counts = counts.astype(np.min_scalar_type(sizes.max()))
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        left_labels = labels[left.rows]
        right_labels = labels[right.rows]
        if (left_labels == left_labels[0]).all() and (
            right_labels == left_labels[0]
        ).all():
            continue
        if left is right and left.children:
            stack.extend(combinations_with_replacement(left.children, 2))
        elif left is not right and not left.may_link(right, percent):
            continue
        elif left.children or right.children:
            stack.extend(product(left.children or [left], right.children or [right]))
        else:
            minima = np.minimum(counts[left.rows, None], counts[right.rows])
            max_overlap = np.einsum("ijk->ij", minima).astype(np.int64)
            is_candidate = is_similar(
                max_overlap, sizes[left.rows, None] + sizes[right.rows], percent
            )
            is_candidate &= left_labels[:, None] != right_labels
            if left is right:
                is_candidate &= left.rows[:, None] < right.rows
            for i in np.flatnonzero(is_candidate.any(axis=1)):
                row = left.rows[i]
                candidates = right.rows[is_candidate[i]]
                candidates = candidates[labels[candidates] != labels[row]]
                if len(candidates):
                    yield row, candidates
