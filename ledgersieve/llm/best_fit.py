"""Vector best-fit-decreasing bin packing of document chunks into sequences.

A chunk of n tokens consumes three resources: n tokens, one document slot, and n * n attention
pairs. It fits in any sequence with enough of all three remaining. The heuristics for choosing among
those sequences follow Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

import math
from dataclasses import dataclass
from enum import StrEnum

import numpy as np

# Each resource is weighted by its load relative to the bottleneck resource, raised to this power.
_SCARCITY_POWER = 8


class Rule(StrEnum):
    """The score that best-fit minimizes, with each resource normalized by its capacity."""

    RESIDUAL_NORM = "norm"
    DOT_PRODUCT = "dot"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence resource limits. Omitted limits default to the maximum ``tokens`` allows."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError(f"every limit must be at least 1: {self}")

    @property
    def limits(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def compute_demands(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Return each chunk's resource demand, capped at the capacity of one sequence."""
    demands = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=-1)
    return np.minimum(demands, capacity.limits)


def compute_scarcity_weights(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Return a weight per resource: 1 for the bottleneck resource, less for the others."""
    loads = compute_demands(lengths, capacity).sum(axis=0) / capacity.limits
    return (loads / loads.max()) ** _SCARCITY_POWER


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: Rule) -> np.ndarray:
    """Return each chunk's sequence index, with sequences numbered in creation order.

    Ties go to the earlier chunk and the earlier sequence. Adding a chunk only tightens a sequence,
    so it remains the best fit for that length until it runs out of capacity. All chunks of the same
    length are therefore assigned in one step.
    """
    limits = capacity.limits
    weights = compute_scarcity_weights(lengths, capacity)
    remaining = np.empty((len(lengths), 3), np.int64)
    num_open = 0
    assignments = []
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    for demand, count in zip(
        compute_demands(unique_lengths, capacity)[::-1], counts[::-1], strict=True
    ):
        candidates = np.flatnonzero(remaining[:num_open, 0] >= demand[0])
        residual = (remaining[candidates] - demand) / limits
        factor = residual if rule == Rule.RESIDUAL_NORM else demand / limits
        candidates = candidates[
            np.argsort((residual * factor * weights).sum(axis=1), kind="stable")
        ]
        slots = (remaining[candidates] // demand).min(axis=1)

        max_slots = (limits // demand).min()
        new_ids = np.arange(
            num_open, num_open + math.ceil(max(count - slots.sum(), 0) / max_slots)
        )
        remaining[new_ids], num_open = limits, num_open + len(new_ids)

        sequences = np.append(candidates, new_ids)
        slots = np.append(slots, np.full(len(new_ids), max_slots))
        num_assigned = np.diff(np.minimum(np.cumsum(slots), count), prepend=0)
        remaining[sequences] -= num_assigned[:, None] * demand
        assignments.append(np.repeat(sequences, num_assigned))
    sequence_ids = np.empty(len(lengths), np.int64)
    sequence_ids[np.argsort(-lengths, kind="stable")] = np.concatenate(assignments)
    return sequence_ids
