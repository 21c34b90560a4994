"""Write, merge and score sorted, compressed runs of linked token pairs.

Each link is bit-packed into one integer key. From most to least significant, it holds the low bits
of the B id (the radix), the rest of the B id, the A id, and the document's slot in the spill.
Sorting a spill therefore partitions it by radix and orders each partition by B id first, so all
pairs with the same B id stay contiguous through every merge.

A run has two parts. Its *counts* list each distinct pair with its link count, in pages that a merge
decompresses one at a time. Its *records* break those counts down by document.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

ID_BITS, SLOT_BITS, RADIX_BITS = 23, 16, 5

_PAGE_PAIRS = 1 << 14
_MERGE_PAIRS = 1 << 20


@dataclass(frozen=True)
class PairCounts:
    """Distinct pairs in ascending order, each with its link count."""

    pairs: np.ndarray
    links: np.ndarray

    @classmethod
    def total(cls, parts: Sequence["PairCounts"]) -> "PairCounts":
        """Sum link counts by pair. ``parts`` must not be empty."""
        pairs = np.concatenate([part.pairs for part in parts])
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        link_counts = np.concatenate([part.links for part in parts])[order]
        group_starts = _find_group_starts(pairs)
        return cls(pairs[group_starts], np.add.reduceat(link_counts, group_starts))

    @classmethod
    def from_page(cls, page: bytes) -> "PairCounts":
        pair_deltas, link_counts = _unpack(page, np.int64).reshape(2, -1)
        return cls(np.cumsum(pair_deltas), link_counts)

    @classmethod
    def from_pages(cls, pages: Iterable[bytes]) -> "PairCounts":
        return cls.total([cls.from_page(page) for page in pages])

    def __len__(self) -> int:
        return len(self.pairs)

    def __getitem__(self, part: slice) -> "PairCounts":
        return PairCounts(self.pairs[part], self.links[part])

    def pages(self) -> Iterator[bytes]:
        for start in range(0, len(self), _PAGE_PAIRS):
            page = self[start : start + _PAGE_PAIRS]
            yield _pack(np.append(np.diff(page.pairs, prepend=0), page.links))

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode each pair into its A id and B id."""
        b_ids = _rotate_bits(self.pairs >> ID_BITS, ID_BITS - RADIX_BITS)
        return self.pairs % (1 << ID_BITS), b_ids

    def are_best(self) -> np.ndarray:
        """Return a mask of the pairs with the highest link count for their B id, including ties."""
        group_starts = _find_group_starts(self.pairs >> ID_BITS)
        max_counts = np.maximum.reduceat(self.links, group_starts)
        return self.links == np.repeat(
            max_counts, np.diff(group_starts, append=len(self))
        )


def encode_link_keys(
    a_ids: np.ndarray, b_ids: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Bit-pack each link into an int64 sort key."""
    keys = _rotate_bits(b_ids, RADIX_BITS).astype(np.int64) << ID_BITS
    keys |= a_ids
    keys <<= SLOT_BITS
    keys |= slots
    return keys


def write_runs(links: np.ndarray) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """Sort a spill's links in place and yield (radix, counts, records) for each run."""
    links.sort()
    radix_bounds = np.arange((1 << RADIX_BITS) + 1) << (
        2 * ID_BITS + SLOT_BITS - RADIX_BITS
    )
    for radix, (start, end) in enumerate(
        pairwise(np.searchsorted(links, radix_bounds))
    ):
        if start == end:
            continue
        partition = links[start:end]
        key_starts = _find_group_starts(partition)
        unique_keys = partition[key_starts]
        link_counts = np.diff(key_starts, append=len(partition))
        pairs = unique_keys >> SLOT_BITS
        pair_starts = _find_group_starts(pairs)
        columns = (
            np.diff(pair_starts, append=len(unique_keys)).astype(np.uint32),
            np.diff(unique_keys, prepend=0).astype(np.uint16),
            link_counts.astype(np.uint32),
        )
        counts = PairCounts(
            pairs[pair_starts], np.add.reduceat(link_counts, pair_starts)
        )
        yield radix, list(counts.pages()), [_pack(column) for column in columns]


def merge_counts(runs: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
    """Yield pages of summed counts from a k-way merge that decompresses one page per run at a time.

    Pages come off a heap ordered by first pair, so the counts of all smaller pairs are final.
    """
    run_pages = (map(PairCounts.from_page, run) for run in runs)
    buffer, pairs_since_flush = [], 0
    for page in heapq.merge(*run_pages, key=lambda page: page.pairs[0]):
        if pairs_since_flush >= _MERGE_PAIRS:
            totals = PairCounts.total(buffer)
            num_complete = np.searchsorted(totals.pairs, page.pairs[0])
            yield from totals[:num_complete].pages()
            buffer = [totals[num_complete:]]
            pairs_since_flush = 0
        buffer.append(page)
        pairs_since_flush += len(page)
    if buffer:
        yield from PairCounts.total(buffer).pages()


class Scorer:
    """Score the documents in one radix's runs against its corpus-wide pair counts."""

    def __init__(self, merged_pages: Iterable[bytes]):
        self._totals = PairCounts.from_pages(merged_pages)
        self._are_best = self._totals.are_best()

    def contributions(self, counts: Iterable[bytes], records: Sequence[bytes]) -> bytes:
        """Return each slot's number of best-pair links and the sum of its links' global counts.

        The result is compressed; see ``sum_contributions``.
        """
        indices = np.searchsorted(
            self._totals.pairs, PairCounts.from_pages(counts).pairs
        )
        doc_counts, deltas, link_counts = map(
            _unpack, records, (np.uint32, np.uint16, np.uint32)
        )
        slots = np.cumsum(deltas, dtype=np.uint16).astype(np.intp)
        link_counts = link_counts.astype(np.int64)
        sums = np.zeros((2, slots.max() + 1), np.int64)
        for row, weights in zip(
            sums, (self._are_best[indices], self._totals.links[indices]), strict=True
        ):
            np.add.at(row, slots, link_counts * np.repeat(weights, doc_counts))
        return _pack(sums.ravel())


def sum_contributions(contributions: Iterable[bytes]) -> np.ndarray:
    """Sum both per-slot metrics across the runs of one spill."""
    parts = [_unpack(part, np.int64).reshape(2, -1) for part in contributions]
    sums = np.zeros((2, max(part.shape[1] for part in parts)), np.int64)
    for part in parts:
        sums[:, : part.shape[1]] += part
    return sums


def _rotate_bits(ids: np.ndarray, num_bits: int) -> np.ndarray:
    """Rotate each ``ID_BITS``-wide id right by ``num_bits``."""
    return (ids & ((1 << num_bits) - 1)) << (ID_BITS - num_bits) | ids >> num_bits


def _find_group_starts(ordered: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress with zstd. Shuffling groups the high bytes, nearly all zero."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unpack(frame: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
    return (
        np.stack(list(planes.reshape(np.dtype(kind).itemsize, -1)), axis=1)
        .view(kind)
        .ravel()
    )
