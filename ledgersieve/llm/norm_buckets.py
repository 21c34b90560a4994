"""Exact top-k inner product search over sparse integer vectors, with norm-based pruning.

Based on LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Vectors are sorted by norm and split
into buckets. By the Cauchy-Schwarz inequality, a query can skip any bucket whose largest norm is
too small to reach the query's current k-th best score. Within a bucket, coordinate bounds prune
all but a few candidates, and only those are scored exactly. Bounds are doubles with a small
tolerance; the inner products themselves are integers, so the result is exact.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from ledgersieve.llm.ragged import Ragged, ranges

BUCKET_SIZE = 1024

# Approximate number of coordinates per query batch. Limits the size of intermediate arrays.
_GROUP_COORDINATES = 2048
# Comfortably exceeds any floating-point rounding error in the bounds.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors, each stored as distinct coordinates with non-negative integer values."""

    coordinates: Ragged
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.coordinates)

    def norms(self) -> np.ndarray:
        squares = np.square(self.values, dtype=float)
        return np.sqrt(np.bincount(self.coordinates.owners(), squares, len(self)))

    def take(self, rows: np.ndarray) -> "Vectors":
        indices = ranges(self.coordinates.offsets[rows], self.coordinates.sizes[rows])
        coordinates = Ragged(self.coordinates.values[indices.values], indices.offsets)
        return Vectors(coordinates, self.values[indices.values])


class TopKInnerProducts:
    """Track each query's ``k`` largest positive inner products with the vectors seen so far.

    Row ``q`` of ``scores`` and ``ids`` holds the results for query ``q``, sorted by descending
    score, then ascending id, and padded with zero scores. ``work`` counts the pairs that were
    offered, checked against the coordinate bounds, and scored exactly.
    """

    def __init__(self, queries: Vectors, k: int, bucket_size: int = BUCKET_SIZE):
        self._queries = queries
        self._query_norms = queries.norms()
        self._k, self._bucket_size = k, bucket_size
        self.scores = np.zeros((len(queries), k), np.int64)
        self.ids = np.zeros_like(self.scores)
        self.work = Counter()

    def offer(self, ids: np.ndarray, vectors: Vectors) -> None:
        self.work["offered"] += len(vectors) * len(self._queries)
        norms = vectors.norms()
        norm_order = np.argsort(-norms, kind="stable")
        for start in range(0, len(vectors), self._bucket_size):
            rows = norm_order[start : start + self._bucket_size]
            thresholds = np.maximum(self.scores[:, -1], 1)
            active = np.flatnonzero(
                self._query_norms * norms[rows[0]] * _BOUND_TOLERANCE_FACTOR
                >= thresholds
            )
            if not len(active):
                return
            bucket = _Bucket(vectors.take(rows), norms[rows])
            batch_ids = (
                np.cumsum(self._queries.coordinates.sizes[active]) // _GROUP_COORDINATES
            )
            for batch in np.split(active, np.flatnonzero(np.diff(batch_ids)) + 1):
                queries = self._queries.take(batch)
                query_idx, row_idx = bucket.candidates(
                    queries, thresholds[batch], self._k
                )
                self._keep(
                    batch,
                    query_idx,
                    ids[rows[row_idx]],
                    bucket.products(queries.take(query_idx), row_idx),
                )
                self.work.update(
                    bounded=len(batch) * len(rows), multiplied=len(row_idx)
                )

    def _keep(
        self,
        batch: np.ndarray,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge scores into a query batch's top-k lists. ``query_idx`` indexes into ``batch``."""
        local_idx = np.arange(len(batch))
        query_idx = np.append(query_idx, np.repeat(local_idx, self._k))
        ids = np.append(ids, self.ids[batch])
        scores = np.append(scores, self.scores[batch])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], local_idx)[:, None] + np.arange(self._k)
        ]
        self.ids[batch], self.scores[batch] = ids[top_k], scores[top_k]


class _Bucket:
    """Vectors of similar norm, with their entries sorted by coordinate and then by row."""

    def __init__(self, vectors: Vectors, norms: np.ndarray):
        self._size = len(vectors)
        self._squared_norms = np.square(norms) * _BOUND_TOLERANCE_FACTOR
        keys = self._cells(vectors.coordinates.values, vectors.coordinates.owners())
        order = np.argsort(keys)
        self._entries = keys[order]
        self._values = vectors.values[order]
        coordinates = self._entries // self._size
        group_starts = np.flatnonzero(np.diff(coordinates, prepend=-1))
        # Store each coordinate's maximum value at the index of its first entry.
        self._peaks = np.zeros(len(order) + 1, np.int64)
        self._peaks[group_starts] = np.maximum.reduceat(self._values, group_starts)

    def candidates(
        self, queries: Vectors, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs whose inner product may reach the query's threshold.

        A query's minor coordinates are its lowest-contributing ones, whose total stays below the
        threshold even at the bucket's maximum values. Only postings for the other (major)
        coordinates are read. The minor contribution is bounded both by those maximum values and by
        the residual norms of the two vectors.
        """
        coords = queries.coordinates
        query_idx = queries.coordinates.owners()
        starts = np.searchsorted(self._entries, self._cells(coords.values, 0))
        counts = (
            np.searchsorted(self._entries, self._cells(coords.values, self._size))
            - starts
        )
        max_scores = np.where(counts > 0, queries.values * self._peaks[starts], 0)

        order = np.lexsort((max_scores, query_idx))
        cumulative_scores = np.cumsum(max_scores[order])
        cumulative_scores -= coords.spread(
            np.append(0, cumulative_scores)[coords.offsets[:-1]]
        )
        is_minor = cumulative_scores < thresholds[query_idx]
        minor, major = order[is_minor], order[~is_minor]

        postings = ranges(starts[major], counts[major])
        pair_idx = (
            postings.spread(query_idx[major]) * self._size
            + self._entries[postings.values] % self._size
        )
        values = self._values[postings.values].astype(float)
        shape = (len(queries), self._size)

        def sum_by_pair(terms: np.ndarray) -> np.ndarray:
            return np.bincount(pair_idx, terms, shape[0] * shape[1]).reshape(shape)

        def sum_minor_by_query(terms: np.ndarray) -> np.ndarray:
            return np.bincount(query_idx[minor], terms[minor], shape[0])[:, None]

        lower = sum_by_pair(values * postings.spread(queries.values[major]))
        sq_residuals = np.maximum(
            self._squared_norms - sum_by_pair(np.square(values)), 0
        )
        norm_bound = np.sqrt(
            sum_minor_by_query(np.square(queries.values, dtype=float)) * sq_residuals
        )
        upper = (
            lower + np.minimum(sum_minor_by_query(max_scores), norm_bound)
        ) * _BOUND_TOLERANCE_FACTOR
        if self._size >= k:
            thresholds = np.maximum(thresholds, np.partition(lower, -k)[:, -k])
        return np.nonzero((lower > 0) & (upper >= thresholds[:, None]))

    def products(self, queries: Vectors, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with its corresponding row in ``rows``."""
        coords = queries.coordinates
        lookup_keys = self._cells(coords.values, coords.spread(rows))
        indices = np.minimum(
            np.searchsorted(self._entries, lookup_keys), len(self._entries) - 1
        )
        values = np.where(
            self._entries[indices] == lookup_keys, self._values[indices], 0
        )
        return coords.sums(values * queries.values)

    def _cells(self, coordinates: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
        return coordinates.astype(np.int64) * self._size + rows
