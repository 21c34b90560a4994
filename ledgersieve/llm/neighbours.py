"""Exact k-nearest-neighbour search by Euclidean distance, using a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks forms one cell. Within a cell, vectors are quantized, and tiled matrix products
estimate each distance to within the two vectors' quantization errors. Only pairs that these bounds
cannot prune are rescored in double precision, so no true neighbour is missed. The per-cell top-k
lists are then merged with one heap per query.
"""

import heapq
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_groups
from ledgersieve.llm.ragged import Ragged
from ledgersieve.sizing import stage_for_join, slice_rows
from ledgersieve.storage import materialize

_COMPONENTS_PER_SLICE_ROW = 4
_TILE_QUERIES, _TILE_CANDIDATES = 64, 2048
# Maximum dimension at which a dot product of int8 codes is exact in float32.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2
# Allows for rounding error in distances derived from norms and dot products. Relative to the norms.
_ROUNDING_TOLERANCE = 1e-6


class Quantized(NamedTuple):
    """Vectors quantized to ``scale * codes``, with each approximation's squared norm and error."""

    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        codes = np.rint(vectors / max_abs * 127).astype(np.int8)
        decoded = codes * (max_abs / 127)
        sq_norms = (decoded**2).sum(axis=1)
        error = np.linalg.norm(
            vectors - decoded, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms)
        return cls(codes, max_abs[:, 0] / 127, sq_norms, error)

    def part(self, rows: slice) -> "Quantized":
        return Quantized(*(field[rows] for field in self))

    def distance_bounds(self, other: "Quantized") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each true distance, using the triangle inequality."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        sq_distances = self.square[:, None] + other.square
        sq_distances -= dot_products * (2 * self.scale[:, None]) * other.scale
        estimate = np.sqrt(sq_distances.clip(min=0))
        error = self.error[:, None] + other.error
        return estimate - error, estimate + error


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs need vec_id and embedding columns; other columns are ignored. The score is the
    Euclidean distance in double precision, and ties go to the smaller vec_id. A query is compared
    only with vectors of the same dimension and never matches its own id. Rows with a null id are
    dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    vectors_df = materialize(
        _select_valid_vectors(queries, is_query=True).union(
            _select_valid_vectors(candidates, is_query=False)
        )
    )
    max_components = slice_rows(spark) * _COMPONENTS_PER_SLICE_ROW

    def count_blocks(num_rows: Column, target_blocks: int) -> Column:
        required = F.ceil(
            num_rows
            / F.greatest(max_components / F.col("length"), F.lit(_TILE_QUERIES))
        )
        return F.greatest(
            required, F.least(F.ceil(num_rows / _TILE_CANDIDATES), F.lit(target_blocks))
        )

    parallelism = spark.sparkContext.defaultParallelism
    block_counts_df = vectors_df.groupBy("length").agg(
        count_blocks(F.count_if("is_query"), 1).alias("query_blocks"),
        count_blocks(F.count_if(~F.col("is_query")), 4 * parallelism).alias(
            "candidate_blocks"
        ),
    )
    cells_expr = """IF(is_query,
        transform(sequence(0L, candidate_blocks - 1),
            other -> pmod(xxhash64(vec_id), query_blocks) * candidate_blocks + other),
        transform(sequence(0L, query_blocks - 1),
            other -> other * candidate_blocks + pmod(xxhash64(vec_id), candidate_blocks)))"""
    replicated_df = vectors_df.join(
        stage_for_join(
            block_counts_df.where("query_blocks > 0 AND candidate_blocks > 0")
        ),
        "length",
    ).selectExpr(
        "length", f"explode({cells_expr}) AS cell", "is_query", "vec_id", "embedding"
    )

    def search_top_k(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k)

    def merge_top_k(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_by_heap(batch, offsets, k)

    cell_top_k_df = replicated_df.groupBy("length", "cell").applyInArrow(
        search_top_k, "query_id bigint, scores array<double>, ids array<bigint>"
    )
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    return map_groups(cell_top_k_df, "query_id", merge_top_k, schema)


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .where(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumns({"length": F.size("embedding"), "is_query": F.lit(is_query)})
    )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates within a cell, by ascending distance."""
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    vectors = cell["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(ids), -1)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    int8_queries = Quantized.of(queries)
    int8_candidates = Quantized.of(candidates)

    # Each heap holds a query's current top k as (-score, -id), so the worst match is at the root.
    heaps = [[] for _ in query_ids]
    for query_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(query_start, query_start + _TILE_QUERIES)
        for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            lower, upper = int8_queries.part(rows).distance_bounds(
                int8_candidates.part(columns)
            )
            is_self = query_ids[rows, None] == candidate_ids[columns]
            upper[is_self] = np.inf
            cutoff = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps[rows]]
            )
            if upper.shape[1] >= k:
                cutoff = np.fmin(cutoff, np.partition(upper, k - 1, axis=1)[:, k - 1])
            needs_rescoring = ~(is_self | (lower > cutoff[:, None]))
            for row in np.flatnonzero(needs_rescoring.any(axis=1)):
                shortlist = candidate_start + np.flatnonzero(needs_rescoring[row])
                query_idx = query_start + row
                _update_top_k(
                    heaps[query_idx],
                    queries[query_idx],
                    candidates[shortlist],
                    candidate_ids[shortlist],
                    k,
                )

    top_k = [sorted(heap, reverse=True) for heap in heaps]
    scores = pa.array(
        [[-score for score, _ in hits] for hits in top_k], pa.list_(pa.float64())
    )
    top_k_ids = pa.array(
        [[-vec_id for _, vec_id in hits] for hits in top_k], pa.list_(pa.int64())
    )
    return pa.table({"query_id": query_ids, "scores": scores, "ids": top_k_ids})


def _update_top_k(
    heap: list, query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Compute exact distances, summing squares left to right, and update the top-k heap."""
    scores = np.sqrt(((vectors - query) ** 2).cumsum(axis=1)[:, -1])
    nearest = np.lexsort((ids, scores))[:k]
    for score, vec_id in zip(scores[nearest].tolist(), ids[nearest].tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(
            heap, (-score, -vec_id)
        )


def _merge_by_heap(
    batch: pa.RecordBatch, offsets: np.ndarray, k: int
) -> pa.RecordBatch:
    """Merge each query's sorted per-cell results into its global top ``k``."""
    scores = Ragged.of(batch["scores"])
    ids = Ragged.of(batch["ids"])
    merged = []
    for start, end in pairwise(offsets.tolist()):
        cell_results = (
            zip(scores[row].tolist(), ids[row].tolist()) for row in range(start, end)
        )
        query_id = batch["query_id"][start].as_py()
        for rank, (score, vec_id) in enumerate(
            islice(heapq.merge(*cell_results), k), start=1
        ):
            merged.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            )
    column_types = {
        "query_id": "int64",
        "rank": "int32",
        "vec_id": "int64",
        "score": "double",
    }
    return pa.RecordBatch.from_pylist(merged, pa.schema(column_types))
