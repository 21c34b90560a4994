"""Test the nearest-neighbour block join against brute-force pairwise distances."""

import math

import numpy as np

from ledgersieve.llm.neighbours import Quantized, nearest_neighbours
from tests.llm.support import create_partitioned_df, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [math.nan] * 8,
    [1.0] * 7 + [math.inf],
]


def test_bounds_contain_true_distance_at_any_scale():
    rng = np.random.default_rng(1)
    vectors = rng.standard_cauchy((200, 24)) * 10.0 ** rng.integers(-20, 20, (200, 1))
    vectors[100:] = vectors[:100] * (1 + rng.normal(0, 1e-9, (100, 24)))
    lower, upper = Quantized.of(vectors).distance_bounds(Quantized.of(vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert ((lower <= distances) & (distances <= upper)).all()


def test_neighbours_match_brute_force(either_session):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2500, 8)).astype(np.float32)
    points[::3] = points[0]
    points[1::10] *= 1000
    valid_vectors = dict(enumerate(points.tolist(), start=-100)) | {
        5000: [1.0, 2.0],
        5001: [1.0, 5.0],
    }
    rows = [
        *valid_vectors.items(),
        *enumerate(INVALID_EMBEDDINGS, 6000),
        (None, [1.0] * 8),
        (0, valid_vectors[0]),
    ]
    vectors_df = with_clashing_columns(
        create_partitioned_df(either_session, VECTORS_SCHEMA, rows), "score", "length"
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 25 = 0 OR vec_id > 5999"), vectors_df
    )

    expected = []
    for query_id, query in valid_vectors.items():
        if query_id % 25 == 0:
            candidates = (
                (i, v)
                for i, v in valid_vectors.items()
                if i != query_id and len(v) == len(query)
            )
            nearest = sorted((math.dist(query, vector), i) for i, vector in candidates)[
                :10
            ]
            expected += [
                (query_id, rank, i, d) for rank, (d, i) in enumerate(nearest, start=1)
            ]
    assert_same_rows(collect_rows(result_df), expected)
