"""Test ranked search against brute-force BM25 scoring, using synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgersieve.llm.norm_buckets import TopKInnerProducts, Vectors
from ledgersieve.llm.ragged import Ragged, sizes_to_offsets
from ledgersieve.llm.search import Bm25, search
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    matches = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in matches]


def brute_force_bm25(docs, items, k, k1=12, b=25):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_document(counts, query_terms):
        length_norm = 100 - b + b * counts.total() * num_docs // total_length
        idf_weights = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query_terms
        ]
        tf_weights = [
            10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm)
            for t in query_terms
        ]
        return math.sumprod(idf_weights, tf_weights)

    rows = []
    for item_id, text in set(items):
        scored = [
            (-score_document(counts, terms(text)), i)
            for i, counts in doc_term_counts
            if i is not None
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_k
            if neg_score
        ]
    return rows


def to_sparse_vectors(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(matrix)))
    return Vectors(Ragged(columns, offsets), matrix[rows, columns])


@pytest.mark.parametrize(("k", "bucket_size"), [(1, 7), (5, 32), (40, 16)])
def test_pruned_top_k_inner_products_match_brute_force(k, bucket_size):
    rng = np.random.default_rng(k)
    scales = rng.choice([1, 30, 10**9], (600, 1), p=[0.4, 0.3, 0.3])
    vectors = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.3) * scales
    vectors[100:160] = vectors[np.argmax(vectors.sum(axis=1))]
    queries = rng.integers(1, 4, (25, 33)) * (rng.random((25, 33)) < 0.2)
    queries[3], ids = 0, rng.permutation(600) - 300

    top_k = TopKInnerProducts(to_sparse_vectors(queries), k, bucket_size)
    for batch in np.array_split(np.arange(600), 2):
        top_k.offer(ids[batch], to_sparse_vectors(vectors[batch]))
    for products, scores, actual_ids in zip(
        queries[:, :30] @ vectors.T, top_k.scores, top_k.ids
    ):
        expected = sorted(
            (-product, i) for product, i in zip(products, ids) if product
        )[:k]
        assert [
            (-score, i) for score, i in zip(scores, actual_ids) if score
        ] == expected
    assert top_k.work["bounded"] < top_k.work["offered"] * 0.7
    assert top_k.work["multiplied"] < top_k.work["bounded"] * 0.7


@pytest.mark.parametrize(("block_bytes", "k1", "b"), [(1 << 20, 12, 25), (400, 9, 75)])
def test_rankings_match_brute_force(either_session, block_bytes, k1, b):
    rng = random.Random(5)
    texts = [
        " ".join(generate_words(rng, rng.choice([3, 20, 200]))) + " The"
        for _ in range(150)
    ]
    texts += (
        [texts[0]] * 30
        + EDGE_CASE_TEXTS
        + ["Ba-DE_fi, " * 50_000, "\xc9t\xe9 \xe9T\xe9 a1"]
    )
    docs = [*enumerate(texts, start=-9), (7, texts[16]), (None, texts[0])]
    queries = [" ".join(generate_words(rng, 12)) for _ in range(8)]
    queries += [texts[0][:90], "the THE", "\xe9t\xe9"]
    items = [
        *enumerate([*queries, *EDGE_CASE_TEXTS, "unheard"]),
        (0, queries[0]),
        (1, "ba"),
        (None, "de"),
    ]
    result_df = search(
        with_clashing_columns(
            create_partitioned_df(either_session, DOCS_SCHEMA, docs),
            "length",
            "score",
            "query",
        ),
        with_clashing_columns(
            create_partitioned_df(either_session, ITEMS_SCHEMA, items),
            "id",
            "block",
            "doc_id",
        ),
        6,
        Bm25(k1, b),
        block_bytes=block_bytes,
    )
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), brute_force_bm25(docs, items, 6, k1, b))


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?!")]),
    ],
)
def test_returns_no_rows_without_searchable_terms(spark, docs, items):
    result_df = search(
        create_partitioned_df(spark, DOCS_SCHEMA, docs),
        create_partitioned_df(spark, ITEMS_SCHEMA, items),
    )
    assert (result_df.columns, collect_rows(result_df)) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
