"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgersieve.llm import jaccard
from ledgersieve.llm.blocking import Similarity
from ledgersieve.llm.components import EDGE_SCHEMA, connected_components
from ledgersieve.llm.count_tree import (
    NUM_GROUPS,
    count_vectors,
    is_similar,
    iter_candidate_pairs,
)
from ledgersieve.llm.jaccard import drop_near_duplicates, jaccard_join
from ledgersieve.llm.words import build_shingle_sets
from ledgersieve.sizing import SLICE_ROWS_SETTING
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[i : i + shingle_size]) for i in starts)


def find_connected_components(nodes, edges) -> dict:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component.items()}


def brute_force_near_duplicates(docs, similarity: Similarity) -> tuple[list, list]:
    """Return the expected rows for ``components`` and ``pairs``."""
    sets = {
        doc_id: shingle_set(text, similarity.words) for doc_id, text in sorted(docs)
    }
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    edges = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(min_id_by_set.values()), 2)
        if 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    ]
    component = find_connected_components(sets, (edge[:2] for edge in edges))
    canonical_ids = {
        doc_id: min_id_by_set.get(shingles, doc_id) for doc_id, shingles in sets.items()
    }
    return [
        (i, len(sets[i]), component[canonical_ids[i]], canonical_ids[i])
        for i, _ in docs
    ], edges


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = generate_words(rng, rng.randint(0, 2))
    return words


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate texts for near-duplicate detection.

    Includes a cluster near the similarity threshold, a chain of cumulative edits, exact
    duplicates, texts sharing a passage, and edge cases.
    """
    base, chained, passage, long = (
        generate_words(rng, n) for n in (100, 90, 40, 30_000)
    )
    texts = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(60)]
    texts += [chained := apply_random_edits(rng, chained, 1) for _ in range(15)]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(25)]
    texts += [
        long,
        apply_random_edits(rng, long, 200),
        long[:20_000],
        base[:20],
        base[:23],
        base[:24],
    ]
    short = ["a b", "A\tB ", "a b c", "b a", "a b c d", "a a a a a a a a", "a a a a a"]
    return [*map(" ".join, texts), *short, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("session_name", "similarity"),
    [("spark", Similarity(5, 80)), ("tight", Similarity(4, 85))],
)
def test_components_and_pairs_match_brute_force(request, session_name, similarity):
    rng = random.Random(similarity.words)
    texts = generate_near_duplicates(rng)
    docs = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    docs += docs[:3]
    docs_df = create_partitioned_df(
        request.getfixturevalue(session_name), DOCS_SCHEMA, [*docs, (None, texts[0])]
    )
    result = jaccard_join(
        with_clashing_columns(docs_df, "component_id", "counts"), similarity
    )
    expected_components, expected_pairs = brute_force_near_duplicates(docs, similarity)
    null_id_row = (None, len(shingle_set(texts[0], similarity.words)), None, None)
    assert_same_rows(
        collect_rows(result.components()), [*expected_components, null_id_row]
    )
    assert_same_rows(collect_rows(result.pairs()), expected_pairs)
    assert len(expected_pairs) > 100


def test_skips_tiling_between_nearby_clusters_without_losing_edges(spark, monkeypatch):
    session = spark.newSession()
    replicated_counts = []
    original_cells_between = jaccard._cells_between
    session.conf.set(SLICE_ROWS_SETTING, "5000")

    def spy(*args):
        replicated_counts.append(original_cells_between(*args).count())
        return original_cells_between(*args)

    def make_variant(shift: int, suffix: str) -> str:
        return " ".join([*(f"w{i}" for i in range(shift, shift + 100)), suffix])

    # Adjacent clusters are about 80% similar. One pair of outliers connects the last two.
    texts = [
        make_variant(shift, f"x{shift}-{i}")
        for shift in (0, 10, 20)
        for i in range(150)
    ]
    docs = list(
        enumerate([*texts, make_variant(12, "left"), make_variant(18, "right")])
    )
    monkeypatch.setattr(jaccard, "_cells_between", spy)
    actual = collect_rows(
        jaccard_join(
            create_partitioned_df(session, DOCS_SCHEMA, docs), Similarity(4, 85)
        ).components()
    )
    assert_same_rows(actual, brute_force_near_duplicates(docs, Similarity(4, 85))[0])
    assert {row[2] for row in actual} == {0, 150}
    assert sum(replicated_counts) <= 2 * len(docs)


def test_deduplication_keeps_one_row_per_group_with_all_columns(either_session):
    words = generate_words(random.Random(1), 200)
    text = " ".join(words)
    near_duplicate = " ".join(words[3:])
    other = " ".join(words[100:])
    docs = [
        ("a", 5, text),
        ("b", 2, near_duplicate),
        ("b", 2, near_duplicate),
        ("c", 9, other),
        ("d", 3, None),
    ]
    docs += [("e", 4, None), ("f", None, text)]
    deduplicated_df = drop_near_duplicates(
        create_partitioned_df(either_session, f"rows string, {DOCS_SCHEMA}", docs)
    )
    assert_same_rows(collect_rows(deduplicated_df), docs[2:])


def test_count_tree_yields_exactly_the_pairs_whose_upper_bound_meets_threshold():
    texts = [
        text
        for text in generate_near_duplicates(random.Random(2))
        if text and text.strip()
    ]
    counts = count_vectors(build_shingle_sets(pa.array(texts), 4)).values.reshape(
        -1, NUM_GROUPS
    )
    candidates = iter_candidate_pairs(counts, 85, np.arange(len(counts)))
    actual = [
        (min(row, other), max(row, other))
        for row, others in candidates
        for other in others
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(len(counts)), 2)
        if is_similar(np.minimum(counts[a], counts[b]).sum(), counts[[a, b]].sum(), 85)
    ]
    assert sorted(actual) == expected


def test_connected_components_handles_graph_too_large_for_one_task(tight):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(create_partitioned_df(tight, EDGE_SCHEMA, edges))
    )
    assert sorted(actual) == sorted(expected.items())
