"""Test sequence packing against a piece-by-piece best-fit reference, using synthetic texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgersieve.llm.best_fit import (
    Capacity,
    Rule,
    best_fit,
    compute_demands,
    compute_scarcity_weights,
)
from ledgersieve.llm.encoders import Encoder, tokenizer_file
from ledgersieve.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    library_encoder,
    generate_words,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

CAPACITIES = [
    Capacity(64),
    Capacity(64, documents=4),
    Capacity(64, documents=7, attention=1300),
]


def reference_pack(lengths, capacity, rule):
    limits = capacity.limits
    weights = compute_scarcity_weights(lengths, capacity)
    remaining, assignments = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[i], 1, lengths[i] ** 2])
        candidates = []
        for sequence_id, available in enumerate(remaining):
            if (available >= demand).all():
                residual = (available - demand) / limits
                factor = residual if rule is Rule.RESIDUAL_NORM else demand / limits
                candidates.append(((residual * factor * weights).sum(), sequence_id))
        if not candidates:
            remaining.append(limits.copy())
        _, assignments[i] = min(candidates, default=(0, len(remaining) - 1))
        remaining[assignments[i]] -= demand
    return [assignments[i] for i in range(len(lengths))]


def generate_lengths(count, max_length, seed=0):
    samples = np.random.default_rng(seed).lognormal(np.log(max_length / 5), 0.9, count)
    return np.clip(samples.astype(np.int64), 1, max_length)


@pytest.mark.parametrize("rule", Rule)
@pytest.mark.parametrize("capacity", CAPACITIES)
def test_batched_best_fit_matches_sequential_reference(capacity, rule):
    lengths = generate_lengths(500, capacity.longest_piece)
    assignments = best_fit(lengths, capacity, rule)
    assert assignments.tolist() == reference_pack(lengths, capacity, rule)
    for demands, limit in zip(compute_demands(lengths, capacity).T, capacity.limits):
        assert np.bincount(assignments, demands).max() <= limit


def test_scarce_resource_determines_placement():
    lengths = np.array([9, 6, 6, 2])
    assert best_fit(lengths, Capacity(14), Rule.RESIDUAL_NORM).tolist() == [0, 1, 1, 1]
    attention_limited = Capacity(40, attention=90)
    assert best_fit(lengths, attention_limited, Rule.RESIDUAL_NORM).tolist() == [
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("capacity", CAPACITIES[::2])
def test_packed_sequences_preserve_document_tokens(either_session, capacity):
    rng = random.Random(2)
    tokenizer_name = "word_bpe_49k.json"
    texts = [
        " ".join(generate_words(rng, rng.choice([1, 4, 9, 30]))) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "Long text. " * 4000,
        "<|endoftext|> spelled",
    ]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs_df = with_clashing_columns(
        create_partitioned_df(either_session, DOCS_SCHEMA, docs),
        "piece",
        "length",
        "ids",
    )
    encoder = Encoder.from_file(tokenizer_file(tokenizer_name), by_word=True)
    pieces_df = split_into_pieces(docs_df, encoder, capacity, end_id=1)
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df, "offset", "size"), capacity, pool_size=60
    )

    expected, max_length = [], capacity.longest_piece
    for doc_id, text in docs:
        ids = np.array([*library_encoder(tokenizer_name)(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                    "clash",
                )
            )
    rows = collect_rows(packed_df)
    assert_same_rows([row[:-2] for row in rows], expected)

    sequences = defaultdict(bytes)
    for *_, ids, _, sequence_id, offset in sorted(rows, key=lambda row: row[-2:]):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assembled = collect_rows(assemble_sequences(packed_df))
    assert {row[0]: row[1] for row in assembled} == sequences
    for *_, lengths in assembled:
        usage = [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
        assert (usage <= capacity.limits).all()


def test_small_pools_pack_within_one_percent_of_optimal(spark):
    lengths = generate_lengths(6000, 256).tolist() + [40] * 3000
    pieces_df = create_partitioned_df(
        spark, "length bigint", [(length,) for length in lengths]
    )
    packed_df = pack_pieces(pieces_df, Capacity(256), pool_size=500)
    assert (
        packed_df.select("sequence_id").distinct().count() <= sum(lengths) / 256 * 1.01
    )


def test_packing_depends_only_on_rows_and_seed(spark, tight):
    rows = [
        *enumerate(generate_lengths(900, 64).tolist()),
        *[(None, 9)] * 450,
        (9, None),
    ]

    def run_packing(session, input_rows, num_partitions, seed=0):
        pieces_df = create_partitioned_df(
            session, "doc_id bigint, length bigint", input_rows
        ).repartition(num_partitions)
        tagged_df = pieces_df.selectExpr("*", "map('any', 'type') AS tags")
        return set(
            collect_rows(
                pack_pieces(tagged_df, Capacity(64), pool_size=99, seed=seed).drop(
                    "tags"
                )
            )
        )

    baseline = run_packing(spark, rows, 1)
    reseeded = run_packing(spark, rows, 1, seed=1)
    assert len(baseline) == len(rows) and baseline == run_packing(tight, rows[::-1], 7)
    layouts = [
        {(length or 1, *placement) for _, length, *placement in result}
        for result in (baseline, reseeded)
    ]
    assert reseeded != baseline and layouts[0] == layouts[1]


def test_each_pool_receives_complementary_lengths(spark):
    lengths = [(length,) for length in range(1, 100) if length != 50] * 20
    packed_df = pack_pieces(
        create_partitioned_df(spark, "length int", lengths), Capacity(100), pool_size=98
    )
    assert packed_df.where("offset = 0").count() == 49 * 20


def test_repacks_trailing_sequences_across_pools(spark):
    pieces_df = create_partitioned_df(spark, "length int", [(10,)] * 90 + [(1,)] * 10)
    assert (
        pack_pieces(pieces_df, Capacity(10), pool_size=20).where("offset = 0").count()
        == 91
    )


def test_handles_invalid_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        create_partitioned_df(spark, "length int", [(None,), (0,), (99,)]), Capacity(8)
    )
    assert_same_rows(
        collect_rows(packed_df.select("length", "offset")), [(None, 0), (0, 1), (99, 0)]
    )
    encoder = Encoder.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces_df = split_into_pieces(
        create_partitioned_df(spark, DOCS_SCHEMA, []), encoder, Capacity(8), end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces_df, Capacity(8))).count() == 0
