"""Test tokenizer alignment against a brute-force byte range comparison. All texts are synthetic."""

import base64
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgersieve.llm import pair_runs
from ledgersieve.llm.alignment import align_tokenizers
from ledgersieve.llm.encoders import Encoder, tokenizer_file
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    library_encoder,
    generate_words,
    scrambled_texts,
    create_partitioned_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoders():
    options = {"leading_space": True, "plain_specials": True, "by_word": True}
    return [
        Encoder.from_file(tokenizer_file(name), **options) for name in TOKENIZER_FILES
    ]


@cache
def vocabularies():
    ranks = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().split()
    model = SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER_FILES[1]))
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    return [base64.b64decode(entry) for entry in ranks[::2]], pieces


def reference_align(text):
    """Return both tokenizers' IDs, the serialized groups and the ID pairs of overlapping tokens."""
    token_ids = [library_encoder(name, True)(text) for name in TOKENIZER_FILES]
    token_bytes = [
        [vocab[i] for i in ids] for ids, vocab in zip(token_ids, vocabularies())
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return [], [], [], []
    boundaries = [
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    ]
    groups = [
        "|".join(
            ",".join(map(str, ids[index[start] : index[end]]))
            for ids, index in zip(token_ids, boundaries)
        )
        for start, end in pairwise(sorted(boundaries[0].keys() & boundaries[1].keys()))
    ]
    token_at_byte = [
        [n for n, token in enumerate(tokens) for _ in token] for tokens in token_bytes
    ]
    return (
        *token_ids,
        groups,
        [(token_ids[0][i], token_ids[1][j]) for i, j in set(zip(*token_at_byte))],
    )


def reference_alignment_counts(docs):
    aligned = [(doc_id, *reference_align(text)) for doc_id, text in docs]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    documents = []
    for doc_id, a, b, groups, links in aligned:
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        sizes = map(len, (a, b, groups, links))
        documents.append(
            (doc_id, *sizes, n_best, sum(map(counts.get, links)), ";".join(groups))
        )
    return documents, [
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    ]


@pytest.mark.parametrize(("spill_links", "fan_in"), [(1 << 22, 64), (300, 3)])
def test_documents_and_pairs_match_brute_force(
    either_session, encoders, spill_links, fan_in
):
    rng = random.Random(4)
    texts = [" ".join(generate_words(rng, rng.choice([1, 8, 60]))) for _ in range(60)]
    texts += [
        *scrambled_texts(1)[:80],
        *EDGE_CASE_TEXTS,
        "a▁b",
        "Long, caf\xe9 text. " * 40_000,
    ]
    docs = [*enumerate(texts), *[(3, texts[3])] * 40, (None, texts[4])]
    docs_df = with_clashing_columns(
        create_partitioned_df(either_session, DOCS_SCHEMA, docs),
        "groups",
        "spill",
        "radix",
    )
    result = align_tokenizers(
        docs_df, *encoders, spill_links=spill_links, fan_in=fan_in
    )
    expected_documents, expected_pairs = reference_alignment_counts(docs)
    assert_same_rows(collect_rows(result.documents), expected_documents)
    assert_same_rows(collect_rows(result.pairs), expected_pairs)


def test_spill_does_not_exceed_document_capacity(spark, encoders):
    docs_df = spark.range(0, 70_000, 1, 1).selectExpr("id AS doc_id", "'a' AS text")
    result_df = (
        align_tokenizers(docs_df, *encoders)
        .documents.groupBy("n_best", "count_sum")
        .count()
    )
    assert collect_rows(result_df) == [(1, 70_000, 70_000)]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_input_without_tokens_produces_no_pairs(spark, encoders, docs):
    result = align_tokenizers(
        create_partitioned_df(spark, DOCS_SCHEMA, docs), *encoders
    )
    assert sorted(collect_rows(result.documents)) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in docs
    ]
    assert collect_rows(result.pairs) == []


def test_merge_sums_counts_across_runs_with_small_pages(monkeypatch):
    monkeypatch.setattr(pair_runs, "_PAGE_PAIRS", 5)
    monkeypatch.setattr(pair_runs, "_MERGE_PAIRS", 12)
    samples = [
        np.random.default_rng(size).integers(0, 200, size)
        for size in (1, 30, 500, 90, 90)
    ]
    runs = [
        pair_runs.PairCounts(*np.unique(pairs, return_counts=True)).pages()
        for pairs in samples
    ]
    pages = [
        pair_runs.PairCounts.from_page(page) for page in pair_runs.merge_counts(runs)
    ]
    merged = [entry for page in pages for entry in zip(page.pairs, page.links)]
    assert merged == sorted(Counter(np.concatenate(samples)).items())
