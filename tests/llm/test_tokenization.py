"""Test streaming Viterbi tokenization against SentencePiece, and the encode/decode round trip."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from ledgersieve.llm.pieces import START, PieceVocabulary
from ledgersieve.llm.tokenization import Tokenizer
from ledgersieve.llm.viterbi import LatticeWindow
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    create_partitioned_df,
)
from tests.support import values

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "the",
    "ing",
    "a",
    "aa",
    "-",
    "=",
    "1",
    "<s>",
    "<0x41>",
    "\xe9",
]
TEXT_FRAGMENTS += ["\N{GOTHIC LETTER HWAIR}", "日本", "при", "́", "tion", "."]


@pytest.fixture(scope="module")
def bpe() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def to_unigram_model(bpe: bytes) -> bytes:
    """Convert a BPE model to a unigram model with random log-probabilities and no byte pieces."""
    model = model_format.ModelProto.FromString(bpe)
    rng = random.Random(6)
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randrange(64, 1024) / 64
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(spark, bpe, kind):
    rng = random.Random(7)
    model = bpe if kind == "bpe" else to_unigram_model(bpe)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        "ab" * 400,
        " " * 9000,
        "a" * 20_000,
        " ".join(generate_words(rng, 3000)),
    ]
    tokenizer = Tokenizer(model)
    reference = SentencePieceProcessor(model_proto=model)
    docs_df = create_partitioned_df(
        spark, DOCS_SCHEMA, enumerate([*texts, None]), parts=1
    )
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    actual = values(
        encoded_df.withColumn("back", tokenizer.decode("ids")),
        "ids",
        "back",
        by="doc_id",
    )
    expected_ids = reference.encode(texts)
    assert actual == [*zip(expected_ids, reference.decode(expected_ids)), (None, None)]
    assert kind == "unigram" or [decoded for _, decoded in actual[:-1]] == texts


def test_reports_whether_round_trip_is_lossless(spark, bpe):
    texts = ["word " * 300_000, "a\N{LOWER ONE EIGHTH BLOCK}b", "", None]
    is_lossless = Tokenizer(bpe).encode_and_verify("text")["lossless"]
    docs_df = create_partitioned_df(
        spark, DOCS_SCHEMA, enumerate(texts), parts=1
    ).withColumn("lossless", is_lossless)
    assert values(docs_df, "lossless", by="doc_id") == [True, False, True, True]


def test_decode_skips_control_and_invalid_token_ids(spark, bpe):
    hello_ids = SentencePieceProcessor(model_proto=bpe).encode("Hello")
    id_lists = [[1, *hello_ids, 2], [-5, None, *hello_ids, 99_999], [3 + 0xC3], []]
    ids_df = create_partitioned_df(
        spark, "n bigint, ids array<int>", enumerate(id_lists), parts=1
    )
    decoded_df = ids_df.withColumn("text", Tokenizer(bpe).decode("ids"))
    assert values(decoded_df, "text", by="n") == [
        "Hello",
        "Hello",
        "\N{REPLACEMENT CHARACTER}",
        "",
    ]


def test_lattice_window_stays_bounded_on_text_without_spaces(bpe):
    vocab = PieceVocabulary(bpe)
    text = "".join(generate_words(random.Random(8), 600))
    symbols = np.append(START, vocab.symbols(np.array(list(map(ord, text)))))
    selected_pieces = np.full(len(symbols), START)
    window = LatticeWindow(vocab, symbols, np.array([1]), np.array([len(text)]))
    while len(window.starts):
        window.feed(5)
        window.commit(selected_pieces)
        assert len(window.back) <= 3 * vocab.reach
    assert vocab.lengths[selected_pieces].sum() == len(text)
