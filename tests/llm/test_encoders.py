"""Test that word-by-word encoding matches the tokenizer libraries' whole-text token IDs."""

import pyarrow as pa
import pytest

from ledgersieve.llm import word_cache
from ledgersieve.llm.encoders import Encoder, tokenizer_file
from ledgersieve.llm.ragged import Ragged
from tests.llm.support import EDGE_CASE_TEXTS, library_encoder, scrambled_texts


@pytest.mark.parametrize("by_word", [False, True])
@pytest.mark.parametrize(
    ("name", "spaced"),
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
        ("piece_bpe_32k.model", True),
    ],
)
def test_token_ids_match_tokenizer_library(name, spaced, by_word, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 1500)
    options = {"leading_space": spaced, "plain_specials": spaced, "by_word": by_word}
    encoder = Encoder.from_file(tokenizer_file(name), **options)
    reference_encode = library_encoder(name, spaced)
    for texts in (*map(scrambled_texts, range(4)), EDGE_CASE_TEXTS, [None], []):
        ids = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [ids[i].tolist() for i in range(len(ids))] == list(
            map(reference_encode, texts)
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_vocabulary_tokens_do_not_cross_word_boundaries(name):
    tokens = Ragged.of_bytes(Encoder.from_file(tokenizer_file(name)).token_bytes)
    assert word_cache.find_word_offsets(tokens).tolist() == tokens.offsets.tolist()


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="set TOKENIZER_DIR"):
        tokenizer_file("any.json")
