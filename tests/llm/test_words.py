"""Test that word and shingle hashes are equal if and only if the underlying words are equal."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    shingles,
    tokenize_and_hash,
    encode_texts,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "abcdefgh",
    "\xe9",
    "\xc9",
    "\0",
    " ",
    "\n",
    "\xa0",
    "_",
    ".",
    "7",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)
PATTERNS = {
    WHITESPACE_TRANSLATION: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TRANSLATION: rb"[0-9a-z\x80-\xff]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_hashes_map_one_to_one_to_shingles(texts, translation, shingle_size):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    shingle_hashes = shingles(
        tokenize_and_hash(encode_texts(sliced), translation).hashes, shingle_size
    )
    pairs = set()
    for i, text in enumerate(texts):
        words = re.findall(PATTERNS[translation], (text or "").encode().lower())
        expected_shingles = list(
            zip(*(words[offset:] for offset in range(shingle_size)))
        )
        pairs |= set(zip(shingle_hashes[i].tolist(), expected_shingles, strict=True))
    assert len(pairs) == len(dict(pairs)) == len({shingle for _, shingle in pairs})
