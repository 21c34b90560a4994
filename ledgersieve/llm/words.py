"""Vectorized tokenization and shingling of texts into 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgersieve.llm.ragged import Ragged, sizes_to_offsets, ranges

_SPACE = ord(" ")
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


# Words are delimited by ASCII whitespace.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes for each text, with each word's byte range in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def encode_texts(texts: pa.Array) -> Ragged:
    """Encode each text as UTF-8 with a trailing newline. Nulls are treated as empty strings."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    return Ragged(
        joined, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    )


def tokenize_and_hash(texts: Ragged, translation_table: bytes) -> TokenizedTexts:
    """Split the output of ``encode_texts`` into words and hash each word."""
    normalized = texts.values.tobytes().translate(translation_table) + b" " * 8
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))

    def hash_chunk(pos: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - bytes_left, 0) * 8).view(np.uint64)
        return mix64(
            (uint64_view[pos] << excess_bits)
            + bytes_left.view(np.uint64) * GOLDEN_RATIO
        )

    lengths = ends - starts
    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = ranges(1, (lengths[long_words] - 1) // 8)
    word_idx = extra_chunks.spread(long_words)
    offset = extra_chunks.values * 8
    np.add.at(
        hashes,
        word_idx,
        hash_chunk(starts[word_idx] + offset, lengths[word_idx] - offset),
    )
    return TokenizedTexts(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def tokenize_to_bytes(texts: pa.Array, translation_table: bytes) -> pa.LargeListArray:
    """Return each text's words as byte strings, for callers that cannot risk hash collisions."""
    encoded = encode_texts(texts)
    normalized = encoded.values.tobytes().translate(translation_table)
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = Ragged(word_bytes, sizes_to_offsets(bounds[1::2] - bounds[::2])).to_binary()
    return pa.LargeListArray.from_arrays(
        np.searchsorted(bounds[::2], encoded.offsets), words
    )


def shingles(words: Ragged, width: int, *, short_whole: bool = False) -> Ragged:
    """Hash every shingle (n-gram) of ``width`` words, in text order.

    With ``short_whole``, a non-empty text shorter than ``width`` words yields a single shingle.
    """
    num_words = len(words.values)
    words_left = words.spread(words.offsets[1:]) - np.arange(num_words)
    hashes = words.values.view(np.uint64).copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO
        next_words = words.values[step:].view(np.uint64)
        np.add(
            hashes[:-step],
            next_words,
            out=hashes[:-step],
            where=words_left[:-step] > step,
        )
    is_shingle_start = words_left >= width
    if short_whole:
        is_shingle_start[words.offsets[:-1][words.sizes > 0]] = True
    return Ragged(mix64(hashes), words.offsets).where(is_shingle_start)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Tokenize on whitespace and return each text's distinct shingle hashes in ascending order."""
    hashes = shingles(
        tokenize_and_hash(encode_texts(texts), WHITESPACE_TRANSLATION).hashes,
        width,
        short_whole=True,
    )
    for text_idx in range(len(hashes)):
        hashes[text_idx].sort()
    is_first_occurrence = np.diff(hashes.values, prepend=0) != 0
    is_first_occurrence[hashes.offsets[:-1][hashes.sizes > 0]] = True
    return hashes.where(is_first_occurrence)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)
