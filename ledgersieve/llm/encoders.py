"""Executor-side tokenization with the ``tokenizers`` and ``sentencepiece`` libraries."""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersieve.llm.ragged import Ragged, sizes_to_offsets
from ledgersieve.llm.word_cache import PIECE_SPACE, WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The standard dtype for ids in token files.
ID_TYPE = np.dtype("<u4")


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if not (directory := os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized to the executors with each task. It adds no BOS or EOS ids.

    ``leading_space`` prepends a space to every text, replacing SentencePiece's dummy prefix.
    ``plain_specials`` treats special tokens in the input as ordinary text, which SentencePiece
    always does.

    ``by_word`` assumes that no token spans a word and the whitespace or punctuation after it. This
    holds for byte-level and word-level BPE and for SentencePiece models that preserve whitespace.
    Each distinct word is then encoded once, which gives the same ids many times faster.
    """

    model: bytes = field(repr=False)
    leading_space: bool = False
    plain_specials: bool = False
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, **options: bool) -> "Encoder":
        """Load a ``tokenizers`` JSON file or a SentencePiece model."""
        return cls(Path(path).read_bytes(), **options)

    @property
    def token_bytes(self) -> pa.Array:
        """The byte sequence for each token id."""
        return _load_tokenizer(self).token_bytes

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Return the tokenizer input for each text. Null or empty texts yield empty bytes."""
        content = texts.cast(pa.large_binary()).fill_null(b"")
        if not self.leading_space:
            return content
        prefixed = pc.binary_replace_slice(content, 0, 0, b" ")
        return pc.if_else(pc.equal(pc.binary_length(content), 0), content, prefixed)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without truncation."""
        return (
            _get_word_cache(self) if self.by_word else _load_tokenizer(self)
        ).encode(self.prepared(texts))


class _JsonTokenizer:
    def __init__(self, encoder: Encoder):
        from tokenizers import Tokenizer

        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(encoder.model)
        self._tokenizer.encode_special_tokens = encoder.plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalizer = self._tokenizer.normalizer
        self.folds = bool(normalizer) and normalizer.normalize_str("a\nAb") == "a ab"

    def encode(self, texts: pa.Array) -> Ragged:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return _to_ragged([encoding.ids for encoding in encodings])

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Bytes per token. Byte-level BPE keeps printable bytes and maps the rest to U+0100 up."""
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        tokens = (self._tokenizer.id_to_token(i) or "" for i in range(vocab_size))
        decoded = (
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        )
        return pa.array(decoded, pa.large_binary())


class _SentencePieceTokenizer:
    def __init__(self, encoder: Encoder):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(encoder.model)
        model.normalizer_spec.add_dummy_prefix = False
        self._processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.folds = False

    def encode(self, texts: pa.Array) -> Ragged:
        id_lists = (
            self._processor.encode(texts.to_pylist(), num_threads=1)
            if len(texts)
            else []
        )
        return _to_ragged(id_lists)

    @cached_property
    def token_bytes(self) -> pa.Array:
        def piece_to_bytes(piece: str) -> bytes:
            match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return (
                bytes.fromhex(match[1])
                if match
                else piece.replace(PIECE_SPACE, " ").encode()
            )

        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        return pa.array(map(piece_to_bytes, pieces), pa.large_binary())


@lru_cache(maxsize=2)
def _load_tokenizer(encoder: Encoder) -> _JsonTokenizer | _SentencePieceTokenizer:
    return (
        _JsonTokenizer if encoder.model.startswith(b"{") else _SentencePieceTokenizer
    )(encoder)


@lru_cache(maxsize=2)
def _get_word_cache(encoder: Encoder) -> WordCache:
    tokenizer = _load_tokenizer(encoder)
    return WordCache(tokenizer.encode, tokenizer.folds)


def _to_ragged(id_lists: Sequence[Sequence[int]]) -> Ragged:
    sizes = np.fromiter(map(len, id_lists), np.int64)
    return Ragged(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(sizes)
    )
