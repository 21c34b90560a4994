"""SentencePiece encoding and decoding of text columns, without a shuffle.

Text is normalized with the model's normalizer and segmented by the streaming search in ``viterbi``,
which produces the same ids as the SentencePiece library for unigram and BPE models. Rows are
processed independently with no length limit: duplicate rows get identical ids, other columns are
ignored, and empty input returns an empty result.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from ledgersieve.llm.batches import map_column, struct_of
from ledgersieve.llm.pieces import (
    NO_ID,
    START,
    PieceVocabulary,
    read_model,
    get_surface_forms,
)
from ledgersieve.llm.ragged import Ragged, sizes_to_offsets
from ledgersieve.llm.viterbi import segment


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece tokenizer whose serialized model is shipped to executors with the tasks."""

    model: bytes

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        return cls(read_model(path))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation or BOS/EOS tokens.

        Null text returns null, and empty text returns an empty array. Out-of-vocabulary characters
        use UTF-8 byte fallback if the model has byte pieces; otherwise each run of them becomes a
        single unknown id. Control pieces that appear literally are treated as plain text.
        """
        return map_column(text, self._encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. A null array returns null.

        Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with
        U+FFFD.
        """
        return map_column(ids, self._decode, "string")

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``lossless``, which is true if the text round-trips.

        The round trip fails if the model's normalizer changes the text or the text contains U+2581,
        which every SentencePiece model treats as a space. Null text is considered lossless.
        """
        return map_column(
            text, self._encode_and_verify, "ids array<int>, lossless boolean"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        normalizer, pieces = _load_encoder(self.model)
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [normalizer.normalize(text).decode() for text in raw_texts]
        offsets = sizes_to_offsets(np.fromiter(map(len, normalized), np.int64) + 1)
        code_points = np.frombuffer(
            " ".join(["", *normalized]).encode("utf-32-le"), "<u4"
        )
        symbols = pieces.symbols(code_points)
        symbols[offsets[:-1]] = START

        segmentation = segment(pieces, symbols)
        best_path = Ragged(segmentation, offsets).where(segmentation != START)
        ids = Ragged(pieces.ids[best_path.values], best_path.offsets)
        ids = _fill_unknown(
            pieces, ids, code_points[segmentation != START][ids.values == NO_ID]
        )
        list_offsets = pa.array(ids.offsets, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, ids.values, mask=texts.is_null())

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        decode_table, is_visible = _build_decode_table(self.model)
        vocab_size = len(is_visible)
        flat_ids = id_lists.flatten().fill_null(NO_ID).to_numpy()
        ids = Ragged(
            flat_ids, sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        ids = ids.where(
            (flat_ids >= 0)
            & (flat_ids < vocab_size)
            & is_visible.take(flat_ids, mode="clip")
        )
        ids.values[ids.offsets[:-1][ids.sizes > 0]] += vocab_size
        token_bytes = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), decode_table.take(ids.values)
        )
        texts = [
            text.decode(errors="replace")
            for text in pc.binary_join(token_bytes, b"").to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_and_verify(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return struct_of(
            ids=ids, lossless=pc.equal(self._decode(ids), texts).fill_null(True)
        )


@lru_cache(maxsize=2)
def _load_encoder(model: bytes) -> tuple[SentencePieceProcessor, PieceVocabulary]:
    return SentencePieceProcessor(model_proto=model), PieceVocabulary(model)


@lru_cache(maxsize=2)
def _build_decode_table(model: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return an id-to-bytes table (regular, then text-initial forms) and a non-empty mask."""
    regular_forms, initial_forms = get_surface_forms(model)
    return pa.array(regular_forms + initial_forms, pa.binary()), np.array(
        list(map(bool, regular_forms))
    )


def _fill_unknown(
    pieces: PieceVocabulary, ids: Ragged, code_points: np.ndarray
) -> Ragged:
    """Encode out-of-vocabulary characters as byte fallback ids or the unknown id."""
    is_unknown = ids.values == NO_ID
    if pieces.byte_ids is None:
        continues_run = is_unknown & np.roll(is_unknown, 1) & (ids.places() > 0)
        ids.values[is_unknown] = pieces.unknown_id
        return ids.where(~continues_run)
    unknown_idx = np.flatnonzero(is_unknown)
    num_continuation_bytes = np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    insert_idx = np.repeat(unknown_idx, num_continuation_bytes)
    expanded_ids = np.insert(ids.values, insert_idx, NO_ID)
    utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
    expanded_ids[expanded_ids == NO_ID] = pieces.byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return Ragged(expanded_ids, ids.offsets + np.searchsorted(insert_idx, ids.offsets))
