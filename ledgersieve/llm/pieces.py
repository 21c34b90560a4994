"""Array-backed SentencePiece vocabulary for suffix matching and transition scoring.

A unigram model scores a path by the sum of its pieces' log-probabilities. A BPE model has no such
scores, but its encoding is the unique path on which every adjacent pair of pieces, encoded in
isolation, yields the same two pieces. Scoring a transition 0 when that holds and negative infinity
otherwise lets the same search reproduce exactly the ids the model was trained with.
"""

from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import sentencepiece_model_pb2 as model_format

from ledgersieve.llm.words import GOLDEN_RATIO

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Sentinel pieces for the start of a text and for an out-of-vocabulary character.
START, FOREIGN = 0, 1
NO_ID = -1

_PieceType = model_format.ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0
_NEG_INF = float("-inf")
_SLOT_BITS = 21


class PieceVocabulary:
    """Vocabulary of a serialized model. ``ids`` maps internal piece indices to model token ids."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto.FromString(serialized)
        self.is_bpe = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self.unknown_id = model.trainer_spec.unk_id
        ids = {entry.piece: token_id for token_id, entry in enumerate(model.pieces)}
        self.byte_ids = None
        if model.trainer_spec.byte_fallback:
            self.byte_ids = np.array(
                [ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
            )

        self._score_of = {
            e.piece: e.score for e in model.pieces if e.type == _PieceType.NORMAL
        }
        alphabet = sorted(
            {character for piece in self._score_of for character in piece}
        )
        self._texts = ["", "", *dict.fromkeys([*alphabet, *self._score_of])]
        self.ids = np.array(
            [ids[t] if t in self._score_of else NO_ID for t in self._texts], "i4"
        )
        self.lengths = np.array([0, 1, *map(len, self._texts[2:])])
        self.reach = int(self.lengths.max())
        unknown_score = min(self._score_of.values()) - _UNKNOWN_PENALTY
        self._scores = np.array(
            [self._score_of.get(text, unknown_score) for text in self._texts]
        )

        indices = {text: index for index, text in enumerate(self._texts) if text}
        self._symbol_of = np.full(0x110000, FOREIGN, np.int32)
        self._symbol_of[[ord(c) for c in alphabet]] = [indices[c] for c in alphabet]
        self._symbols = len(alphabet) + 2
        bigrams = {
            pair
            for piece in self._score_of
            for pair in pairwise(map(indices.get, piece))
        }
        self._inner_pairs = pd.Index(
            [left * self._symbols + right for left, right in bigrams]
        )
        self._build_suffix_trie(indices)
        self._history = cache(self._merge_history)
        self.endings = cache(self._endings)
        self.step_score = lru_cache(1 << 16)(self._step_score)
        # Direct-mapped cache of piece-pair validity. A hash collision overwrites the slot.
        self._remembered = np.full(1 << _SLOT_BITS, -1)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its single-character piece."""
        return self._symbol_of[code_points]

    def separable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the symbol bigrams that occur in no piece, so every path splits them."""
        return (
            self._inner_pairs.get_indexer(left.astype(np.int64) * self._symbols + right)
            < 0
        )

    def longest(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each of ``symbols[pos]``. No piece crosses a START."""
        node = symbols[pos].astype(np.int64)
        deepest, active = node.copy(), np.arange(len(pos))
        while len(active):
            pos = pos - 1
            node = self._edges.get_indexer(node * self._symbols + symbols[pos])
            matched = np.flatnonzero(node >= 0)
            active = active[matched]
            pos = pos[matched]
            node = node[matched] + self._symbols
            deepest[active] = node
        return self._longest_within[deepest]

    def step_scores(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the score of each transition from ``previous`` to ``piece``."""
        if not self.is_bpe:
            return self._scores[piece]
        pairs = previous * len(self._texts) + piece
        entries = self._remembered.take(_hash_to_slots(pairs))
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            keys, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_valid = [
                self._stay_apart(*divmod(key, len(self._texts)))
                for key in keys.tolist()
            ]
            self._remembered[_hash_to_slots(keys)] = new_entries = keys << 1 | is_valid
            entries[cache_misses] = new_entries[inverse]
        return np.array([_NEG_INF, 0.0]).take(entries & 1)

    def _step_score(self, previous: int, piece: int) -> float:
        """Scalar version of ``step_scores``."""
        return self.step_scores(np.array([previous]), np.array([piece])).item()

    def _endings(self, piece: int) -> list[tuple[int, int]]:
        """Return (piece, length) for ``piece`` and every piece that is a suffix of it."""
        if piece == START:
            return []
        return [
            (piece, int(self.lengths[piece])),
            *self.endings(int(self.shorter[piece])),
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether best-first merging forms both pieces with no cross-boundary merge."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        if not (left_steps and right_steps):
            return False
        i = j = 0
        while left > FOREIGN and right > FOREIGN:
            (left_score, _, tail), (right_score, head, _) = (
                left_steps[i],
                right_steps[j],
            )
            # Score ties go to the leftmost merge.
            if left_score < self._score_of.get(tail + head, _NEG_INF) >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > _NEG_INF:
                i += 1
            else:
                break
        return True

    def _merge_history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return the merge steps that form a piece in isolation, or [] if it is unreachable.

        Each step holds the score of the next merge and the current first and last parts.
        """
        parts = list(self._texts[piece]) or [""]
        steps = []
        while len(parts) > 1:
            scores = [self._score_of.get(a + b, _NEG_INF) for a, b in pairwise(parts)]
            if max(scores) == _NEG_INF:
                return []
            steps.append((max(scores), parts[0], parts[-1]))
            merge_index = scores.index(max(scores))
            parts[merge_index] += parts.pop(merge_index + 1)
        return [*steps, (_NEG_INF, parts[0], parts[0])]

    def _build_suffix_trie(self, piece_indices: dict[str, int]) -> None:
        """Build the trie: symbol nodes, then longer piece suffixes with one incoming edge each."""
        suffixes = {
            piece[i:] for piece in self._score_of for i in range(len(piece) - 1)
        }
        nodes = self._texts[: self._symbols] + sorted(suffixes, key=len)
        node_id = {text: node for node, text in enumerate(nodes)}
        longest = list(range(self._symbols))
        edges = []
        for suffix in nodes[self._symbols :]:
            parent = node_id[suffix[1:]]
            edges.append(parent * self._symbols + node_id[suffix[0]])
            longest.append(piece_indices.get(suffix, longest[parent]))
        self._edges = pd.Index(edges, dtype=np.int64)
        self._longest_within = np.array(longest)
        # Suffix links: the longest piece that is a proper suffix, or START for a single character.
        self.shorter = np.array(
            [longest[node_id[t[1:]]] if t[1:] else START for t in self._texts]
        )


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * GOLDEN_RATIO >> 64 - _SLOT_BITS).view(np.int64)


def read_model(path: str) -> bytes:
    """Read a serialized model, rejecting any whose encoding cannot be reproduced exactly."""
    serialized = Path(path).read_bytes()
    model = model_format.ModelProto.FromString(serialized)
    supported_types = (model_format.TrainerSpec.UNIGRAM, model_format.TrainerSpec.BPE)
    if model.trainer_spec.model_type not in supported_types:
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if any(
        entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    return serialized


def get_surface_forms(serialized: bytes) -> tuple[list[bytes], list[bytes]]:
    """Return the decoded bytes of each token id, both mid-text and at the start of a text."""
    model = model_format.ModelProto.FromString(serialized)

    def decode(entry: _PieceType, prefix: str) -> bytes:
        if entry.type == _PieceType.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        if entry.type == _PieceType.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
        if entry.type == _PieceType.CONTROL:
            return b""
        return entry.piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()

    dummy_prefix = SPACE_MARK if model.normalizer_spec.add_dummy_prefix else ""
    return [decode(e, "") for e in model.pieces], [
        decode(e, dummy_prefix) for e in model.pieces
    ]
