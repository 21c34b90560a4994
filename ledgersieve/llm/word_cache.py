"""Word-level token cache, so that the tokenizer encodes each distinct word only once.

A word includes its leading whitespace and ends before a space, a newline or punctuation (.,;:!?).
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgersieve.llm.ragged import Ragged, slices
from ledgersieve.llm.words import GOLDEN_RATIO, mix64

PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# The cache is cleared when it reaches the word or token ID limit, at about 130 MB.
_MAX_WORDS = 1 << 21
_MAX_IDS = 1 << 23
_SLOTS = 1 << 23

# The cache key is the word's bytes, padded to a fixed width with 0xFF, which UTF-8 never uses.
_KEY_BYTES = 24
_FILLERS = np.array(
    [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
)

# Bit flags for the two delimiter classes that can end a word: whitespace and punctuation.
_GAP, _STOP = 1, 2
_FOLLOWERS = bytes(
    _GAP * (byte in b" \n") + _STOP * (byte in b".,;:!?") for byte in range(256)
)


class WordCache:
    """Direct-mapped cache of the token IDs from ``encode``. Slot collisions evict the older word.

    Set ``normalize`` only if the tokenizer treats newlines as spaces and is case-insensitive.
    Such variants of a word then share a cache entry.
    """

    def __init__(self, encode: Callable[[pa.Array], Ragged], normalize: bool):
        self._encode, self._folded = encode, normalize
        self._clear()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each byte string."""
        if self._words >= _MAX_WORDS or self._bounds[self._words] >= _MAX_IDS:
            self._clear()
        text_bytes = Ragged.of_bytes(texts)
        padded = np.append(text_bytes.values, np.zeros(_KEY_BYTES, np.uint8))
        words = Ragged(padded, find_word_offsets(text_bytes))
        if self._folded:
            _normalize_word_starts(words)
        keys = _keys(words)
        slots = mix64((keys[0] * GOLDEN_RATIO + keys[1]) * GOLDEN_RATIO + keys[2]) & (
            _SLOTS - 1
        )
        entries = self._entry_in_slot[slots].astype(np.intp)
        is_miss = (entries == 0) | (words.sizes > _KEY_BYTES)
        for cached_key, key in zip(
            self._keys.take(entries, axis=0).T, keys, strict=True
        ):
            is_miss |= cached_key != key

        misses = np.flatnonzero(is_miss)
        distinct_words = words.to_binary().take(misses).dictionary_encode()
        first_new_entry = self._add(self._encode(distinct_words.dictionary))
        entries[misses] = first_new_entry + distinct_words.indices.to_numpy()
        cacheable = misses[words.sizes[misses] <= _KEY_BYTES]
        self._keys[entries[cacheable]] = np.stack(
            [key[cacheable] for key in keys], axis=1
        )
        self._entry_in_slot[slots[cacheable]] = entries[cacheable]

        starts = self._bounds[entries]
        ids = slices(self._ids, starts, self._bounds[entries + 1] - starts)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, text_bytes.offsets)]
        )

    def _clear(self) -> None:
        """Reset the cache. Entry 0 is the sentinel for an empty slot."""
        self._entry_in_slot, self._words = np.zeros(_SLOTS, np.int32), 1
        self._keys = np.zeros((_MAX_WORDS, _KEY_BYTES // 8), np.uint64)
        self._bounds, self._ids = np.zeros(_MAX_WORDS, np.int64), np.zeros(
            _MAX_IDS, np.uint32
        )

    def _add(self, ids: Ragged) -> int:
        """Append token ID lists as new entries and return the index of the first one."""
        first_entry = self._words
        offset = self._bounds[self._words]
        self._words += len(ids)
        self._keys = _ensure_capacity(self._keys, self._words)
        self._bounds = _ensure_capacity(self._bounds, self._words + 1)
        self._ids = _ensure_capacity(self._ids, offset + len(ids.values))
        self._bounds[first_entry : self._words + 1] = offset + ids.offsets
        self._ids[offset : offset + len(ids.values)] = ids.values
        return first_entry


def _ensure_capacity(rows: np.ndarray, size: int) -> np.ndarray:
    return rows if size <= len(rows) else np.resize(rows, (size, *rows.shape[1:]))


def _keys(words: Ragged) -> list[np.ndarray]:
    uint64_view = np.ndarray(len(words.values) - 7, "<u8", words.values, strides=(1,))
    starts, sizes = words.offsets[:-1], words.sizes
    return [
        uint64_view[starts + offset] | _FILLERS.take(sizes - offset, mode="clip")
        for offset in range(0, _KEY_BYTES, 8)
    ]


def _normalize_word_starts(words: Ragged) -> None:
    """Replace leading newlines with spaces and lowercase initial capitals, in place.

    A capital is only lowercased before a lowercase ASCII letter, never before a combining accent.
    """
    data = words.values
    starts = words.offsets[:-1][words.sizes > 2]
    data[starts[data[starts] == ord("\n")]] = ord(" ")
    capitals = starts[data[starts + 1] - ord("A") < 26] + 1
    can_lowercase = (data[capitals - 1] == ord(" ")) & (
        data[capitals + 1] - ord("a") < 26
    )
    data[capitals[can_lowercase]] += ord("a") - ord("A")


def find_word_offsets(texts: Ragged) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    data = texts.values
    flags = np.frombuffer(data.tobytes().translate(_FOLLOWERS), np.uint8)
    positions = np.flatnonzero(flags != 0)
    prev_bytes = (
        data.take(positions - 2, mode="clip").astype(np.uint16) << 8
        | data[positions - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _build_word_boundary_table()[prev_bytes] & flags[positions]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _build_word_boundary_table() -> np.ndarray:
    """Map each pair of preceding bytes to the delimiter classes that end a word there.

    Whitespace ends a word unless it follows whitespace; punctuation only after a Latin letter.
    """
    table = np.full((256, 256), _GAP, np.uint8)
    latin_letters = (
        letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
    )
    spaces = [*filter(str.isspace, map(chr, range(0x3001))), PIECE_SPACE]
    for characters, flags in ((latin_letters, _GAP | _STOP), (spaces, 0)):
        for *prefix, last_byte in map(str.encode, characters):
            table[prefix[-1] if prefix else slice(None), last_byte] = flags
    return table.ravel()
