"""Ragged arrays stored as a flat NumPy array of values plus row offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Ragged":
        """Convert a numeric Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, binary: pa.LargeBinaryArray) -> "Ragged":
        """Wrap an Arrow binary array without copying its data. It must not contain nulls."""
        if not len(binary):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one integer per value) by row, modulo 2**64."""
        return np.diff(sizes_to_offsets(terms)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return rows of bytes as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
    )


def slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return one slice of ``values`` for each start and size."""
    indices = ranges(starts, sizes)
    return Ragged(values[indices.values], indices.offsets)


def concat_rows(table: pa.LargeBinaryArray, row_indices: Ragged) -> pa.LargeBinaryArray:
    """Concatenate the byte strings of ``table`` selected by each list of row indices."""
    selected = Ragged.of_bytes(table.take(row_indices.values))
    return Ragged(selected.values, selected.offsets[row_indices.offsets]).to_binary()
