"""Variable-length sequences stored in a flat array for vectorized NumPy operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Contiguously stored rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: np.dtype | type = np.uint8) -> Self:
        """Build from non-null Arrow strings, reinterpreting their bytes as ``dtype``."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> Self:
        values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls.of_lengths(values, [len(text) for text in texts])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build from a numeric Arrow list array, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def take(self, indices: np.ndarray) -> Self:
        return self.of_bytes(self.to_binary().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the unique rows and the inverse indices mapping each original row to them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            self.of_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate rows by group; group ``i`` is ``group_offsets[i]:group_offsets[i + 1]``."""
        return type(self)(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its row, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
