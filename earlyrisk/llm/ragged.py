"""Variable-length sequences stored in a flat array, for vectorised NumPy operations on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        return cls.of_sizes(
            np.fromiter(chain.from_iterable(lists), dtype), list(map(len, lists))
        )

    @classmethod
    def of_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of a string or binary array as ``dtype``. Nulls become empty sequences."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the parent sequence of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_binary(self.binary.take(indices), self.values.dtype)

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate the sequences between each pair of consecutive ``offsets`` into one."""
        return RaggedArray(self.values, self.offsets[offsets])

    @cached_property
    def binary(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    @property
    def lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Return ``range(start, start + size)`` for each start and size, as a ragged array."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def chunk_bounds(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return (start, end) bounds of chunks totalling at most ``target_size``, excluding each chunk's last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)])
    )


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``keys`` as zero-based integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
