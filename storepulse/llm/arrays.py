"""Vectorized NumPy helpers for batches of variable-length rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split the values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """Interpret each string or binary value as a packed array of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays, in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.from_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one packed value per row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return to_list_array(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and new values."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        return self.from_lengths(
            self.values[expand_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to one value with ``ufunc``. Empty rows yield zero."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def reduce_by_key(ufunc: np.ufunc, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Reduce the values by key and broadcast each group's result back to its original positions."""
    order = np.argsort(keys)
    groups = RaggedArray(values[order], run_offsets(keys[order]))
    result = np.empty_like(values)
    result[order] = np.repeat(groups.reduce(ufunc), groups.lengths)
    return result


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash that distributes 64-bit values uniformly."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Computes the 64-bit Karp-Rabin fingerprint of any slice of a sequence in constant time."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, symbols: np.ndarray):
        self._powers = np.full(len(symbols) + 1, self._BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.ones(len(symbols) + 1, np.uint64)
        self._sums[1:] += symbols
        self._sums *= self._powers
        np.cumsum(self._sums, out=self._sums)
        self._rescale = pow(self._BASE, -len(symbols), 1 << 64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each ``symbols[start:end]`` slice. It depends only on content, not on position."""
        return splitmix64_mix(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._rescale
        )
