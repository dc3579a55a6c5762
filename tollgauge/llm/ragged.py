"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    starts = run_starts(values).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is at most `limit`."""
    return run_slices((np.cumsum(weights, dtype=np.int64) - weights) // limit)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray, default=0
) -> np.ndarray:
    """Look up each key in `sorted_keys` and return the matching row of `values`, or `default`."""
    result = np.full((len(keys), *values.shape[1:]), default, values.dtype)
    if len(sorted_keys):
        positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        matches = np.flatnonzero(sorted_keys[positions] == keys)
        result[matches] = values[positions[matches]]
    return result


@dataclass(frozen=True)
class Ragged:
    """A ragged array, stored as flattened values and the size of each row."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged array from an Arrow list column, which must not contain nulls."""
        sizes = pc.list_value_length(list_array).to_numpy().astype(np.int64)
        return cls(pc.list_flatten(list_array).to_numpy(), sizes)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` per row using this array's row boundaries. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(values, self.starts[non_empty])
        result = np.zeros(len(self.sizes), reduced.dtype)
        result[non_empty] = reduced
        return result

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index. Indices may repeat."""
        sizes = self.sizes[indices]
        return Ragged(self.values[concat_ranges(self.starts[indices], sizes)], sizes)

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.sizes)
        for row in sorted_rows:
            row.sort()
        is_first = np.zeros(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.starts[self.sizes > 0]] = True
        first_indices = np.flatnonzero(is_first)
        distinct = Ragged(
            sorted_rows.values[first_indices], self.reduce(np.add, is_first)
        )
        return distinct, np.diff(first_indices, append=len(self.values))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 is bit-cast to int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)
