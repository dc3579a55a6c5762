"""Sort token pointers in lexicographic byte order using multikey quicksort.

A slice of pointers sharing a common prefix is partitioned three ways around a pivot's next key. The
smaller and larger partitions are split again at the same depth, and the equal partition advances by
one key (Bentley and Sedgewick, 1997). Keys are eight bytes, and each iteration partitions all
unsorted slices in one vectorized NumPy pass. The tokens themselves are never copied.
"""

from typing import NamedTuple

import numpy as np

from tollgauge.llm.ragged import concat_ranges, run_starts
from tollgauge.llm.words import Spans

_KEY_BYTES = 8
# Common prefixes this long are rare but can run to megabytes, so fall back to direct comparison.
_DIRECT_SORT_DEPTH = 64


class _Slices(NamedTuple):
    """Concatenated unsorted slices, with the size, depth and output offset of each."""

    pointers: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray
    firsts: np.ndarray

    def part(self, element_mask: np.ndarray, output_offsets: np.ndarray) -> "_Slices":
        """Filter the elements of every slice by `element_mask`, preserving their order."""
        indices = np.flatnonzero(element_mask)
        sizes = np.diff(indices.searchsorted(np.cumsum(self.sizes)), prepend=0)
        return _Slices(
            self.pointers[indices],
            self.keys[indices],
            sizes,
            self.depths,
            output_offsets,
        )

    def where(self, slice_mask: np.ndarray) -> "_Slices":
        """Return the slices selected by `slice_mask`."""
        indices = np.flatnonzero(np.repeat(slice_mask, self.sizes))
        return _Slices(
            *[field[indices] for field in self[:2]],
            *[field[slice_mask] for field in self[2:]]
        )

    def filled(self) -> "_Slices":
        """Return the non-empty slices."""
        non_empty = np.flatnonzero(self.sizes)
        return _Slices(*self[:2], *[field[non_empty] for field in self[2:]])


def sort_pointers(tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices in byte order and a mask marking the start of each run of equal tokens.

    The sort is stable. Tokens must not contain NUL bytes.
    """
    count = len(tokens.starts)
    order = np.zeros(count, np.int64)
    is_first = np.zeros(count, bool)
    pointers = np.arange(count)
    zero = np.zeros(1, np.int64)
    slices = _Slices(
        pointers, _keys(tokens, pointers, 0), zero + count, zero, zero
    ).filled()
    rng = np.random.default_rng(0)
    while len(slices.sizes):
        last_idx = np.cumsum(slices.sizes) - 1
        pivots = _median_of_three(
            *slices.keys[last_idx - rng.integers(slices.sizes, size=(3, len(last_idx)))]
        )
        element_pivots = np.repeat(pivots, slices.sizes)
        smaller = slices.part(slices.keys < element_pivots, slices.firsts)
        equal = slices.part(
            slices.keys == element_pivots, smaller.firsts + smaller.sizes
        )
        larger = slices.part(slices.keys > element_pivots, equal.firsts + equal.sizes)

        order[concat_ranges(equal.firsts, equal.sizes)] = equal.pointers
        is_first[equal.firsts] = True
        tied = equal.where((pivots & 0xFF != 0) & (equal.sizes > 1))
        at_max_depth = tied.depths >= _DIRECT_SORT_DEPTH
        for start, size in zip(tied.firsts[at_max_depth], tied.sizes[at_max_depth]):
            _sort_directly(
                tokens, order[start : start + size], is_first[start : start + size]
            )
        tied = tied.where(~at_max_depth)
        depths = tied.depths + _KEY_BYTES
        keys = _keys(tokens, tied.pointers, np.repeat(depths, tied.sizes))
        tied = tied._replace(keys=keys, depths=depths)
        slices = _Slices(*map(np.concatenate, zip(smaller, larger, tied))).filled()
    return order, is_first


def _keys(tokens: Spans, pointers: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    """Read the bytes at `depths` as integer sort keys, zero-padded past the end of each token."""
    starts = tokens.starts[pointers] + depths
    lengths = tokens.lengths[pointers] - depths
    return tokens.bytes_at(starts, lengths).byteswap()


def _median_of_three(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return c.clip(np.minimum(a, b), np.maximum(a, b))


def _sort_directly(tokens: Spans, pointers: np.ndarray, is_first: np.ndarray) -> None:
    spans = zip(tokens.starts[pointers].tolist(), tokens.lengths[pointers].tolist())
    token_bytes = np.array(
        [bytes(tokens.data[start : start + size]) for start, size in spans], object
    )
    order = np.argsort(token_bytes, kind="stable")
    pointers[:] = pointers[order]
    is_first[run_starts(token_bytes[order])] = True
