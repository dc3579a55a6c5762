"""Jaccard threshold for near-duplicate shingle sets, and a compact sketch to prune candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from tollgauge.llm.ragged import Ragged
from tollgauge.llm.words import Shingling

PARITY_WORDS = 16

_Counts = TypeVar("_Counts", Column, np.ndarray)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity (`least`) for a match, stored as a fraction for exact comparison."""

    shingling: Shingling
    least: Fraction

    def holds(
        self, left_size: _Counts, right_size: _Counts, overlap: _Counts
    ) -> _Counts:
        """Check whether sets of the given sizes with `overlap` shingles in common meet the threshold."""
        return (
            overlap * self.least.denominator
            >= (left_size + right_size - overlap) * self.least.numerator
        )


def build_parity_sketches(sets: Ragged) -> np.ndarray:
    """Build one sketch row per set, with the parity of its shingle count in each of 1,024 hash buckets."""
    parity = np.zeros(len(sets.sizes) * PARITY_WORDS, np.uint64)
    word_indices = (
        sets.rows * PARITY_WORDS + (sets.values >> 40).astype(np.int64) % PARITY_WORDS
    )
    np.bitwise_xor.at(parity, word_indices, np.uint64(1) << (sets.values >> 58))
    return parity.reshape(-1, PARITY_WORDS)


def intersection_upper_bound(
    left_size: np.ndarray, right_size: np.ndarray, sketch_xor: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each intersection size, from the set sizes and the XOR of their sketches.

    A bucket whose parity differs must contain a shingle found in only one set, so pruning by this
    bound causes no false negatives.
    """
    hamming_distance = np.bitwise_count(sketch_xor).sum(1, np.int64)
    return np.minimum(
        np.minimum(left_size, right_size),
        (left_size + right_size - hamming_distance) // 2,
    )
