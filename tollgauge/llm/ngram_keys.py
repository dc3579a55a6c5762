"""N-gram hash keys, range-partitioned and serialized compactly to reduce shuffle size."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tollgauge.llm.ragged import Ragged, run_slices
from tollgauge.llm.words import BOUNDARY, combine_hashes, lag_within_rows, spaced_words

# Key space size per byte of training text. For prose, this keeps the n-gram collision rate several
# times below the Bloom filter's false positive rate, so wider keys would not improve accuracy.
_KEYS_PER_BYTE = 32


@dataclass(frozen=True)
class KeySpace:
    """Hash key space for n-grams up to `order`, split into `segment_count` equal ranges.

    Unigrams use odd, full-width keys because their counts must be exact. Higher-order n-grams
    are only added to a Bloom filter, and their lowest `spare_bits` bits are zero.
    """

    order: int
    segment_count: int
    spare_bits: int

    @classmethod
    def for_corpus(cls, text_bytes: int, order: int, segment_bytes: int) -> Self:
        """Create a key space whose key width scales with the corpus to keep the collision rate stable."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        key_bits = (_KEYS_PER_BYTE * (order - 1) * text_bytes + 1).bit_length()
        return cls(
            order, max(1, math.ceil(text_bytes / segment_bytes)), max(1, 64 - key_bits)
        )

    def ngrams(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the tokens and the keys of the n-grams ending at each token, one row per order."""
        words = spaced_words(texts)
        tokens = Ragged(
            np.insert(words.values, words.offsets[1:], BOUNDARY) | 1, words.sizes + 1
        )
        hashes = [tokens.values]
        for _ in range(1, self.order):
            hashes.append(
                combine_hashes(
                    lag_within_rows(Ragged(hashes[-1], tokens.sizes)), tokens.values
                )
            )
        keys = np.stack(hashes)
        keys[1:] <<= self.spare_bits
        return tokens, keys

    def by_segment(
        self, keys: np.ndarray, stride: int = 1
    ) -> Iterator[tuple[int, slice]]:
        """Yield the segment id and slice of the sorted `keys` for each non-empty segment.

        Each group of `stride` adjacent segments is treated as one segment.
        """
        segments = ((keys >> 32) * np.uint64(self.segment_count) >> 32) // np.uint64(
            stride
        )
        return ((int(segments[run.start]), run) for run in run_slices(segments))

    def pack(self, keys: np.ndarray) -> bytes:
        """Serialize sorted keys, delta-encoding the higher-order n-gram keys."""
        unigram_mask = is_unigram(keys)
        deltas = np.diff(keys[~unigram_mask] >> self.spare_bits, prepend=np.uint64(0))
        return pack(
            np.concatenate([[np.uint64(len(deltas))], deltas, keys[unigram_mask]])
        )

    def unpack(self, packed: bytes) -> np.ndarray:
        """Deserialize the output of `KeySpace.pack` into sorted keys."""
        values = unpack(packed)
        deltas, unigram_keys = np.split(values[1:], [int(values[0])])
        return np.sort(
            np.concatenate([np.cumsum(deltas) << self.spare_bits, unigram_keys]),
            kind="stable",
        )


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & 1 == 1


def pack(values: np.ndarray) -> bytes:
    """Serialize 64-bit values grouped by byte position so that Spark compresses them better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack` into unsigned 64-bit values."""
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)


def unpack_all(
    column: pa.ChunkedArray, decode: Callable[[bytes], np.ndarray] = unpack
) -> np.ndarray:
    """Deserialize every row of a packed column and concatenate the values."""
    return np.concatenate(
        [np.zeros(0, np.uint64), *[decode(row.as_py()) for row in column]]
    )
