"""A Bloom filter of 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_batches
from tollgauge.llm.words import mix64

MAX_BYTES = 1 << 29
MAX_PREFILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter packed in little-endian bit order, with `probes` hash probes per key."""

    packed: np.ndarray
    probes: int

    @classmethod
    def of(cls, keys: np.ndarray, size: int, probes: int) -> Self:
        """Build a filter of `size` bytes containing `keys`."""
        bits = np.zeros(8 * size, bool)
        for positions in bit_positions(keys, size, probes):
            bits[positions] = True
        return cls(np.packbits(bits, bitorder="little"), probes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that match the filter, including false positives."""
        indices = np.arange(len(keys))
        strides = mix64(keys)
        for _ in range(self.probes):
            positions = _hash_to_bit_position(keys, len(self.packed))
            is_set = self.packed[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
            matches = np.flatnonzero(is_set.view(bool))
            indices = indices[matches]
            strides = strides[matches]
            keys = keys[matches] + strides
        return indices


def build_bloom_prefilter(keys: DataFrame, size: int, probes: int) -> BloomFilter:
    """Build a Bloom filter of the `key` column on the executors, capped at `MAX_PREFILTER_BYTES`.

    Intended for use before an exact check, where a saturated filter only adds false positives.
    """
    size = min(size - size % 8 + 8, MAX_PREFILTER_BYTES)

    def compute_bit_masks(batch: pa.RecordBatch) -> Iterator[Columns]:
        for positions in bit_positions(
            batch["key"].to_numpy().view(np.uint64), size, probes
        ):
            yield {"word": positions >> 6, "bit": 1 << (positions & 63)}

    bit_masks = map_batches(
        keys.select("key"), compute_bit_masks, "word long, bit long"
    )
    word_masks = bit_masks.groupBy("word").agg(F.bit_or("bit")).toArrow()
    words = np.zeros(size // 8, "<i8")
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return BloomFilter(words.view(np.uint8), probes)


def bit_positions(keys: np.ndarray, size: int, probes: int) -> Iterator[np.ndarray]:
    """Return the keys' bit positions in a filter of `size` bytes, one array per probe."""
    if not 0 < size <= MAX_BYTES:
        raise ValueError(f"a filter has from 1 to {MAX_BYTES} bytes")
    strides = mix64(keys)
    return (
        _hash_to_bit_position(keys + strides * np.uint64(probe), size)
        for probe in range(probes)
    )


def _hash_to_bit_position(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(8 * size) >> 32).view(np.int64)
