"""A Bloom filter for pre-filtering a large table by key without shuffling it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.sources.storage import materialize

_MAX_BLOCKS = 500_000
_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_word_{i}" for i in range(6)]
_HASH = "_key_hash"
_BLOCK = "_block"
_MIGHT_CONTAIN = "_passes"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter stored as a DataFrame, capped in size so it can always be broadcast.

    There are no false negatives, and null is treated as a regular key. The false positive rate is
    under 1% and rises gradually beyond 16 million keys, so matches need an exact check afterwards.
    """

    keys: Sequence[str]
    blocks: int
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter from `keys_df`. Probed tables need the same key columns and types."""
        num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias(_HASH))
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in _bit_positions()
        ]
        words = (
            hashes.repartition(_block(num_blocks))
            .groupBy(_block(num_blocks).alias(_BLOCK))
            .agg(
                *[
                    F.bit_or(mask).alias(word)
                    for word, mask in zip(_WORD_COLUMNS, masks)
                ]
            )
        )
        return cls(keys_df.columns, num_blocks, materialize(words))

    def mark(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is true if the filter might contain the row's key."""
        hashed = rows.withColumn(_HASH, F.xxhash64(*self.keys))
        joined = hashed.join(
            F.broadcast(self.words), _block(self.blocks) == F.col(_BLOCK), "left"
        )
        is_set = [
            F.bit_get(word, pos).eqNullSafe(1)
            for word, pos in zip(_WORD_COLUMNS, _bit_positions())
        ]
        return joined.select(*rows.columns, reduce(and_, is_set).alias(output_col))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return (
            self.mark(rows, _MIGHT_CONTAIN).where(_MIGHT_CONTAIN).drop(_MIGHT_CONTAIN)
        )


def _block(num_blocks: int) -> Column:
    return F.shiftrightunsigned(_HASH, 6 * len(_WORD_COLUMNS)) % num_blocks


def _bit_positions() -> list[Column]:
    """Return the key's bit position in each word of its block, using six hash bits per word."""
    return [
        F.shiftrightunsigned(_HASH, 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    ]
