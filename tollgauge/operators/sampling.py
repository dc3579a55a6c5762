"""Exact-size random sampling without sorting or shuffling the full table.

Each key gets a seeded random value (its draw), and the keys with the lowest draws are sampled.
Successively finer histograms locate the cutoff, so sample membership becomes a row predicate.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED, draw
from tollgauge.functions.money import Number

_DRAW_BITS = 64
_HISTOGRAM_BITS = 12
_MAX_SORTED_ROWS = 100_000


@dataclass(frozen=True)
class Sample:
    """A sampling result. `picked` is a predicate that matches the sampled candidates."""

    candidates: int
    size: int
    picked: Column


def sample_size(candidates: int, rate: Number) -> int:
    """Return `candidates * rate` rounded down, with a minimum of 1 if there are any candidates.

    A rate of zero disables sampling and returns 0.
    """
    fraction = Decimal(str(rate))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sampling rate lies from 0 to 1, not {rate}")
    return max(1, int(candidates * fraction)) if candidates and fraction else 0


def _histogram(draws: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(draws.groupBy(F.shiftright("draw", shift)).count().collect())


def _find_bin_for_rank(
    histogram: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Find the bin containing `rank` and return its prefix, row count and the rank within it."""
    for prefix, count in histogram:
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise RuntimeError("the candidates changed while they were being sampled")


def draw_sample(
    candidates: DataFrame,
    key: str,
    rate: Number,
    seed: int = DEFAULT_SEED,
    purpose: str = "sample",
) -> Sample:
    """Sample exactly `sample_size` candidates. The `key` column must be unique and non-null."""
    sort_key = F.struct(draw(key, seed, purpose).alias("draw"), F.col(key).alias("key"))
    draws = candidates.select(sort_key.alias("ticket")).select("ticket.*")
    shift = _DRAW_BITS - _HISTOGRAM_BITS
    histogram = _histogram(draws, shift)
    population_size = sum(count for _, count in histogram)
    size = rank = sample_size(population_size, rate)
    if size == 0:
        return Sample(population_size, 0, F.lit(False))

    while True:
        prefix, count, rank = _find_bin_for_rank(histogram, rank)
        draws = draws.where(F.shiftright("draw", shift) == prefix)
        if count <= _MAX_SORTED_ROWS or shift == 0:
            break
        shift = max(shift - _HISTOGRAM_BITS, 0)
        histogram = _histogram(draws, shift)

    last_row = draws.orderBy("draw", "key").offset(rank - 1).first()
    key_type = draws.schema["key"].dataType
    cutoff = F.struct(
        F.lit(last_row.draw).cast("bigint").alias("draw"),
        F.lit(last_row.key).cast(key_type).alias("key"),
    )
    return Sample(population_size, size, sort_key <= cutoff)


def sample_exact(
    rows: DataFrame, key: str, rate: Number, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows selected by `draw_sample`."""
    return rows.where(draw_sample(rows, key, rate, seed).picked)
