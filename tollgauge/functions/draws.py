"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike `rand`, the values do not depend on row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values for one seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform_int(
    upper_bound: Column | int, key: Column | str, seed: int, salt: str
) -> Column:
    """Return a uniformly distributed integer in [0, `upper_bound`)."""
    return F.pmod(draw(key, seed, salt), F.lit(upper_bound))


def uniform_double(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    num_steps = 2**53
    return uniform_int(num_steps, key, seed, salt) / num_steps
