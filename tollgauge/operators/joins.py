"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.operators.rowsets import scalar_aggregate
from tollgauge.sources.storage import checkpoint, new_scratch_path, write_table

# Minimum row count for a key to be worth treating as hot, regardless of its share of the table.
HOT_KEY_ROWS_SETTING = "spark.tollgauge.hotKeyRows"
_HOT_KEY_ROWS = 2_000
_SAMPLED_ROWS_PER_HOT_KEY = 20
_SLOTS_PER_PARTITION = 4
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 1_024
_SALT = "_salt"
_BUCKET = "key_bucket"
_MAX_BROADCAST_ROWS = 500_000
_ROWS_PER_TASK = 100_000


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes the table within `spark.sql.autoBroadcastJoinThreshold`."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_in_bytes) <= _broadcast_limit(df)


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed table of narrow, fixed-width rows, with its row count.

    Spark estimates a checkpoint's size from its inputs, so the row count is used instead.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, rows_per_task: int = _ROWS_PER_TASK) -> Self:
        """Checkpoint and count the rows, then coalesce partitions based on `rows_per_task`."""
        checkpointed = checkpoint(rows)
        count = checkpointed.coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        ).count()
        return cls(checkpointed.coalesce(count // rows_per_task + 1), count)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the row count is within the broadcast limit and broadcast joins are enabled."""
        return self.count <= _MAX_BROADCAST_ROWS and _broadcast_limit(self.rows) >= 0

    @property
    def join_side(self) -> DataFrame:
        """The rows, with a broadcast hint if they fit. Otherwise AQE handles join skew."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def _shuffle_slot_count(rows: DataFrame) -> int:
    """Return the number of slots (splits) needed to balance rows across shuffle partitions."""
    return _SLOTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than one shuffle slot, or None if there are none.

    Hot keys are detected by sampling. The predicate is only used for partitioning, so a missed
    key affects performance but not correctness. Null is treated as a key value.
    """
    min_rows = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(*keys)
    sample_count = F.col("count")
    sample = rows.select(*keys).sample(fraction=fraction, seed=0)
    key_counts = sample.groupBy(key_hash.alias("key_hash")).count()
    slot_size = scalar_aggregate(key_counts, F.sum(sample_count)) / _shuffle_slot_count(
        rows
    )
    hot_keys = key_counts.where(
        (sample_count >= min_rows * fraction) & (sample_count > slot_size)
    )
    top_keys = hot_keys.orderBy(sample_count.desc()).take(_MAX_HOT_KEYS)
    return key_hash.isin([row.key_hash for row in top_keys]) if top_keys else None


def salted_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `rows` to reduce skew.

    Only the rows of `other` that have a hot key are replicated, once per salt value.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    is_hot_key = None if fits_broadcast(rows) else hot_key_predicate(rows, join_keys)
    if is_hot_key is None:
        return rows.join(other, join_keys, how)
    num_salts = min(_shuffle_slot_count(rows), _MAX_SALTS)
    # The partition id helps spread identical rows and, unlike rand(), is stable across task retries.
    salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), F.lit(num_salts))
    salted = rows.withColumn(_SALT, F.when(is_hot_key, salt).otherwise(0))
    max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
    replicated = other.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it fits and using `salted_join` otherwise."""
    if fits_broadcast(dimension):
        return rows.join(
            F.broadcast(dimension), on if isinstance(on, str) else list(on), how
        )
    return salted_join(rows, dimension, on, how)


def null_safe_semi_join(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `lookup_keys` on all of the latter's columns, using null-safe equality."""
    key = F.struct(*lookup_keys.columns).alias("_key")
    return join_dimension(
        rows.select("*", key), lookup_keys.select(key), "_key", "left_semi"
    ).drop("_key")


def count_matches(
    rows: DataFrame, key_col: str, lookup_keys: DataFrame, count_col: str
) -> DataFrame:
    """Add `count_col`, the number of rows in the one-column `lookup_keys` that match `key_col`."""
    key_counts = (
        lookup_keys.toDF(key_col).groupBy(key_col).agg(F.count("*").alias(count_col))
    )
    return join_dimension(rows, key_counts, key_col, "left").withColumn(
        count_col, F.zeroifnull(count_col)
    )


def filter_by_keys(facts: DataFrame, keys: CheckpointedTable) -> DataFrame:
    """Semi-join facts to a table of distinct keys. The key count only affects the join strategy."""
    if keys.fits_broadcast:
        return facts.join(keys.join_side, keys.rows.columns, "left_semi")
    return salted_join(facts, keys.rows, keys.rows.columns, "left_semi")


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned into hash buckets of bounded size, so small lookups scan few files."""

    rows: DataFrame
    key: str
    bucket: Column

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, rows_per_bucket: int = _ROWS_PER_TASK
    ) -> Self:
        """Write rows with unique keys to shared scratch storage, partitioned by bucket."""
        checkpointed = CheckpointedTable.of(rows)
        bucket = F.pmod(F.hash(key), F.lit(checkpointed.count // rows_per_bucket + 1))
        bucketed = checkpointed.rows.withColumn(_BUCKET, bucket).repartition(_BUCKET)
        return cls(
            write_table(bucketed, new_scratch_path(rows.sparkSession), [_BUCKET]),
            key,
            bucket,
        )

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in `lookup_keys`, scanning only the matching buckets."""
        bucket_ids = [
            row[0] for row in lookup_keys.select(self.bucket).distinct().collect()
        ]
        pruned = self.rows.where(F.col(_BUCKET).isin(bucket_ids)).drop(_BUCKET)
        return pruned.join(
            lookup_keys.select(self.key).distinct(), self.key, "left_semi"
        )
