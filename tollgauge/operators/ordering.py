"""Operations that need a global ordering, without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.operators.joins import hot_key_predicate
from tollgauge.sources.storage import checkpoint

_RANGE = "_range"
_POSITION = "_position"
# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding each row's partition ID and position within the partition.

    Spark samples the range bounds, so the result is checkpointed to keep them stable downstream.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        partitioned.withColumns({_RANGE: F.spark_partition_id(), _POSITION: position})
    )


def assign_surrogate_keys(
    df: DataFrame,
    key_name: str,
    order_by: Sequence[Column | str],
    after: Column | int = 0,
) -> DataFrame:
    """Prepend a `key_name` column of consecutive surrogate keys starting at `after` + 1.

    The keys are deterministic if `order_by` has no ties. Only one row count per partition is
    collected to the driver.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned.groupBy(_RANGE).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(counts, initial=0)))
    key = F.col(_POSITION) + offsets[F.col(_RANGE)] + after + 1
    return partitioned.select(key.alias(key_name), *df.columns)


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null if none exists.

    To avoid skew, hot keys are range-partitioned. The last row of each partition supplies the
    lag value for the first row of the next.
    """
    value = F.struct(*columns)
    lagged = F.lag(value).over(Window.partitionBy(key).orderBy(*order_by))
    is_hot = hot_key_predicate(df, [key])
    if is_hot is None:
        return df.withColumn("previous", lagged)

    partitioned = _range_partition_and_sort(df.where(is_hot), [key, *order_by])
    partitioned = partitioned.withColumn("_piece", F.struct(key, _RANGE))
    cross_partition_window = Window.partitionBy(f"_piece.{key}").orderBy(
        f"_piece.{_RANGE}"
    )
    boundary_rows = (
        partitioned.groupBy("_piece")
        .agg(F.max_by(value, _POSITION).alias("_last"))
        .select(
            "_piece", F.lag("_last").over(cross_partition_window).alias("_handed_over")
        )
    )
    partition_lag = F.lag(value).over(Window.partitionBy("_piece").orderBy(_POSITION))
    hot_rows = partitioned.join(boundary_rows, "_piece").select(
        *df.columns, F.coalesce(partition_lag, "_handed_over").alias("previous")
    )
    return df.where(~is_hot).withColumn("previous", lagged).unionByName(hot_rows)
