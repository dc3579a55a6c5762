"""General DataFrame helpers for unions, deduplication and global aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, treating null as lowest.

    Spark applies the rank limit in every task before the shuffle, so a hot key shuffles only
    one row per task. This also takes less time and memory than aggregating wide rows.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.where(F.col("_place") == 1).drop("_place")


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows that share a key are identical."""
    return latest_per_key(df, keys, order_by=keys)


def distinct_events(usage: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `usage_id` and the given columns, deduplicated by `usage_id`."""
    return deduplicate(usage.select("usage_id", *columns), ["usage_id"])


def changed_rows(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two snapshots, as `earlier` and `later` structs.

    Each snapshot must have one row per key. Comparisons are null-safe, and a row missing from
    one snapshot has a null struct on that side.
    """

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*earlier.columns).alias(name)
        )

    joined = to_structs(earlier, "earlier").join(
        to_structs(later, "later"), "key", "full"
    )
    return joined.where("earlier IS DISTINCT FROM later").drop("key")


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use with any DataFrame."""
    return df.agg(aggregate).scalar()


def max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of `key`, or 0 if the DataFrame is empty."""
    return df.agg(F.zeroifnull(F.max(key))).first()[0]


def summary_rows(df: DataFrame, summaries: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute one row for each mapping of column names to aggregates, in a single pass."""
    structs = [
        F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in summaries
    ]
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of `createDataFrame`."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.tvf.inline(F.array(*structs))
