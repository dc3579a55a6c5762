"""All-pairs processing of two tables within each block, split into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollgauge.llm.batches import Columns
from tollgauge.operators.joins import CheckpointedTable


def meet_in_tiles(
    left: DataFrame,
    right: DataFrame,
    rows_per_side: int,
    tile_func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to every tile of each `block` in both tables, returning rows with `schema`.

    Each side of a block is hash-partitioned by its first column into buckets of about `rows_per_side`
    rows, and a tile pairs one bucket from each side. Both tables are read twice.
    """
    bucket_counts = [
        df.groupBy("block").agg(F.ceil(F.count("*") / rows_per_side).alias(f"{axis}s"))
        for axis, df in (("row", left), ("column", right))
    ]
    grid_shapes = CheckpointedTable.of(
        bucket_counts[0].join(bucket_counts[1], "block")
    ).join_side
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def group_by_tile(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        bucket = F.pmod(F.hash(df.columns[0]), f"{axis}s").alias(axis)
        replica = F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1)).alias(
            other_axis
        )
        replicated = df.join(grid_shapes, "block").select(*df.columns, bucket, replica)
        return replicated.toDF(*replicated.columns).groupBy("block", "row", "column")

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            pa.table(tile_func(left_rows, right_rows))
            if len(left_rows) and len(right_rows)
            else empty_result
        )

    tiles = group_by_tile(left, "row", "column").cogroup(
        group_by_tile(right, "column", "row")
    )
    return tiles.applyInArrow(process_tile, schema)
