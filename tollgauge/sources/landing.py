"""Read landed Parquet files whose column names and types may differ between producers."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgauge.sources.conform import conform_schema, cast_errors
from tollgauge.sources.schemas import Schema
from tollgauge.sources.storage import file_signature, is_folder

_FAN_OUT = 16
_CAST_ERROR_SCHEMA = {"file": "string", "column_name": "string", "value": "string"}
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List `file`, `bytes` and `modified` for each data file under `path` without reading it."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "length", "modificationTime").toDF(
        "file", "bytes", "modified"
    )


def file_fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """Fingerprint each named path to detect added, removed or rewritten files."""
    folders = {name: path for name, path in paths.items() if is_folder(spark, path)}
    fingerprints = {name: file_signature(spark, path) for name, path in paths.items()}
    file_hashes = [
        list_landed_files(spark, path).select(
            F.lit(name).alias("name"), F.xxhash64("*").alias("state")
        )
        for name, path in folders.items()
    ]
    if file_hashes:
        folder_hashes = (
            reduce(DataFrame.union, file_hashes)
            .groupBy("name")
            .agg(F.hex(F.bit_xor("state")))
        )
        fingerprints.update(folder_hashes.collect())
    return fingerprints


def read_grouped_by_schema(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> list[DataFrame]:
    """Read a directory, or a subset of its `list_landed_files` rows, as one DataFrame per schema.

    Files that differ only in which columns they have may be merged, with missing columns as null.
    """

    def create_reader() -> DataFrameReader:
        return (
            spark.read.option("basePath", folder)
            if is_folder(spark, folder)
            else spark.read
        )

    def infer_schemas(
        paths: Sequence[str],
    ) -> Iterator[tuple[StructType, Sequence[str]]]:
        """Merge schemas on the executors in chunks, recursively splitting any that conflict.

        Chunks are contiguous because files that landed together usually share a schema.
        """
        chunk_size = -(-len(paths) // _FAN_OUT)
        chunks = [
            paths[start : start + chunk_size]
            for start in range(0, len(paths), chunk_size)
        ]
        for chunk, schema in zip(
            chunks,
            pool.map(lambda chunk: _try_merge_schemas(create_reader(), chunk), chunks),
        ):
            yield from infer_schemas(chunk) if schema is None else [(schema, chunk)]

    if files is None:
        if (schema := _try_merge_schemas(spark.read, [folder])) is not None:
            return [spark.read.schema(schema).parquet(folder)]
        files = list_landed_files(spark, folder)
    sorted_paths = (
        files.orderBy("modified", "file").select("file").toArrow()["file"].to_pylist()
    )
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_FAN_OUT) as pool:
        for schema, chunk in infer_schemas(
            [_GLOB_METACHARACTER.sub(r"\\\g<0>", file) for file in sorted_paths]
        ):
            paths_by_schema[schema.toDDL()] += chunk
    return [
        create_reader().schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def summarize_cast_errors(
    spark: SparkSession, folder: str, files: DataFrame, target_schema: Schema
) -> DataFrame:
    """Count failed casts (`bad_values`) per `file` and `column_name`, with an `example` value.

    `files` is a subset of the directory's `list_landed_files` rows. Only columns that need
    casting are read.
    """
    # The metadata path is a URI, so escape literal plus signs to avoid decoding them as spaces.
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    source_dfs = [] if files.isEmpty() else read_grouped_by_schema(spark, folder, files)
    error_dfs = (
        df.select(file_path, F.inline(cast_errors(df, target_schema)))
        for df in source_dfs
    )
    all_errors = reduce(
        DataFrame.union, error_dfs, conform_schema(spark.range(0), _CAST_ERROR_SCHEMA)
    )
    return all_errors.groupBy("file", "column_name").agg(
        F.count("*").alias("bad_values"), F.min("value").alias("example")
    )


def _try_merge_schemas(
    reader: DataFrameReader, paths: Sequence[str]
) -> StructType | None:
    """Return the merged schema of the files, or None if their column types conflict."""
    try:
        return reader.option("mergeSchema", True).parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None
