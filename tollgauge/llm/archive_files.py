"""Rename and stream files on executors, which Spark's readers and writers do not support.

Tasks access files through PyArrow, which supports local file systems, HDFS and object stores.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_batches
from tollgauge.sources.landing import list_landed_files
from tollgauge.sources.storage import checkpoint, replace_suffix


def locate(file: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", file), safe="/:@"))


def can_open_with_pyarrow(files: DataFrame) -> bool:
    """Return whether PyArrow can access the files in the first column, checking only one row."""
    first_row = files.first()
    try:
        return first_row is None or _is_file(*locate(first_row[0]))
    except (OSError, pa.ArrowException):
        return False


def rename_part_files(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of the part files that Spark just committed to a new directory."""

    def rename_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for file_system, path in map(locate, batch["file"].to_pylist()):
            target_path = path.removesuffix(old) + new
            # On a task retry, some files may already have been renamed.
            if _is_file(file_system, path) or not _is_file(file_system, target_path):
                file_system.move(path, target_path)
        yield {"file": batch["file"]}

    files_df = checkpoint(
        list_landed_files(spark, folder).where(F.col("file").endswith(old))
    )
    if can_open_with_pyarrow(files_df):
        map_batches(files_df, rename_batch, "file string").count()
    else:
        replace_suffix(spark, folder, old, new)


def _is_file(file_system: FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type == FileType.File
