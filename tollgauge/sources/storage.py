"""Shared storage: Parquet tables, checkpoints and scratch data that survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 24
_COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"
_COMPRESSION = "zstd"
# Always overwrite all partitions and write a success marker, regardless of cluster defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

SUCCESS_MARKER = "_SUCCESS"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tollgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tollgauge-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but use compressed Parquet to allow size estimates and column pruning."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=_COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small ones don't idle cores; return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _check_target_not_input(rows: DataFrame, path: str) -> None:
    """Raise if `rows` reads from `path`, since Spark deletes the target before reading input."""
    fs, target = _resolve_hadoop_path(rows.sparkSession, path)
    if fs.exists(target):
        target_uri = urlsplit(fs.makeQualified(target).toUri().toString())
        for uri in map(urlsplit, rows.inputFiles()):
            if uri.netloc == target_uri.netloc and f"{uri.path}/".startswith(
                f"{target_uri.path}/"
            ):
                raise ValueError(
                    f"{path} cannot be replaced by rows that are read from it"
                )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    _check_target_not_input(rows, path)
    writer = (
        rows.write.mode("overwrite")
        .options(**_FULL_OVERWRITE_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer.parquet(
        path, compression=rows.sparkSession.conf.get(_COMPRESSION_SETTING, _COMPRESSION)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    Without them, each task sorts and spills all its rows before writing. The setting is never
    restored, because that would fail any write that another thread has already planned with it.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)


def overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in `rows` and return the full table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def publish_view(
    spark: SparkSession, view_name: str, path: str, columns: Sequence[str] = ("*",)
) -> None:
    """Register a temp view that selects columns or SQL expressions from a Parquet table.

    A view defined in SQL lists its files on every query, so it stays valid after a reload.
    """
    escaped_path = path.replace("`", "``")
    query = f"SELECT {', '.join(columns)} FROM parquet.`{escaped_path}`"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{view_name}` AS {query}")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def file_signature(spark: SparkSession, file: str) -> str:
    """Return a file's full path, size and modification time, or "missing" if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, file)
    if not fs.exists(path):
        return "missing"
    status = fs.getFileStatus(path)
    return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its size in bytes."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    return {status.getPath().toString(): status.getLen() for status in statuses}


def is_empty_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists but has no data, e.g. after an interrupted overwrite."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(path):
        return False
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if name == SUCCESS_MARKER or not name.startswith(("_", ".")):
            return False
    return True


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a success marker."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a success marker for writers that do not produce one, such as model writers."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(path).close()


def write_json(spark: SparkSession, file: str, data: Mapping[str, object]) -> None:
    """Write a small mapping as JSON, overwriting any existing file."""
    fs, path = _resolve_hadoop_path(spark, file)
    with closing(fs.create(path)) as stream:
        stream.write(json.dumps(data, indent=2, sort_keys=True).encode())


def read_json(spark: SparkSession, file: str) -> dict | None:
    """Read a JSON file, or return None if it is missing or invalid, e.g. after a partial write."""
    fs, path = _resolve_hadoop_path(spark, file)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def replace_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the extension of the part files that Spark has just written to a directory."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*{old_suffix}")
    for status in fs.globStatus(pattern):
        file = status.getPath()
        _, target = _resolve_hadoop_path(
            spark, file.toString().removesuffix(old_suffix) + new_suffix
        )
        if not fs.rename(file, target):
            raise OSError(f"{file} could not be renamed")
