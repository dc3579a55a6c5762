"""Run NumPy code over Arrow batches in Spark tasks with bounded memory usage."""

import ctypes
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.ragged import slice_by_weight

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use roughly 20x the size of the input text, plus a per-row overhead.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_PACKAGE = Path(__file__).parents[1]


def ship_package() -> None:
    """Distribute the package to the executors, once per application.

    This is a no-op if the package was imported from an archive, e.g. with `--py-files`.
    """
    sc = SparkSession.active().sparkContext
    archive = Path(sc._temp_dir, f"{_PACKAGE.name}-code.zip")
    if _PACKAGE.is_dir() and not archive.exists():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        sc.addPyFile(str(archive))


def _prepare_session() -> None:
    """Distribute the package and limit the Arrow batch size unless it is already configured.

    A task holds several copies of a batch off-heap, so with Spark's default of 64 MB, long texts
    would use much of an executor's memory overhead.
    """
    ship_package()
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


@contextmanager
def working_memory() -> Iterator[None]:
    """Reuse freed memory within the context, then release it to the OS.

    Spark keeps idle Python workers alive, and their memory counts against the executor's limit.
    """
    # After freeing a large block, glibc raises its mmap threshold and reuses smaller blocks.
    np.empty(24 << 20, np.uint8)
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def whole_text(text: Column | str) -> Column:
    """Sanitise text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def get_text_slices(*texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at row boundaries into slices with about `max_bytes` of text each."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return slice_by_weight(sizes + _ROW_OVERHEAD_BYTES, max_bytes)


def compute_text_metrics(
    func: Callable[..., Columns],
    schema: str,
    *texts: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to row slices of the sanitised texts, returning a struct matching `schema`."""
    _prepare_session()

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        slices = get_text_slices(*columns, max_bytes=max_bytes)
        results = (func(*[column[s] for column in columns]) for s in slices)
        with working_memory():
            return pa.concat_arrays(
                [pa.record_batch(cols).to_struct_array() for cols in results]
            )

    return F.arrow_udf(compute_metrics, schema)(*map(whole_text, texts))


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches, producing rows matching `schema`."""
    _prepare_session()

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with working_memory():
            yield from filter(len, map(pa.record_batch, transform(batches)))

    return df.mapInArrow(transform_partition, schema)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `transform` to each Arrow batch, producing any number of rows matching `schema`."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to batch slices with about `max_bytes` in the sanitised `text` column."""

    def transform_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            transform(batch[s])
            for s in get_text_slices(batch["text"], max_bytes=max_bytes)
        )

    return map_batches(
        df.withColumn("text", whole_text("text")), transform_slices, schema
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with columns added by operators."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def select_document_metrics(docs: DataFrame, metrics: Column) -> DataFrame:
    """Return `doc_id` and the flattened `metrics` struct for each document."""
    return (
        select_id_and_text(docs)
        .withColumn("measures", metrics)
        .select("doc_id", "measures.*")
    )
