"""Sequence packing that concatenates documents and chunks them into fixed-length windows.

The first pass tokenizes each partition and computes its running token count. A prefix sum over
the partition totals gives the second pass each document's global offset, which determines where
to split it. This requires no token shuffle, and only the last window can need padding.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_partitions,
    get_text_slices,
    whole_text,
)
from tollgauge.llm.ragged import Ragged, concat_ranges, run_starts
from tollgauge.llm.token_ids import Encoder
from tollgauge.sources.storage import materialize

WINDOW = 4096
END_ID = 2

_ID_BYTES = 4
_BLOCK_BYTES = 4 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_BOUNDARY_COLUMNS = ("offset", "doc_id", "start", "length", "doc_tokens")


def concatenate_and_chunk(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Concatenate documents and split them at window boundaries, returning one row per piece.

    Each document is encoded as its token ids followed by `end_id`, totalling `doc_tokens` tokens.
    A piece holds `length` tokens from position `start`, stored in `token_ids` as little-endian
    uint32 values, and is placed at `offset` in window `sequence_id`. Windows are numbered from 0,
    and all but the last are full. Documents follow the partition order of `docs`. The first pass
    is materialized so that task retries cannot change that order.

    Null or empty text produces only `end_id`, and long text spans as many windows as needed.
    Duplicate rows and null ids are processed like any other row. Columns other than `doc_id` and
    `text` are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one token")
    tokenized = materialize(_tokenize_documents(docs, tokenizer_file, end_id))
    partition_offsets = docs.sparkSession.sparkContext.broadcast(
        _compute_partition_offsets(tokenized)
    )

    def split_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_starts = (
            partition_offsets.value[batch["partition"].to_numpy()]
            + batch["before"].to_numpy()
        )
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (doc_ends - 1) // window - doc_starts // window + 1
        windows = Ragged(
            concat_ranges(doc_starts // window, piece_counts), piece_counts
        )
        doc_indices = windows.rows
        window_starts = windows.values * window
        piece_starts = np.maximum(doc_starts[doc_indices], window_starts)
        lengths = (
            np.minimum(doc_ends[doc_indices], window_starts + window) - piece_starts
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "token_ids": _rechunk_token_ids(batch["token_ids"], lengths),
            "doc_tokens": batch["doc_tokens"].take(doc_indices),
            "sequence_id": windows.values,
            "offset": piece_starts - window_starts,
        }

    return map_batches(tokenized, split_documents, _PIECE_SCHEMA)


def build_window_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, `token_ids` and document `boundaries`.

    Each boundary holds a piece's `offset`, `doc_id`, `start`, `length` and `doc_tokens`, which a
    trainer uses to build attention masks and position ids. Short sequences are padded to `window`
    with `pad_id`, unless their length is a power of two. Adjacent pieces are merged map-side, so
    only windows that span batches are shuffled.
    """
    boundary = F.struct(*_BOUNDARY_COLUMNS).alias("boundary")
    projected = pieces.select("sequence_id", "offset", "length", "token_ids", boundary)
    boundaries_type = f"array<{projected.schema['boundary'].dataType.simpleString()}>"
    schema = (
        f"sequence_id long, length long, token_ids binary, boundaries {boundaries_type}"
    )
    segments = map_batches(projected, _merge_adjacent_pieces, schema)

    sorted_segments = F.sort_array(F.collect_list(F.struct("boundaries", "token_ids")))
    merged = (
        segments.where(F.col("length") < window)
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.aggregate(
                sorted_segments["token_ids"],
                F.lit(b""),
                lambda acc, x: F.concat(acc, x),
            ),
            F.flatten(sorted_segments["boundaries"]),
        )
        .toDF(*segments.columns)
    )
    padded = merged.withColumn(
        "token_ids", F.concat("token_ids", _padding(window, pad_id))
    )
    return segments.where(F.col("length") >= window).union(padded)


def _tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize each document and record its token offset (`before`) within its `partition`."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json))
    eos_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total_tokens = 0
        for batch in batches:
            for block in get_text_slices(batch["text"], max_bytes=_BLOCK_BYTES):
                token_ids = [
                    ids + eos_bytes
                    for ids in encoder.value.encode(batch["text"][block])
                ]
                lengths = np.array(
                    [len(ids) // _ID_BYTES for ids in token_ids], np.int64
                )
                yield {
                    "doc_id": batch["doc_id"][block],
                    "partition": batch["partition"][block],
                    "before": total_tokens + np.cumsum(lengths) - lengths,
                    "doc_tokens": lengths,
                    "token_ids": token_ids,
                }
                total_tokens += lengths.sum()

    columns = {"text": whole_text("text"), "partition": F.spark_partition_id()}
    schema = (
        "doc_id long, partition int, before long, doc_tokens long, token_ids binary"
    )
    return map_partitions(
        select_id_and_text(docs).withColumns(columns), tokenize, schema
    )


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, collecting only one total per partition."""
    partition_totals = tokenized.groupBy("partition").agg(F.sum("doc_tokens")).toArrow()
    partition_ids, token_counts = (
        column.to_numpy() for column in partition_totals.columns
    )
    totals = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    totals[partition_ids] = token_counts
    return np.cumsum(totals) - totals


def _rechunk_token_ids(token_ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Regroup token ids into rows of the given lengths, in order and without copying the data."""
    token_ids = token_ids.cast(pa.binary())
    _, offsets, data = token_ids.buffers()
    base_offset = np.frombuffer(offsets, np.int32)[token_ids.offset]
    new_offsets = pa.py_buffer(
        np.cumsum(np.append(base_offset, _ID_BYTES * lengths), dtype=np.int32)
    )
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, new_offsets, data])


def _merge_adjacent_pieces(pieces: pa.RecordBatch) -> Iterator[Columns]:
    """Merge pieces that are adjacent both in the batch and in their window."""
    sequence_ids, offsets, lengths = (pieces[column].to_numpy() for column in range(3))
    shifts = np.cumsum(lengths) - lengths - offsets
    segment_starts = np.union1d(run_starts(sequence_ids), run_starts(shifts))
    segment_lengths = np.add.reduceat(lengths, segment_starts)
    yield {
        "sequence_id": sequence_ids[segment_starts],
        "length": segment_lengths,
        "token_ids": _rechunk_token_ids(pieces["token_ids"], segment_lengths),
        "boundaries": pa.ListArray.from_arrays(
            [*segment_starts, len(pieces)], pieces["boundary"]
        ),
    }


def _padding(window: int, pad_id: int) -> Column:
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        window - F.col("length")
    )
    pad_hex = F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    return F.unhex(F.repeat(pad_hex, pad_length.cast("int")))
