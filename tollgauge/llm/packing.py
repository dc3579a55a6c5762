"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the
pair of unpacked pieces that best fills the freed space, if that improves the fit (Friesen and
Langston, 1991). Pieces of equal length are interchangeable, so the plan for the whole corpus is
computed from a length histogram whose size depends only on the capacity. A distributed ranking
then maps each piece to its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, select_id_and_text, map_texts
from tollgauge.llm.ragged import Ragged, concat_ranges
from tollgauge.llm.token_ids import Encoder
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.sources.storage import checkpoint, materialize

CAPACITY = 2048

_BLOCK_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents into pieces with `doc_id`, `piece`, `start`, `length` and `token_ids`.

    `eos_id` is appended to each document. Only documents longer than `capacity` are split, into
    full pieces plus any remainder. `token_ids` holds little-endian unsigned 32-bit integers.
    Null or empty text produces only the EOS token. Duplicate rows and null ids are processed
    normally, other columns are ignored, and empty input returns no rows. Each task encodes
    `block_bytes` of text at a time; smaller values use less memory but are slower.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        eos_bytes = eos_id.to_bytes(4, "little")
        encoded_docs = [ids + eos_bytes for ids in encoder.value.encode(batch["text"])]
        piece_counts = np.array(
            [-(-len(ids) // (4 * capacity)) for ids in encoded_docs]
        )
        piece_indices = Ragged(concat_ranges(0, piece_counts), piece_counts)
        pieces = [
            ids[start : start + 4 * capacity]
            for ids in encoded_docs
            for start in range(0, len(ids), 4 * capacity)
        ]
        return {
            "doc_id": batch["doc_id"].take(piece_indices.rows),
            "piece": piece_indices.values.astype(np.int32),
            "start": piece_indices.values * capacity,
            "length": [len(piece) // 4 for piece in pieces],
            "token_ids": pieces,
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(select_id_and_text(docs), tokenize_batch, schema, block_bytes)


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Pack `histogram[n]` pieces of each length n into sequences of capacity `len(histogram) - 1`.

    Yields each packing pattern (piece counts by length) and the number of consecutive sequences
    that use it. Ties between pairs go to the most balanced pair, which saves the shortest pieces
    for later gaps.
    """
    remaining = histogram.copy()
    while remaining.any():
        greedy, gap = Counter(), len(remaining) - 1
        while len(candidates := np.flatnonzero(remaining[: gap + 1])):
            smallest = int(candidates[-1])
            greedy[smallest] = int(min(remaining[smallest], gap // smallest))
            remaining[smallest] -= greedy[smallest]
            gap -= smallest * greedy[smallest]
        pair = (
            _find_best_pair(remaining, smallest, smallest + gap)
            if gap and greedy.total() > 1
            else []
        )
        pattern = greedy + Counter(pair) - Counter([smallest] if pair else [])
        for length, count in greedy.items():
            remaining[length] += count
        # The pattern repeats while all the pieces used by the greedy fill and the swap are available.
        required = greedy + Counter(pair)
        repeats = 1 + int(
            min((remaining[n] - required[n]) // count for n, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _find_best_pair(
    remaining: np.ndarray, current_length: int, free_space: int
) -> list[int]:
    """Return the two lengths that best fill `free_space`, or [] if no pair exceeds `current_length`."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = (shorter + longer) * ((shorter < longer) | (remaining[shorter] > 1))
    if sums.max(initial=0) <= current_length:
        return []
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return [int(shorter[best_index]), int(longer[best_index])]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, with no gaps within a sequence.

    `pieces` must have `length`, plus `doc_id` and `piece` to break ties between equal lengths. Other
    columns are preserved, and existing `sequence_id` or `offset` columns are overwritten. Raises
    ValueError if a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    rank_col = "_" + max(pieces.columns, key=len)
    ranked = assign_surrogate_keys(
        checkpoint(pieces), rank_col, ["length", "doc_id", "piece"], after=-1
    )
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in ranked.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not from 1 to {capacity} tokens long"
        )
    plan = _assign_slots(histogram)

    def lookup_placement(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        slots = plan[np.searchsorted(plan[:, 0], ranks, side="right") - 1]
        first_rank, length, count, first_sequence, first_offset = slots.T
        repeat, index = np.divmod(ranks - first_rank, count)
        columns = {
            "sequence_id": first_sequence + repeat,
            "offset": first_offset + index * length,
        }
        return pa.record_batch(columns).to_struct_array()

    placement = F.arrow_udf(lookup_placement, "sequence_id long, offset long")(
        ranked[0]
    )
    return ranked.withColumns(
        {name: placement[name] for name in ("sequence_id", "offset")}
    ).drop(rank_col)


def _assign_slots(histogram: np.ndarray) -> np.ndarray:
    """Return (first rank, length, pieces per sequence, first sequence, offset) for each rank range."""
    next_rank = np.cumsum(histogram) - histogram
    sequence_id = 0
    slots = []
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append((next_rank[length], length, count, sequence_id, offset))
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return np.array(sorted(slots), np.int64)


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into `token_ids`, `doc_ids`, `offsets` and `starts`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "token_ids"))
    )
    # Repartition first: a sequence's pieces span partitions, so map-side aggregation would not help.
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ),
            "pieces.doc_id",
            "pieces.offset",
            "pieces.start",
        )
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets", "starts")
    )


def packed_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack `tokenize_into_pieces` output into training sequences, excluding token ids from the ranking."""
    keyed_pieces = materialize(
        pieces.withColumn("piece_key", F.monotonically_increasing_id())
    )
    plan = pack(keyed_pieces.select("piece_key", "doc_id", "piece", "length"), capacity)
    placements = CheckpointedTable.of(plan.select("piece_key", "sequence_id", "offset"))
    return build_training_sequences(
        keyed_pieces.join(placements.join_side, "piece_key")
    )
