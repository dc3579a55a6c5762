"""Sequence packing follows best-two-fit and preserves every document's tokens."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    table,
    get_tokenizer_path,
)
from tests.support import collect_by_key, collect_dicts
from tollgauge.llm import jobs
from tollgauge.llm.packing import (
    best_two_fit,
    pack,
    tokenize_into_pieces,
    build_training_sequences,
)


def get_planned_sequences(lengths, capacity):
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def reference_packing(lengths, capacity):
    remaining, sequences = Counter(lengths), []
    while remaining:
        sequence = []
        for length in sorted(remaining.elements(), reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
        available_space = capacity - sum(sequence[:-1])
        candidate_pairs = combinations(
            sorted((remaining - Counter(sequence)).elements()), 2
        )
        better_pairs = [
            pair
            for pair in candidate_pairs
            if sequence[-1] < sum(pair) <= available_space
        ]
        if better_pairs and len(sequence) > 1:
            sequence[-1:] = max(better_pairs, key=lambda pair: (sum(pair), pair))
        remaining -= Counter(sequence)
        sequences.append(sorted(sequence))
    return sequences


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            pieces[
                doc_id,
                piece_index,
                start,
                token_ids[start : start + capacity].tobytes(),
            ] += 1
    return pieces


def test_replacing_smallest_piece_with_pair_saves_a_sequence():
    assert get_planned_sequences([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_plan_matches_reference_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=80)
    assert get_planned_sequences(lengths, 40) == reference_packing(lengths, 40)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_tokens_of_edge_case_rows(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "it's<|endoftext|>'S e ́"),
    ]
    rows += [(seed, generate_text(seed, seed)) for seed in range(4, 60)]
    packed_df = pack(
        tokenize_into_pieces(
            make_documents_df(spark, rows), get_tokenizer_path(name), 64
        ),
        64,
    )
    sequences = collect_by_key(build_training_sequences(packed_df), "sequence_id")
    pieces = collect_dicts(packed_df)

    def read_piece(piece):
        token_bytes = sequences[piece["sequence_id"]]["token_ids"][
            4 * piece["offset"] :
        ]
        return (
            piece["doc_id"],
            piece["piece"],
            piece["start"],
            token_bytes[: 4 * piece["length"]],
        )

    assert Counter(map(read_piece, pieces)) == expected_pieces(
        rows, get_tokenizer_path(name), 64
    )
    sequence_lengths = [
        len(sequence["token_ids"]) // 4 for sequence in sequences.values()
    ]
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) == sum(
        piece["length"] for piece in pieces
    )


def test_sample_documents_are_packed_near_optimally(spark, medium_dir):
    pieces = collect_dicts(jobs.packed_pieces(spark, medium_dir))
    rows = [
        (row["doc_id"], row["text"])
        for row in run_corpus_sql(medium_dir, "FROM documents")
    ]
    reference_pieces = expected_pieces(rows, get_tokenizer_path(), 2048)
    expected = [
        (*key, zlib.crc32(token_bytes)) for *key, token_bytes in reference_pieces
    ]
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["ids_crc32"]) for row in pieces
    ]
    assert sorted(actual) == sorted(expected)
    min_sequences = sum(row["length"] for row in pieces) / 2048
    assert len({row["sequence_id"] for row in pieces}) < 1.01 * min_sequences


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = table(
        spark, [(1, 0, length)], doc_id=pa.int64(), piece=pa.int32(), length=pa.int64()
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(pieces_df, 10)


def test_overwrites_existing_output_columns(spark):
    pieces_df = spark.range(3).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "5 AS length",
        "'old' AS sequence_id",
        "NULL AS offset",
    )
    packed_df = pack(pieces_df, 10)
    assert sorted(packed_df.collect()) == [
        (0, 0, 5, 0, 0),
        (1, 0, 5, 0, 5),
        (2, 0, 5, 1, 0),
    ]
    assert collect_dicts(pack(pieces_df.limit(0), 10)) == []
