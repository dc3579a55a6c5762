"""Tests that documents round-trip through concatenation and chunking into contiguous windows."""

import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    get_tokenizer_path,
)
from tests.support import get_physical_plan, collect_dicts
from tollgauge.llm import jobs
from tollgauge.llm.concatenation import (
    END_ID,
    WINDOW,
    concatenate_and_chunk,
    build_window_sequences,
)

ROWS = [
    *[(n, generate_text(n, n * 7 % 150)) for n in range(120)],
    *EDGE_CASE_ROWS,
    (-8, "a <|endoftext|> b"),
]


def reference_token_ids(rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, (*encoding.ids, END_ID))
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def unpack_token_ids(token_ids):
    return struct.unpack(f"<{len(token_ids) // 4}I", token_ids)


def sort_and_validate_pieces(pieces, window_size):
    """Sort pieces by position and assert that they are contiguous and cross no window boundary."""
    pieces = sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"]))
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, window_size)
        assert 0 < piece["length"] <= window_size - piece["offset"]
        position += piece["length"]
    return pieces


def reconstruct_documents(pieces):
    doc_counts, token_ids = Counter(), []
    for piece in pieces:
        assert piece["start"] == len(token_ids)
        token_ids += unpack_token_ids(piece["token_ids"])
        if len(token_ids) == piece["doc_tokens"]:
            doc_counts[piece["doc_id"], tuple(token_ids)] += 1
            token_ids = []
    assert not token_ids
    return doc_counts


def test_assigns_each_token_to_one_piece_without_shuffle(spark):
    docs = (
        make_documents_df(spark, ROWS)
        .withColumnRenamed("row", "partition")
        .repartition(5)
    )
    pieces = concatenate_and_chunk(docs, get_tokenizer_path(), window=100)
    assert "Exchange" not in get_physical_plan(pieces)
    assert reconstruct_documents(
        sort_and_validate_pieces(collect_dicts(pieces), 100)
    ) == Counter(reference_token_ids(ROWS))


def test_checksums_match_reference_tokenizer_on_sample_data(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in run_corpus_sql(small_dir, "FROM documents")
    ]
    token_ids_by_doc = dict(reference_token_ids(rows))
    pieces = sort_and_validate_pieces(
        collect_dicts(jobs.window_pieces(spark, small_dir)), WINDOW
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        doc_token_ids = token_ids_by_doc[piece["doc_id"]]
        piece_token_ids = doc_token_ids[
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{len(piece_token_ids)}I", *piece_token_ids)
        )
        assert piece["doc_tokens"] == len(doc_token_ids)


@pytest.mark.parametrize("scattered", [False, True])
def test_documents_can_be_reconstructed_from_boundaries(spark, scattered):
    pieces = concatenate_and_chunk(
        make_documents_df(spark, ROWS).repartition(5), get_tokenizer_path(), 100
    )
    pieces = pieces.repartition(3) if scattered else pieces
    recovered_pieces = [
        boundary
        | {"sequence_id": sequence["sequence_id"]}
        | {
            "token_ids": sequence["token_ids"][4 * boundary["offset"] :][
                : 4 * boundary["length"]
            ]
        }
        for sequence in collect_dicts(build_window_sequences(pieces, 100))
        for boundary in sequence["boundaries"]
    ]
    assert reconstruct_documents(
        sort_and_validate_pieces(recovered_pieces, 100)
    ) == Counter(reference_token_ids(ROWS))


@pytest.mark.parametrize(
    "tokens, last", [(8, [2] * 8), (12, [2] * 4), (11, [2] * 3 + [7] * 5)]
)
def test_last_window_is_padded_unless_length_is_power_of_two(spark, tokens, last):
    null_text_docs = make_documents_df(
        spark, [(n, None) for n in range(tokens)]
    ).repartition(14)
    sequences = build_window_sequences(
        concatenate_and_chunk(null_text_docs, get_tokenizer_path(), 8), 8, pad_id=7
    )
    assert (
        list(
            unpack_token_ids(
                collect_dicts(sequences.orderBy("sequence_id"))[-1]["token_ids"]
            )
        )
        == last
    )


def test_empty_input_returns_no_windows(spark):
    pieces = concatenate_and_chunk(make_documents_df(spark, []), get_tokenizer_path())
    assert collect_dicts(pieces) == collect_dicts(build_window_sequences(pieces)) == []
