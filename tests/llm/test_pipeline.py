"""Each pipeline stage removes exactly the test documents designed to trigger it."""

import random
import struct
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    get_tokenizer_path,
)
from tests.support import collect_dicts
from tollgauge.llm.quality import drop_low_quality

BENCHMARK_ITEM = generate_text("item", 30)


def generate_toxic_text(seed):
    """Generate text containing a nonsense word as a placeholder for toxic language."""
    words = [*generate_text(seed).split(), "zork", "zork"]
    return " ".join(random.Random(seed).sample(words, len(words)))


def write_corpus(spark, data_dir, rows, labels):
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(
            spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": table(
            spark, [(0, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def unpack_documents(sequences):
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        token_ids = struct.unpack(f"<{len(row['token_ids']) // 4}I", row["token_ids"])
        assert len(token_ids) <= 2048
        bounds = zip(row["offsets"], [*row["offsets"][1:], len(token_ids)])
        for doc_id, start, (offset, end) in zip(row["doc_ids"], row["starts"], bounds):
            assert start not in pieces_by_doc[doc_id]
            pieces_by_doc[doc_id][start] = token_ids[offset:end]
    return {
        key: [token for pos in sorted(pieces) for token in pieces[pos]]
        for key, pieces in pieces_by_doc.items()
    }


def test_each_stage_filters_previous_stage_output(spark, tmp_path, monkeypatch):
    def checked_drop_low_quality(docs_df, model):
        assert model.grades.tolist() == [0, 1, 2]
        return drop_low_quality(docs_df, model)

    monkeypatch.setattr(corpus_pipeline, "drop_low_quality", checked_drop_low_quality)
    dropped_by_stage = {
        "toxicity": {n: generate_toxic_text(n) for n in range(200, 260)},
        "quality": {
            n: generate_text(n).upper().replace(" ", "!! ") for n in range(300, 360)
        },
        "near_duplicates": {400: generate_text(1), 401: generate_text(2) + " coda"},
        "decontamination": {500: f"{generate_text(500, 400)} {BENCHMARK_ITEM}"},
    }
    clean_rows = [*[(n, generate_text(n)) for n in range(200)], *EDGE_CASE_ROWS]
    rows = clean_rows + [
        row for texts in dropped_by_stage.values() for row in texts.items()
    ]
    labels = [(n, int(n < 300), int(200 <= n < 300)) for n in range(-4, 360, 2)]
    data_dir = write_corpus(
        spark, tmp_path, rows, [*labels, (1, None, None), (None, 0, 1)]
    )
    sequences = collect_dicts(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    )

    remaining_ids = {doc_id for doc_id, _ in rows}
    for stage, dropped_docs in dropped_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "out" / f"{stage}.parquet"))
        remaining_ids -= set(dropped_docs)
        assert stage_df.columns == make_documents_df(spark, []).columns
        assert {
            row["doc_id"] for row in collect_dicts(stage_df.select("doc_id"))
        } == remaining_ids
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    assert unpack_documents(sequences) == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in clean_rows
    }


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:3]], ids=["no documents", "only empty texts"]
)
def test_corpus_without_words_or_labels_passes_through(spark, tmp_path, rows):
    sequences = collect_dicts(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    )
    assert unpack_documents(sequences) == {doc_id: [0] for doc_id, _ in rows}
