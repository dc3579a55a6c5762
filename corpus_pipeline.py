"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage but the last preserves its input columns.

All stages treat null text as empty, process long text without truncation, accept extra nullable
columns with any name, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tollgauge.llm import jobs
from tollgauge.llm.batches import SLICE_BYTES, working_memory
from tollgauge.llm.decontamination import drop_contaminated
from tollgauge.llm.near_duplicates import drop_near_duplicates
from tollgauge.llm.packing import packed_sequences, tokenize_into_pieces
from tollgauge.llm.quality import drop_low_quality
from tollgauge.llm.toxicity import drop_toxic
from tollgauge.sources.storage import new_scratch_path, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic. Empty texts are kept; duplicates get the same prediction."""
    with working_memory():
        return drop_toxic(
            docs,
            jobs.train_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels")),
        )


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality. If no document is labelled, all are kept.

    The model is trained on the unfiltered `documents` table, which still includes the toxic
    documents that make up the middle grade.
    """
    training_docs, labels = (
        jobs.read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    with working_memory():
        return drop_low_quality(docs, jobs.train_quality_model(training_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest id, from each cluster of near-duplicates.

    Documents are clustered by five-word shingle similarity with a threshold of 0.8. Rows with
    empty text or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    An item with fewer than five words matches when all its words appear consecutively.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 token ids, recording piece boundaries."""
    # Upstream shuffles have grown the executor heaps, leaving less memory for Python workers.
    pieces = tokenize_into_pieces(
        docs, jobs.get_default_tokenizer_path(), block_bytes=SLICE_BYTES
    )
    return packed_sequences(pieces)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written to `<stage>.parquet` under `out_dir` (by default, a shared
    scratch directory) and then read back.
    """
    base_path = out_dir or new_scratch_path(spark)
    df = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = write_table(stage(spark, df, sf_dir), f"{base_path}/{name}.parquet")
    return df
