"""Corpus jobs, each applying an operator to full tables in a directory of Parquet inputs.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding), `pages` (page_id, url, html),
`labelled_urls` (url, blocked) and `url_rules` (verdict, host, path).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm import warc
from tollgauge.llm.collocations import mine_collocations
from tollgauge.llm.concatenation import WINDOW, concatenate_and_chunk
from tollgauge.llm.decontamination import build_contamination_report
from tollgauge.llm.divergence import audit_sources
from tollgauge.llm.language_model import fit_language_model, score_texts
from tollgauge.llm.near_duplicates import find_near_duplicate_groups
from tollgauge.llm.neighbours import search_embeddings
from tollgauge.llm.packing import CAPACITY, pack, tokenize_into_pieces
from tollgauge.llm.quality import QualityModel, fit_quality_model, grade_documents
from tollgauge.llm.token_counts import count_tokens
from tollgauge.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tollgauge.llm.url_filter import fit_url_model, classify_urls
from tollgauge.sources.storage import new_scratch_path

_TOKENIZER = "word_bpe_49k.json"
_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path to the word-level BPE tokenizer file in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER)


def held_out(folds: int = _CLASSIFIER_FOLDS) -> Column:
    """Return a predicate that selects one in `folds` documents as the holdout set for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model to predict `labels.toxic`, excluding holdout documents."""
    return fit_toxicity_model(docs, labels.where(~held_out()).select("doc_id", "toxic"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a three-grade quality model, excluding holdout documents.

    Grade 0 is junk, 1 is readable but toxic, and 2 is readable and not known to be toxic.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(quality == 0, 0).when(quality > 0, F.when(toxic > 0, 1).otherwise(2))
    return fit_quality_model(docs, labels.where(~held_out()).select("doc_id", grade))


def quality_grades(
    spark: SparkSession, data_dir: str, *, min_grade: int = 1
) -> DataFrame:
    """Grade every document, and keep those more likely than not to be at least `min_grade`."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return grade_documents(docs, model, min_grade)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 2,
    similarity: float = 0.8,
) -> DataFrame:
    """Group near-duplicate documents by shingle similarity, and flag one per group to keep."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words, similarity)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences using best-two-fit bin packing.

    Returns each piece's placement, with its token ids replaced by their CRC-32 checksum.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or get_default_tokenizer_path(), capacity
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return search_embeddings(embeddings, queries, k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    limit: int = CAPACITY,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those too long for one sequence."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file or get_default_tokenizer_path(), limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL by rule, falling back to a model trained on the labelled URLs."""
    pages, rules = (
        read_table(spark, data_dir, table) for table in ("pages", "url_rules")
    )
    return classify_urls(
        pages, fit_url_model(read_table(spark, data_dir, "labelled_urls")), rules
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 2
) -> DataFrame:
    """Score every document with an n-gram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(_LANGUAGE_MODEL_FOLDS)
    scored = score_texts(docs, fit_language_model(docs.where(~is_held_out), order))
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and its best-matching item."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, and read back each record's metadata.

    The reader validates every digest against the stored bytes, and any read fault fails the job.
    """
    output_dir = archive_dir or new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    fields, fault = F.col("fields"), F.col("fault")
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", fault, "offset", "file")
    )
    content_length = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    is_response = F.col("record_type") == warc.RESPONSE
    return warc.scan_archives(spark, output_dir).select(
        fields[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        F.when(fault.isNull(), F.col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        fields[warc.REFERS_TO_FIELD.lower()].cast("long").alias("refers_to"),
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, *, min_count: int = 100, top: int = 2_000
) -> DataFrame:
    """Rank each language's phrases by frequency relative to that expected from their parts."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), min_count, top=top
    )


def source_divergence(
    spark: SparkSession, data_dir: str, *, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Measure the divergence between each language's sources, and list overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents, top_terms
    )


def window_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """Concatenate and chunk documents into fixed-size windows, returning pieces with checksums."""
    docs = read_table(spark, data_dir, "documents")
    pieces = concatenate_and_chunk(
        docs, tokenizer_file or get_default_tokenizer_path(), window
    )
    with_checksums = pieces.withColumn("token_ids", F.crc32("token_ids"))
    return with_checksums.withColumnRenamed("token_ids", "ids_crc32")
