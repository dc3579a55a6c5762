"""Small test corpora and helpers. All texts defined here are synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa

SYLLABLES = "ba ke di fo gu ha je li mo nu pa re si to vu wé zo".split()
VOCABULARY = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]
# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "row",
    "measures",
    "digest",
    "length",
    "text_hash",
    "kept",
]


def generate_text(seed, num_words=60):
    """Generate random text that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


LONG_TEXT = generate_text("long", 300_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "word"),
    (-5, LONG_TEXT),
    (-6, generate_text("twice")),
    (-6, generate_text("twice")),
    (None, generate_text("nameless")),
    (-7, "x" * 5_000 + " 中文 \x00 Straße İ 😀"),
]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, plus null columns with conflicting names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    extra_columns = {
        name: pa.nulls(len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def make_source_documents_df(spark, rows):
    """Build a DataFrame from (lang, source, text) rows, plus columns with conflicting names."""
    extra_columns = ["term", "count", "phrase", "prefix", "seed", "rank", "p", "a"]
    column_types = dict.fromkeys(
        ["lang", "source", "text", *extra_columns], pa.string()
    )
    return table(
        spark, [(*row, *extra_columns) for row in rows], **column_types
    ).repartition(3)


def table(spark, rows, **column_types):
    """Build a DataFrame from tuples, using the given column names and Arrow types."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def split_on_whitespace(text):
    """Lowercase ASCII letters and split on ASCII whitespace, returning the words as bytes."""
    return (text or "").encode().lower().split()


def extract_alphanumeric_words(text):
    """Return the lowercased runs of letters and digits."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_shingles(words, shingle_size):
    """Return the set of word shingles of the given size."""
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def get_tokenizer_path(filename="word_bpe_49k.json"):
    """Return the path to a tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def run_corpus_sql(data_dir, query, **tables):
    """Run a DuckDB query on the sample corpus and any extra tables, returning rows as dicts."""
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, rows in tables.items():
            conn.register(name, rows)
        return conn.sql(query).to_arrow_table().to_pylist()
