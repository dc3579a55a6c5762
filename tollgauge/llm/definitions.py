"""Brute-force DuckDB reference queries that the tests use to validate some of the corpus jobs."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


NEAR_DUPLICATES = _read_sql("near_duplicates")
BENCHMARK_CONTAMINATION = _read_sql("benchmark_contamination")
WORD_COUNT_SCORES = _read_sql("word_count_scores")
PHRASE_COLLOCATIONS = _read_sql("phrase_collocations")
SOURCE_DIVERGENCE = _read_sql("source_divergence")
