"""Tests that pointer sorting and the source divergence audit match reference implementations."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_source_documents_df,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_dicts
from tollgauge.llm import definitions, jobs
from tollgauge.llm.divergence import audit_sources
from tollgauge.llm.pointer_sort import sort_pointers
from tollgauge.llm.words import split_to_pointers

TOKENS = st.builds(
    str.__add__,
    st.sampled_from(["", "a" * 7, "a" * 8, "a" * 16, "a" * 71, "b" * 300]),
    st.text("abé\U0001f600￮", min_size=1, max_size=3),
)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


def reference_audit(rows, min_documents=3, top_terms=200, smoothing=1):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    audit = []
    for lang, source, text in rows:
        term_counts[lang or "", source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def get_distribution(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(counts[term] + smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocabulary
        }

    def chi_squared_by_term(p, q):
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}

    for (lang, source), source_counts in term_counts.items():
        counts_by_source = {
            key[1]: counts for key, counts in term_counts.items() if key[0] == lang
        }
        p, q = get_distribution(lang, source_counts), get_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        del counts_by_source[source]
        parts = {
            "pair": {
                key: sum(
                    chi_squared_by_term(
                        p, get_distribution(lang, counts_by_source[key])
                    ).values()
                )
                for key in counts_by_source
            },
            "term": {
                key: divergence
                for key, divergence in chi_squared_by_term(p, q).items()
                if source_counts[key] and p[key] > q[key]
            },
        }
        for part, values in parts.items():
            items = sorted(values, key=lambda item: (-values[item], item.encode()))
            audit += [
                dict(
                    lang=lang,
                    source=source,
                    part=part,
                    item=item,
                    value=values[item],
                    rank=rank,
                )
                for rank, item in enumerate(
                    items if part == "pair" else items[:top_terms], 1
                )
            ]
    return audit


@settings(deadline=None)
@given(st.lists(st.lists(TOKENS, max_size=60), max_size=5))
@example([[]])
def test_pointer_sort_matches_token_sort_order(texts):
    tokens = [token.encode() for text in texts for token in text]
    sliced = pa.array(["skipped", *map(" ".join, texts)])[1:]
    order, is_first = sort_pointers(split_to_pointers(sliced, b" "))
    assert order.tolist() == sorted(range(len(tokens)), key=tokens.__getitem__)
    assert [tokens[index] for index in order[is_first]] == sorted(set(tokens))


def test_audit_matches_reference_sql_on_sample_data(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, definitions.SOURCE_DIVERGENCE)
    assert_same_rows(collect_dicts(jobs.source_divergence(spark, medium_dir)), expected)


def test_handles_edge_cases_ties_and_groups_without_terms(spark):
    rows = [("en", f"s{n % 3}", text) for n, (_, text) in enumerate(EDGE_CASE_ROWS)]
    rows += [
        ("en", "silent", "12 34"),
        ("en", None, "It's İ_É é[a]`z{" + "x" * 5_000),
    ] * 3
    rows += [
        (None, "one", "tie knot"),
        ("", "two", "tie knot"),
        (None, None, "other"),
    ] * 3
    rows += [("rare", "one", "once"), ("rare", "two", None), ("alone", "one", "word")]
    assert_same_rows(
        collect_dicts(audit_sources(make_source_documents_df(spark, rows))),
        reference_audit(rows),
    )


def test_tiled_audit_matches_reference_for_many_sources_and_terms(spark, as_if_huge):
    rows = [
        ("en", f"s{n % 11}" if n % 3 else "hot", generate_text(n, n % 40))
        for n in range(90)
    ]
    audit = audit_sources(make_source_documents_df(spark, rows), 2, 5, 3, tile=(40, 3))
    assert_same_rows(collect_dicts(audit), reference_audit(rows, 2, 5, 3))


def test_empty_input_returns_empty_audit(spark):
    assert collect_dicts(audit_sources(make_source_documents_df(spark, []))) == []
