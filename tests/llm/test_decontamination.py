"""Tests that containment search matches a brute-force comparison of all item-document pairs."""

import pyarrow as pa

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_alphanumeric_words,
    make_documents_df,
    generate_text,
    get_shingles,
    run_corpus_sql,
    table,
)
from tests.support import assert_same_rows, collect_dicts
from tollgauge.llm import decontamination, definitions, jobs
from tollgauge.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)

ITEMS = [
    (size, generate_text(f"item {size}", size))
    for size in (3, 5, 6, 9, 14, 19, 24, 60, 400)
]
EDGE_CASE_ITEMS = [
    (-1, None),
    (-2, "?!"),
    ITEMS[4],
    (None, generate_text("unnamed item", 20)),
    (1, "Word!"),
]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_report_matches_reference_sql_on_sample_data(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, definitions.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_dicts(jobs.benchmark_contamination(spark, medium_dir)), expected
    )


def test_handles_exact_truncated_split_and_reformatted_items(spark, as_if_huge):
    texts = [f"{corpus.LONG_TEXT} {ITEMS[4][1]}", ITEMS[0][1], EDGE_CASE_ITEMS[3][1]]
    for size, item in ITEMS:
        words, midpoint = item.split(), size // 2
        texts += [
            " ".join(
                [generate_text(start, 90), *words[start:], generate_text(size, 300)]
            )
            for start in range(6)
        ]
        texts.append(
            " ".join(
                [*words[: midpoint + 4], generate_text("gap", 3_000), *words[midpoint:]]
            )
        )
        texts.append("“" + ",\n".join(words).upper() + "”")
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, ITEMS[5][1])]
    shingle_sizes = {
        key: min(len(extract_alphanumeric_words(text)), 5)
        for key, text in ITEMS + EDGE_CASE_ITEMS
    }
    shingles_by_item = {
        key: get_shingles(extract_alphanumeric_words(text), 5)
        for key, text in ITEMS + EDGE_CASE_ITEMS
    }
    expected = [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "containment": len(item_shingles & doc_shingles) / len(item_shingles),
        }
        for shingle_size in (1, 3, 5)
        for doc_id, doc_shingles in [
            (key, get_shingles(extract_alphanumeric_words(text), shingle_size))
            for key, text in rows
        ]
        for item_id, item_shingles in shingles_by_item.items()
        if shingle_sizes[item_id] == shingle_size
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert 0.8 in [row["containment"] for row in expected]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS),
    )
    assert_same_rows(collect_dicts(actual), expected)


def test_phrase_shared_by_all_items_adds_no_candidates(spark, monkeypatch):
    def verify_spy(candidates, *args, verify=decontamination._verified):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    candidate_counts = []
    shared_prefix = "which of the following statements about the passage above is true"
    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    items = [
        (n, f"{shared_prefix} case{n} {generate_text(n + 2_000, 1 + n % 20)}")
        for n in range(200)
    ]
    rows = [
        (n, f"{generate_text(n)} {shared_prefix} {generate_text(n + 500)}")
        for n in range(500)
    ]
    rows += [(1_000 + n, f"{generate_text(n)} {items[n][1]}") for n in range(20)]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted(actual.collect()) == [(1_000 + n, n, 1) for n in range(20)]
    assert candidate_counts == [20]


def test_short_items_match_consecutive_words_and_ties_use_smallest_item_id(spark):
    items = make_benchmark_df(
        spark, [(8, "One two three four?"), (7, "one, two, three, four"), (9, "x y")]
    )
    rows = [
        (1, f"{generate_text(1)} one two three four {generate_text(2)}"),
        (2, "one two three x four y"),
    ]
    report = build_contamination_report(make_documents_df(spark, rows), items)
    assert sorted(report.collect()) == [(1, True, 2, 7, 1), (2, False, 0, None, 0)]
    assert (
        collect_dicts(build_contamination_report(make_documents_df(spark, []), items))
        == []
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [*EDGE_CASE_ROWS[:4], (1, generate_text(1)), (None, generate_text(2))]
    docs = make_documents_df(
        spark, [*clean_rows, (1, ITEMS[6][1]), (None, ITEMS[7][1])]
    )
    filtered_docs = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert_same_rows(
        collect_dicts(filtered_docs),
        collect_dicts(make_documents_df(spark, clean_rows)),
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report = collect_dicts(
        build_contamination_report(
            make_documents_df(spark, EDGE_CASE_ROWS[:3]), make_benchmark_df(spark, [])
        )
    )
    assert [(row["contaminated"], row["n_items"]) for row in report] == [(False, 0)] * 3
