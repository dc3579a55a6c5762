"""Bloom filter scores approximate exact-count scores on both the broadcast and shuffle paths."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
    run_corpus_sql,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    session_settings,
)
from tollgauge.llm import definitions, jobs
from tollgauge.llm.bloom import BloomFilter
from tollgauge.llm.language_model import fit_language_model, score_texts

TRAINING = [generate_text(seed % 150) for seed in range(200)] + [None, ""]


def ngrams_by_token(text, order):
    tokens = ["start", *split_on_whitespace(text), "end"]
    return [
        [
            tuple(tokens[end - lookback : end + 1])
            for lookback in range(min(order, end + 1))
        ]
        for end in range(1, len(tokens))
    ]


def quantise_count(count):
    lower_bound = 1 << count.bit_length() >> 1
    return math.sqrt(lower_bound * (2 * lower_bound - 1))


@pytest.fixture(scope="module", params=[2, 3], ids=["bigrams", "trigrams"])
def model(spark, request):
    docs_df = make_documents_df(spark, list(enumerate(TRAINING)))
    return fit_language_model(
        docs_df, order=request.param, prior_weight=10, segment_bytes=10_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    hits = BloomFilter.of(keys[:20_000], 20_000, probes=4).find(keys)
    assert hits[:20_000].tolist() == list(range(20_000)) and len(hits) < 20_600


def test_scores_approximate_quantised_count_reference(spark, model):
    order = model.scorer.space.order
    token_ngrams = (
        ngrams for text in TRAINING for ngrams in ngrams_by_token(text, order)
    )
    counts = Counter(ngram for ngrams in token_ngrams for ngram in ngrams)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    counts["start",] = len(TRAINING)
    texts = [*TRAINING[::20], generate_text("unseen", 500)]
    scored_rows = collect_dicts(
        score_texts(make_documents_df(spark, list(enumerate(texts))), model)
    )
    for text, row in zip(texts, scored_rows):
        expected = 0
        for unigram, *higher_order_ngrams in ngrams_by_token(text, order):
            prob = (quantise_count(counts[unigram]) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            for ngram in higher_order_ngrams:
                ngram_count = quantise_count(counts[ngram])
                context_count = quantise_count(counts[ngram[:-1]])
                prob = (ngram_count + 10 * prob) / (context_count + 10)
            expected += math.log10(prob)
        assert row["score"] == pytest.approx(expected, rel=0.03)


def test_shuffle_scores_match_broadcast_scores(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(TRAINING), (999, generate_text("more", 200_000))],
    )
    broadcast_scores_df = score_texts(docs_df, model)
    assert "Exchange" not in get_physical_plan(broadcast_scores_df)
    scored_rows = collect_dicts(broadcast_scores_df)
    assert [row["n_tokens"] for row in scored_rows[:5]] == [1, 1, 1, 2, 300_001]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert_same_rows(
            collect_dicts(score_texts(docs_df, model, max_broadcast_bytes=0)),
            scored_rows,
        )


def test_two_level_merge_produces_same_filter(spark, model):
    docs_df = make_documents_df(spark, list(enumerate(TRAINING))).repartition(9)
    two_level_model = fit_language_model(
        docs_df, model.scorer.space.order, 10, 10_000, fan_in=2
    )
    assert_same_rows(
        collect_dicts(two_level_model.segments), collect_dicts(model.segments)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_handles_empty_training_and_scoring_input(spark, model, max_broadcast_bytes):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:4])
    assert collect_dicts(score_texts(empty_df, model, max_broadcast_bytes)) == []
    scored_rows = collect_dicts(
        score_texts(docs_df, fit_language_model(empty_df), max_broadcast_bytes)
    )
    assert [
        (row["n_known"], row["base_score"], row["score"]) for row in scored_rows
    ] == [(0, 0, 0)] * 4


def test_sample_baseline_matches_sql_and_model_beats_it_on_holdout(spark, medium_dir):
    scored_rows = collect_dicts(jobs.language_model_scores(spark, medium_dir))
    training_ids = [
        row["doc_id"]
        for row in scored_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 10
    ]
    training_table = pa.table({"doc_id": training_ids})
    holdout_gains = [
        (row.pop("score") - row["base_score"]) * row["held_out"] for row in scored_rows
    ]
    assert sum(holdout_gains) > 0
    expected = run_corpus_sql(
        medium_dir, definitions.WORD_COUNT_SCORES, training=training_table
    )
    assert_same_rows(scored_rows, expected)
