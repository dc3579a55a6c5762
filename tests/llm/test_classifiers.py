"""Tests for the quality and toxicity models: correctness, held-out accuracy and edge cases."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    table,
)
from tests.support import (
    compute_roc_auc,
    collect_by_key,
    get_physical_plan,
    collect_dicts,
)
from tollgauge.llm import jobs
from tollgauge.llm.ordinal import fit_cumulative_link
from tollgauge.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    grade_documents,
    extract_hashed_features,
)
from tollgauge.llm.ragged import Ragged
from tollgauge.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tollgauge.llm.training import sample_by_label, downsample_to_bytes
from tollgauge.llm.words import bare_words

# Nonsense placeholders for abusive words.
TOXIC_WORDS = ["zork", "blarg", "snarf"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text_with_words(seed, replacements, count):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for index in rng.sample(range(len(words)), count):
        words[index] = rng.choice(replacements)
    return " ".join(words)


def get_held_out_rows(data_dir, scores_by_id):
    labels = run_corpus_sql(data_dir, "FROM labels")
    held_out_labels = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    return [row | scores_by_id[row["doc_id"]] for row in held_out_labels]


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -2, 0]
    thresholds = [-2, 0.5, 1]
    values = rng.normal(size=(20_000, 3))
    ranks = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = Ragged(np.tile(np.arange(3), len(values)), np.full(len(values), 3))
    fitted = fit_cumulative_link(
        features, values.ravel(), ranks, np.ones(len(ranks)), 3, 1e-6
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_training_sample_is_capped_weighted_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(min(n, 100))) for n in range(104)]
    )
    labels = [(n, int(n >= 100)) for n in range(104)] + [(None, 1), (5, None), (100, 0)]
    sample = collect_dicts(
        sample_by_label(docs, make_labels_df(spark, labels), max_per_label=10)
    )
    assert sorted((row["label"], row["weight"]) for row in sample) == [(0, 10)] * 10 + [
        (1, 1)
    ]


def test_downsampling_applies_byte_limit_per_label(spark):
    rows = [(generate_text(n, 200 if n % 2 else 2), n % 2, 1) for n in range(1_000)]
    sample = table(spark, rows, text=pa.string(), label=pa.int32(), weight=pa.float64())
    downsampled = collect_dicts(downsample_to_bytes(sample, 100_000))
    long_rows = [row for row in downsampled if row["label"]]
    assert len(downsampled) - len(long_rows) == 500
    assert sum(len(row["text"]) for row in long_rows) == pytest.approx(
        100_000, rel=0.25
    )
    assert sum(row["weight"] for row in long_rows) == pytest.approx(500, rel=0.25)


def test_grades_match_reference_ordinal_regression(spark):
    texts = [
        " ".join(random.Random(n).choices("abc", [1, 1, n % 3], k=6)) for n in range(60)
    ]
    texts = list(dict.fromkeys(texts))
    grades = np.arange(len(texts)) % 3
    features, values = extract_hashed_features(pa.array(texts))
    feature_ids, columns = np.unique(features.values, return_inverse=True)
    dense = np.zeros((len(texts), len(feature_ids)))
    dense[features.rows, columns] = values

    def predict_proba(params):
        cumulative_probs = 1 / (1 + np.exp((dense @ params[2:])[:, None] - params[:2]))
        return np.diff(cumulative_probs, prepend=0, append=1)

    def loss(params):
        true_grade_probs = predict_proba(params)[np.arange(len(texts)), grades]
        return 0.01 * params[2:] @ params[2:] / 2 - np.log(true_grade_probs).mean()

    params, deltas = np.append([-1.0, 1.0], np.zeros(len(feature_ids))), 1e-6 * np.eye(
        len(feature_ids) + 2
    )
    for _ in range(600):
        params -= (
            np.array([loss(params + delta) - loss(params - delta) for delta in deltas])
            / 2e-6
        )

    docs = make_documents_df(spark, list(enumerate(texts)))
    model = fit_quality_model(
        docs, make_labels_df(spark, list(enumerate(grades))), penalty=0.01
    )
    graded = grade_documents(docs, model, min_grade=2).toArrow()
    expected_probs = predict_proba(params)
    assert graded["expected_grade"].to_numpy() == pytest.approx(
        expected_probs @ [0, 1, 2], abs=0.02
    )
    assert graded["tail_probability"].to_numpy() == pytest.approx(
        expected_probs[:, 2], abs=0.01
    )
    assert collect_dicts(grade_documents(make_documents_df(spark, []), model)) == []


def test_quality_model_orders_four_grades_and_scores_edge_cases(spark):
    def generate_graded_text(seed):
        return generate_text_with_words(seed, ["###", "$$$", "!!"], 15 * (3 - seed % 4))

    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(n, generate_graded_text(n)) for n in range(500)]]
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [(n, 10 * (n % 4)) for n in range(400)])
    )
    assert (
        model.grades.tolist() == [0, 10, 20, 30]
        and (np.diff(model.thresholds) > 0).all()
    )
    graded = collect_dicts(grade_documents(docs, model, min_grade=20))
    assert len(graded) == 500 + len(EDGE_CASE_ROWS)
    assert all(0 <= row["expected_grade"] <= 30 for row in graded)
    assert all(0 <= row["tail_probability"] <= 1 for row in graded)
    for row in graded[-100:]:
        assert abs(row["expected_grade"] - 10 * (row["doc_id"] % 4)) < 5
        assert row["keep"] == (row["doc_id"] % 4 >= 2)
    filtered_docs = drop_low_quality(docs, model, min_grade=20)
    assert "Exchange" not in get_physical_plan(filtered_docs)
    assert filtered_docs.count() == sum(row["keep"] for row in graded)


def test_quality_model_trained_on_single_grade_always_predicts_it(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:4])
    graded = collect_dicts(
        grade_documents(docs, fit_quality_model(docs, make_labels_df(spark, [(-1, 3)])))
    )
    assert {(row["expected_grade"], row["keep"]) for row in graded} == {(3, True)}


def test_quality_model_accuracy_on_held_out_documents(spark, large_dir):
    held_out_rows = get_held_out_rows(
        large_dir, collect_by_key(jobs.quality_grades(spark, large_dir), "doc_id")
    )
    assert np.mean([row["keep"] for row in held_out_rows if row["quality"]]) > 0.995
    assert np.mean([row["keep"] for row in held_out_rows if not row["quality"]]) < 0.05


def test_toxicity_model_accuracy_on_held_out_documents(spark, large_dir):
    held_out_rows = get_held_out_rows(
        large_dir, collect_by_key(jobs.toxicity_scores(spark, large_dir), "doc_id")
    )
    assert all(
        row["held_out"] and row["predicted"] == (row["score"] >= 0.5)
        for row in held_out_rows
    )
    assert compute_roc_auc(held_out_rows, "toxic", "score") > 0.95
    assert np.mean([row["predicted"] for row in held_out_rows if row["toxic"]]) > 0.9
    assert (
        np.mean([row["predicted"] for row in held_out_rows if not row["toxic"]]) < 0.005
    )


def test_highly_toxic_texts_do_not_mask_sparse_toxicity_in_long_texts(spark):
    def make_text(doc_id):
        if doc_id % 5:
            return generate_text(doc_id, 400)
        if doc_id % 100:
            return generate_text_with_words(doc_id, TOXIC_WORDS, 2) + " zork" * (
                300 if doc_id % 50 == 0 else 0
            )
        return f"{generate_text(doc_id, 1_000)} {' '.join(TOXIC_WORDS)}"

    docs = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1_500)]
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1_000)]
    )
    held_out_rows = collect_dicts(
        score_toxicity(docs, fit_toxicity_model(docs, labels))
    )[1_000:]
    assert [row["doc_id"] for row in held_out_rows if row["predicted"]] == list(
        range(1_000, 1_500, 5)
    )


@pytest.fixture(scope="module")
def abuse_model(spark):
    """Train a toxicity model with the held-out labels flipped, so leakage would degrade it."""
    docs = make_documents_df(
        spark,
        [
            (n, generate_text_with_words(n, TOXIC_WORDS, 0 if n % 4 else 1 + n % 3))
            for n in range(600)
        ],
    )
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(600)])
    corrupted_label = F.when(jobs.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    return jobs.train_toxicity_model(docs, labels.withColumn("toxic", corrupted_label))


def test_word_probabilities_sum_to_one_for_each_class(abuse_model):
    class_models = abuse_model.classes.value
    words = [*corpus.VOCABULARY, *TOXIC_WORDS, "unknown"]
    for context in ["", "ba", "zork", "unknown"]:
        bigrams = bare_words(pa.array([f"{context} {word}" for word in words]))
        for probabilities in class_models.probabilities(class_models.counts(bigrams)):
            assert probabilities[bigrams.offsets[1:] - 1].sum(axis=0) == pytest.approx(
                [1, 1]
            )


def reference_log_likelihood(training_rows, label, text):
    """Compute mean log-likelihood with dict-based interpolated Kneser-Ney over shared counts."""

    def get_bigrams(text):
        return list(pairwise([None, *corpus.extract_alphanumeric_words(text)]))

    def interpolate(counts, word, lower_order_prob):
        if not counts:
            return lower_order_prob
        return (
            max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        ) / counts.total()

    bigram_counts = Counter(
        bigram
        for doc_label, doc_text in training_rows
        if doc_label == label
        for bigram in get_bigrams(doc_text)
    )
    label_word_pairs = {
        (doc_label, word)
        for doc_label, doc_text in training_rows
        for word in corpus.extract_alphanumeric_words(doc_text)
    }
    shared_counts = Counter(word for _, word in label_word_pairs)
    continuation_counts = Counter(w for _, w in bigram_counts)
    log_probs = []
    for prev_word, word in get_bigrams(text):
        unigram_prob = interpolate(
            continuation_counts,
            word,
            (shared_counts[word] + 1)
            / (len(label_word_pairs) + len(shared_counts) + 1),
        )
        next_word_counts = Counter(
            {
                second: n
                for (first, second), n in bigram_counts.items()
                if first == prev_word
            }
        )
        log_probs.append(math.log(interpolate(next_word_counts, word, unigram_prob)))
    return np.mean(log_probs)


def test_log_likelihoods_match_reference_kneser_ney(spark):
    training_rows = [
        (
            n % 3 // 2,
            generate_text_with_words(n, TOXIC_WORDS, 3 * (n % 3 // 2)) + " ba ba ba",
        )
        for n in range(30)
    ]
    docs = make_documents_df(
        spark, [(n, text) for n, (_, text) in enumerate(training_rows)]
    )
    labels = make_labels_df(
        spark, [(n, label) for n, (label, _) in enumerate(training_rows)]
    )
    model = fit_toxicity_model(docs, labels)
    training_text = training_rows[0][1]
    texts = [
        training_text,
        " ".join(reversed(training_text.split())),
        training_rows[2][1],
        "Unheard of, zork!",
        generate_text(99),
    ]
    scored = collect_dicts(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    )
    for label, column in enumerate(["ordinary_log_likelihood", "toxic_log_likelihood"]):
        expected = [
            reference_log_likelihood(training_rows, label, text) for text in texts
        ]
        assert [row[column] for row in scored] == pytest.approx(expected, rel=1e-12)
        assert scored[0][column] != pytest.approx(scored[1][column])

    words = bare_words(pa.array([training_rows[2][1]]))
    leave_one_out_counts = fit_toxicity_model(
        docs, labels.where("doc_id <> 2")
    ).classes.value.counts(words)
    assert np.array_equal(
        model.classes.value.counts(words).without_own(words, np.ones(1)),
        leave_one_out_counts,
    )


@pytest.mark.parametrize("label", [0, 1])
def test_toxicity_model_trained_on_single_class_always_predicts_it(spark, label):
    docs = make_documents_df(spark, [(1, generate_text(1)), (2, generate_text(2))])
    model = fit_toxicity_model(docs, make_labels_df(spark, [(1, label)]))
    assert [row["predicted"] for row in collect_dicts(score_toxicity(docs, model))] == [
        label
    ] * 2
    assert collect_dicts(score_toxicity(make_documents_df(spark, []), model)) == []


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, abuse_model
):
    toxic_rows = [
        (1, generate_text("new") + ", ZORK!"),
        (2, LONG_TEXT + " snarf" * 9_000),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    scored = collect_dicts(score_toxicity(docs, abuse_model))
    assert [row["predicted"] for row in scored] == [0] * len(EDGE_CASE_ROWS) + [1, 1]
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert collect_dicts(drop_toxic(docs, abuse_model)) == collect_dicts(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
