"""A quality classifier trained on graded ratings using ordinal regression over hashed text features.

All grades share one weight per hashed feature, and ordered thresholds map the resulting score to a
grade. The model outputs an expected grade for ranking and the probability of reaching a given grade
for filtering.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, compute_text_metrics, select_document_metrics
from tollgauge.llm.ordinal import fit_cumulative_link, sigmoid
from tollgauge.llm.ragged import Ragged, concat_ranges
from tollgauge.llm.training import sample_by_label
from tollgauge.llm.words import mix64, split
from tollgauge.sources.storage import cached

_FEATURE_BITS = 16
_SUFFIX_BYTES = 2
_REPETITION_WORDS = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending grades, feature weights and thresholds between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def judge(self, text: Column | str, min_grade: int) -> Column:
        """Score `text` as a struct of `expected_grade` and `tail_probability`, P(grade >= `min_grade`)."""
        if not len(self.grades):
            null_grade = F.lit(None).cast("double").alias("expected_grade")
            return F.struct(null_grade, F.lit(1.0).alias("tail_probability"))

        def predict_batch(texts: pa.Array) -> Columns:
            features, values = extract_hashed_features(texts)
            scores = features.reduce(np.add, self.weights[features.values] * values)
            bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            tail_probs = sigmoid(scores[:, None] - bounds)
            return {
                "expected_grade": (-np.diff(tail_probs) * self.grades).sum(axis=1),
                "tail_probability": tail_probs[
                    :, np.searchsorted(self.grades, min_grade)
                ],
            }

        return compute_text_metrics(
            predict_batch, "expected_grade double, tail_probability double", text
        )


def extract_hashed_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices and values (square roots of the relative frequencies).

    Each word produces three features: the word as written; its last two bytes, which capture case
    and punctuation even for unseen words; and a bitmask of matches with the preceding words, which
    detects keyword stuffing. Vectors have unit L2 norm regardless of text length.
    """
    spans = split(texts)
    word_hashes = spans.hashes().values
    suffix_lengths = np.minimum(spans.lengths, _SUFFIX_BYTES)
    suffixes = spans.bytes_at(
        spans.starts + spans.lengths - suffix_lengths, suffix_lengths
    )
    repeat_bits = np.zeros(len(word_hashes), np.uint8)
    positions = concat_ranges(0, spans.counts)
    for lag in range(1, _REPETITION_WORDS + 1):
        repeat_bits = repeat_bits << 1 | (word_hashes == np.roll(word_hashes, lag)) & (
            positions >= lag
        )
    hashes = np.column_stack(
        [word_hashes, mix64(suffixes), mix64(~repeat_bits.astype(np.uint64))]
    )
    indices = (hashes.ravel() >> (64 - _FEATURE_BITS)).astype(np.int32)
    totals = hashes.shape[1] * spans.counts
    features, counts = Ragged(indices, totals).tally()
    return features, np.sqrt(counts / np.repeat(totals, features.sizes))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_per_grade: int = 2_000,
    max_values: int = 4_000_000,
    penalty: float = 1e-4,
) -> QualityModel:
    """Fit a model on a bounded sample of `ratings` (document id, integer grade).

    The sample has at most `max_per_grade` documents per grade, reweighted to the original grade
    distribution. With very long texts it is downsampled further, to about `max_values` feature
    values in total. See `sample_by_label` for how nulls and duplicates are handled.
    """

    def vectorize_batch(texts: pa.Array) -> Columns:
        features, values = extract_hashed_features(texts)
        values = Ragged(values.astype(np.float32), features.sizes)
        return {"features": features.to_arrow(), "values": values.to_arrow()}

    vector = compute_text_metrics(
        vectorize_batch, "features array<int>, values array<float>", "text"
    )
    sampling_key = F.pmod(F.xxhash64("text", "label"), F.lit(2**52)) / 2**52
    sample = sample_by_label(docs, ratings, max_per_grade)
    vectors = sample.select(
        "label", "weight", sampling_key.alias("draw"), vector.alias("vector")
    )
    with cached(vectors.select("label", "weight", "draw", "vector.*")) as vectors:
        total_values = vectors.agg(F.sum(F.size("features"))).first()[0] or 0
        rows = (
            vectors.where(F.col("draw") * total_values <= max_values)
            .toArrow()
            .sort_by("draw")
        )
    grades, labels = np.unique(rows["label"].to_numpy(), return_inverse=True)
    features = Ragged.from_arrow(rows["features"])
    values = Ragged.from_arrow(rows["values"]).values
    sample_weights = rows["weight"].to_numpy()
    num_features = 1 << _FEATURE_BITS
    fitted_params = fit_cumulative_link(
        features, values, labels, sample_weights, num_features, penalty
    )
    return QualityModel(grades, *fitted_params)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `keep` for each row.

    `keep` is true when the probability of `min_grade` or higher is at least `min_probability`.
    Long texts are not truncated. Null or blank text has no features and is scored by the thresholds
    alone. Duplicate rows and null ids are scored normally, and other columns are ignored.
    Empty input returns no rows. A model trained on a single grade always predicts that grade; one
    trained on no data keeps every row, with a null grade.
    """
    scored = select_document_metrics(docs, model.judge("text", min_grade))
    return scored.withColumn("keep", F.col("tail_probability") >= min_probability)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that `grade_documents` keeps, preserving all columns, without a shuffle."""
    return docs.where(
        model.judge("text", min_grade)["tail_probability"] >= min_probability
    )
