"""Score toxicity with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

The two log-likelihoods are compared per word. Most of a toxic text is ordinary language, where
topic and noise separate the models far more than a few insults do. A word therefore contributes
evidence only by the amount that its log-likelihood ratio exceeds a margin. The margin must be
exceeded for both the bigram probability and the continuation probability, which duplicates of one
toxic text cannot inflate. The score is the calibrated mean evidence per word.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import (
    Columns,
    map_texts,
    compute_text_metrics,
    select_document_metrics,
)
from tollgauge.llm.kneser_ney import ClassModels, Counts
from tollgauge.llm.ordinal import fit_cumulative_link, sigmoid
from tollgauge.llm.ragged import Ragged
from tollgauge.llm.training import sample_by_label, downsample_to_bytes
from tollgauge.llm.words import bare_words

MARGIN = math.log(20)

# Noise floor in nats per word, applied however similar the non-toxic training texts are.
_MIN_SPREAD = 1e-3
_MEASURES = ("toxic_log_likelihood", "ordinary_log_likelihood", "evidence")


@dataclass(frozen=True)
class _Calibration:
    """Logistic calibration of the distance between a text's evidence and the non-toxic baseline.

    The distance grows logarithmically. Highly abusive texts are a thousand times further from the
    baseline than texts with a few insults, and would otherwise push the threshold above the latter.
    """

    centre: float = 0.0
    spread: float = _MIN_SPREAD
    slope: float = 0.0
    threshold: float = np.inf

    def distances(self, evidence: np.ndarray) -> np.ndarray:
        return np.arcsinh((evidence - self.centre) / self.spread)

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.distances(evidence) - self.threshold)


@dataclass(frozen=True)
class ToxicityModel:
    """Holds the broadcast `ClassModels`, the margin in nats, and the calibration."""

    classes: Broadcast
    margin: float
    calibration: _Calibration = _Calibration()

    def compare(self, words: Ragged, counts: Counts) -> dict[str, np.ndarray]:
        """Return each text's per-word mean log-likelihoods (in nats) and mean evidence."""
        log_bigram, log_continuation = map(
            np.log, self.classes.value.probabilities(counts)
        )
        log_ratio = np.minimum(np.diff(log_bigram), np.diff(log_continuation))[:, 0]
        metrics = log_bigram[:, 1], log_bigram[:, 0], (log_ratio - self.margin).clip(0)
        means = (
            words.reduce(np.add, metric) / words.sizes.clip(1) for metric in metrics
        )
        return dict(zip(_MEASURES, means))

    def judge(self, text: Column | str) -> Column:
        """Return a struct column with `score` and the metrics from `compare`."""

        def score_batch(texts: pa.Array) -> Columns:
            words = bare_words(texts)
            metrics = self.compare(words, self.classes.value.counts(words))
            scores = self.calibration.scores(metrics["evidence"])
            return {"score": np.where(words.sizes > 0, scores, 0), **metrics}

        schema = ", ".join(f"{name} double" for name in ("score", *_MEASURES))
        return compute_text_metrics(score_batch, schema, text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    max_class_bytes: int = 16 << 20,
    margin: float = MARGIN,
) -> ToxicityModel:
    """Fit a model on a bounded sample, given `labels` (document id, 1 if toxic and 0 otherwise).

    The sample has at most `max_per_class` documents per class, downsampled further if they exceed
    about `max_class_bytes`. See `sample_by_label` for null and duplicate handling. With a single
    class the model always predicts that class, and with no labels it predicts non-toxic.
    """
    id_col, label_col = labels.columns
    sample = sample_by_label(
        docs, labels.select(id_col, labels[label_col] != 0), max_per_class
    )
    sample = downsample_to_bytes(sample, max_class_bytes)
    model = ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(ClassModels.fit(sample)), margin
    )
    return replace(model, calibration=_calibrate(model, sample))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted`, both log-likelihoods and `evidence` for each row.

    `predicted` is 1 when `score` is at least 0.5. Long texts are not truncated, and a text that is
    null or has no words scores 0. Duplicate rows and null ids are scored normally, extra columns
    are ignored, and empty input gives empty output.
    """
    scored_df = select_document_metrics(docs, model.judge("text"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, *scored_df.columns[2:])


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, keeping all columns. No shuffle is required."""
    return docs.where(model.judge("text")["score"] < 0.5)


def _calibrate(model: ToxicityModel, sample: DataFrame) -> _Calibration:
    """Fit the logistic calibration on the leave-one-out evidence of each training text."""

    def compute_leave_one_out_evidence(batch: pa.RecordBatch) -> Columns:
        words = bare_words(batch["text"])
        counts = model.classes.value.counts(words).without_own(
            words, batch["label"].to_numpy()
        )
        evidence = model.compare(words, counts)["evidence"]
        return {
            "label": batch["label"],
            "weight": batch["weight"],
            "evidence": evidence,
        }

    table = map_texts(
        sample,
        compute_leave_one_out_evidence,
        "label int, weight double, evidence double",
    ).toArrow()
    table = table.sort_by([("evidence", "ascending"), ("label", "ascending")])
    labels, weights, evidence = (column.to_numpy() for column in table.columns)
    if len(set(labels)) < 2:
        return _Calibration(threshold=-np.inf if labels.any() else np.inf)
    non_toxic_evidence = evidence[labels == 0]
    centre = np.median(non_toxic_evidence)
    calibration = _Calibration(
        centre, max(np.abs(non_toxic_evidence - centre).mean(), _MIN_SPREAD)
    )
    distances = calibration.distances(evidence)
    single_feature = Ragged(
        np.zeros(len(labels), np.intp), np.ones(len(labels), np.intp)
    )
    slope, threshold = fit_cumulative_link(
        single_feature, distances, labels, weights, 1, 1e-5
    )
    return replace(calibration, slope=slope[0], threshold=threshold[0])
