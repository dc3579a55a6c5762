"""Select a classifier and its hyperparameters by cross-validation."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED, uniform_int
from tollgauge.models.classifier import (
    ClassificationTask,
    build_random_forest,
    with_probability,
)
from tollgauge.operators.rowsets import literal_dataframe
from tollgauge.sources.storage import cached


@dataclass(frozen=True)
class Candidate:
    """An estimator and the labels that identify it in the model ranking."""

    kind: str
    settings: str
    learner: Estimator


def default_candidates(seed: int = DEFAULT_SEED) -> list[Candidate]:
    """Return a linear baseline, shallow and deep random forests, and gradient-boosted trees."""
    logistic = LogisticRegression(regParam=0.01, maxIter=20)
    gbt = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=seed)
    return [
        Candidate("logistic_regression", "regularization=0.01", logistic),
        Candidate(
            "random_forest",
            "trees=20, depth=3",
            build_random_forest(trees=20, depth=3, seed=seed),
        ),
        Candidate(
            "random_forest",
            "trees=20, depth=8",
            build_random_forest(trees=20, depth=8, seed=seed),
        ),
        Candidate("gradient_boosting", "trees=8, depth=3", gbt),
    ]


def select_model(
    task: ClassificationTask,
    df: DataFrame,
    candidates: Sequence[Candidate],
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> tuple[PipelineModel, DataFrame]:
    """Refit the candidate with the highest mean ROC AUC and return it with the model ranking.

    Cross-validation fits run in parallel and share one cached, encoded dataset.
    """
    encoder, examples = task.examples(df)
    fold = uniform_int(folds, F.struct(*task.keys), seed, "fold")

    def evaluate_fold(estimator: Estimator, holdout_fold: int) -> float:
        model = estimator.copy().fit(examples.where(fold != holdout_fold))
        scored = with_probability(
            model, examples.where(fold == holdout_fold), task.probability
        )
        return BinaryClassificationEvaluator(
            rawPredictionCol=task.probability
        ).evaluate(scored)

    with cached(examples):
        if examples.select(fold).distinct().count() < max(folds, 2):
            raise ValueError(f"the labelled rows cannot be split into {folds} folds")
        inherit_context = inheritable_thread_target(df.sparkSession)
        with ThreadPoolExecutor() as pool:
            futures = [
                [
                    pool.submit(inherit_context(evaluate_fold), candidate.learner, n)
                    for n in range(folds)
                ]
                for candidate in candidates
            ]
        auc_scores = [
            [future.result() for future in fold_futures] for fold_futures in futures
        ]
        ranked = sorted(
            zip(candidates, auc_scores), key=lambda result: -fmean(result[1])
        )
        best_model = PipelineModel(
            [*encoder.stages, ranked[0][0].learner.fit(examples)]
        )

    ranking = [
        (
            rank,
            candidate.kind,
            candidate.settings,
            folds,
            fmean(aucs),
            pstdev(aucs),
            rank == 1,
        )
        for rank, (candidate, aucs) in enumerate(ranked, 1)
    ]
    schema = (
        "model_rank bigint, model_kind string, settings string, folds bigint, "
        "mean_auc double, auc_spread double, selected boolean"
    )
    return best_model, literal_dataframe(df.sparkSession, ranking, schema)
