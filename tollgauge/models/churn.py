"""Train the churn classifier, score customers and explain the scores."""

from datetime import date

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.models.classifier import (
    ClassificationTask,
    build_random_forest,
    is_held_out,
)
from tollgauge.operators.features import (
    ACTIVITY_FEATURES,
    billing_stats,
    usage_stats,
    with_features,
)
from tollgauge.operators.retention import watch_list

CHURN = ClassificationTask(
    keys=["customer_key"],
    label="churn_flag",
    text_features=["region", "segment", "plan_tier", "plan_type"],
    numeric_features=[
        "tenure_months",
        "complaint_count",
        "monthly_rental",
        *ACTIVITY_FEATURES,
    ],
    probability="churn_probability",
)

TREES = 20
DEPTH = 8

_DECISION_THRESHOLD = 0.5


def held_out() -> Column:
    """Return whether a customer is labelled and in the holdout set, which no model trains on."""
    return F.col(CHURN.label).isNotNull() & is_held_out("customer_key")


def train_churn_model(
    features: DataFrame,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit a random forest on the labelled customers outside the holdout set."""
    return CHURN.fit(
        features.where(~held_out()), build_random_forest(trees, depth, seed=seed)
    )


def score_churn(model: Model, features: DataFrame) -> DataFrame:
    """Add `churn_probability` and `predicted_churn`."""
    predicted = F.col(CHURN.probability) > _DECISION_THRESHOLD
    return CHURN.score(model, features).withColumn("predicted_churn", predicted)


def score_watch_list(
    model: Model,
    cohort: DataFrame,
    plans: DataFrame,
    usage: DataFrame,
    bill_stats: DataFrame,
    as_of: date,
) -> DataFrame:
    """Score a cohort at `as_of`, using features from its daily usage and `billing_stats`."""
    stats = usage_stats(usage, as_of).join(bill_stats, "customer_key", "full")
    return watch_list(score_churn(model, with_features(cohort, plans, stats)), as_of)


def live_watch_list(
    model: Model,
    cohort: DataFrame,
    plans: DataFrame,
    usage: DataFrame,
    bills: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run `score_watch_list` on the full marts. Nothing is materialized, so it can back a view."""
    usage, bills = (
        df.join(cohort, "customer_key", "left_semi") for df in (usage, bills)
    )
    return score_watch_list(model, cohort, plans, usage, billing_stats(bills), as_of)


def _non_churner_baseline(features: DataFrame) -> dict[str, Column]:
    """Return each feature's median (numeric) or mode (categorical) among non-churners."""
    retained = features.where(~F.col(CHURN.label))
    medians = retained.agg(
        *[F.percentile_approx(n, 0.5).alias(n) for n in CHURN.numeric_features]
    )
    counts = (
        retained.unpivot([], list(CHURN.text_features), "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    modes = counts.groupBy("feature").agg(F.max(F.struct("count", "value")).value)
    baseline = medians.first().asDict() | dict(modes.collect())
    return {name: F.lit(baseline.get(name)) for name in CHURN.features}


def explain_churn_scores(
    model: Model, features: DataFrame, min_probability: float, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features that most increase each active, at-risk customer's score.

    A feature's `contribution` is the drop in score when that feature alone is replaced with its
    non-churner baseline value. The method is model-agnostic.
    """
    baseline = _non_churner_baseline(features)
    at_risk = (
        CHURN.score(model, features.where(~F.col(CHURN.label)))
        .where(F.col(CHURN.probability) >= min_probability)
        .withColumnRenamed(CHURN.probability, "actual")
    )
    substitutions = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("string").alias("customer_value"),
            value.cast("string").alias("typical_value"),
        )
        for name, value in baseline.items()
    ]
    counterfactuals = at_risk.select(
        "*", F.inline(F.array(*substitutions))
    ).withColumns(
        {
            name: F.when(F.col("feature") == name, value).otherwise(F.col(name))
            for name, value in baseline.items()
        }
    )
    rank_window = Window.partitionBy("customer_key").orderBy(
        F.desc("contribution"), "feature"
    )
    return (
        CHURN.score(model, counterfactuals)
        .withColumn("contribution", F.col("actual") - F.col(CHURN.probability))
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .where((F.col("reason_rank") <= top_n) & (F.col("contribution") > 0))
        .select(
            "customer_key",
            F.col("actual").alias(CHURN.probability),
            F.col("reason_rank").cast("bigint"),
            "feature",
            "customer_value",
            "typical_value",
            "contribution",
        )
    )
