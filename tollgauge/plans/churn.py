"""Jobs that train, explain and evaluate the churn model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollgauge.models import backtest, churn, drift, evaluation, selection
from tollgauge.operators import features, merges, rating, retention
from tollgauge.plans.churn_store import ChurnStore, load_model
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import checkpoint

BACKTEST_CUTOFF = date(2023, 4, 1)


def churn_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_marts: str | None = None,
) -> DataFrame:
    """Write the feature table with each customer's profile, plan, usage and billing features.

    Features are built from the input tables or, if `from_marts` is set, from that warehouse's
    marts, including their feeds.
    """
    return ChurnStore(spark, data_dir, out_dir, from_marts).rebuild_features()


def churn_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trees: int = churn.TREES,
    depth: int = churn.DEPTH,
) -> DataFrame:
    """Rebuild the features, train and save the churn model, and score every customer with it."""
    store = ChurnStore(spark, data_dir, out_dir)
    store.rebuild_features()
    store.retrain(trees, depth)
    store.model = load_model(store.warehouse)
    return store.scored().select(
        "customer_key", "churn_flag", "held_out", "churn_probability", "predicted_churn"
    )


def churn_model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report precision, recall and F1 per class on the holdout set."""
    scored = ChurnStore(spark, data_dir, out_dir).scored()
    return evaluation.evaluation_metrics(scored.where("held_out"))


def churn_lift_deciles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report holdout lift by score decile, to help decide how many customers to contact."""
    return evaluation.lift_deciles(
        ChurnStore(spark, data_dir, out_dir).scored().where("held_out")
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by their share of its total gain."""
    return churn.CHURN.importance(ChurnStore(spark, data_dir, out_dir).model, spark)


def top_churn_risks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """List the `k` active customers most likely to churn."""
    return retention.top_risks(ChurnStore(spark, data_dir, out_dir).scored(), k)


def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_probability: float = retention.MEDIUM.floor,
    per_customer: int = 3,
) -> DataFrame:
    """List the features that most increase each at-risk customer's score, for retention agents."""
    store = ChurnStore(spark, data_dir, out_dir)
    return churn.explain_churn_scores(
        store.model, store.features, min_probability, per_customer
    )


def churn_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folds: int = 3
) -> DataFrame:
    """Rank candidate churn models by cross-validation and save the best as `churn_challenger`.

    Holdout customers are excluded, so they remain an unbiased test set for the selected model.
    """
    store = ChurnStore(spark, data_dir, out_dir)
    train_df = store.features.where(~churn.held_out())
    candidates = selection.default_candidates()
    best_model, ranking = selection.select_model(
        churn.CHURN, train_df, candidates, folds
    )
    store.save(best_model, "churn_challenger")
    return ranking


def churn_forward_backtest(
    spark: SparkSession, data_dir: str, *, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Train on one quarter and predict the next, using point-in-time features."""
    inputs = Inputs(spark, data_dir)
    return backtest.forward_backtest(
        inputs.usage, inputs.billing, inputs.customers, inputs.plans, cutoff
    )


def churn_feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Measure feature drift from the training baseline after merging the usage and customer feeds.

    The baseline is the feature profile saved with the model, so it only changes on retraining.
    """
    store = ChurnStore(spark, data_dir, out_dir)
    inputs = store.inputs
    usage = merges.merge_usage(
        inputs.usage, rating.rate_feed(inputs.read("usage_feed"), inputs.plans)
    )
    customers = merges.merge_customers(inputs.customers, inputs.read("customer_feed"))
    current_features = features.churn_features_from_raw(
        usage,
        inputs.billing,
        customers,
        inputs.plans,
        inputs.dates,
        run_date or date.today(),
    )
    current_profile = drift.feature_profile(churn.CHURN, checkpoint(current_features))
    return drift.profile_drift(store.training_profile, current_profile)
