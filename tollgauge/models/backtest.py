"""Out-of-time backtest of churn prediction: train at one cutoff and predict from the next.

The standard features include post-churn data, which leaks the label and inflates model metrics.
This module uses point-in-time features, built only from data known on the cutoff date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import calendar_months_between
from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.functions.labels import format_label
from tollgauge.functions.money import mean, ratio
from tollgauge.models.classifier import ClassificationTask, build_random_forest
from tollgauge.operators.billing import rental_lines
from tollgauge.operators.catalogue import with_base_plan
from tollgauge.operators.joins import salted_join
from tollgauge.operators.staging import stage_table
from tollgauge.sources.storage import checkpoint

HORIZON_MONTHS = 3
_LOOKBACK_MONTHS = 6

FORWARD_CHURN = ClassificationTask(
    keys=["customer_key"],
    label="churned_next",
    text_features=["segment", "plan_tier"],
    numeric_features=["is_new", "usage_level", "usage_change", "rental_to_list_price"],
    probability="churn_probability",
)


def _expand_by_cutoff(df: DataFrame, cutoffs: Column, date_col: str) -> DataFrame:
    """Explode each row into one row per `cutoff` later than its `date_col`."""
    return df.withColumn("cutoff", F.explode(cutoffs)).where(
        F.col(date_col) < F.col("cutoff")
    )


def _expand_within_lookback(
    df: DataFrame, cutoffs: Column, date_col: str, months: int
) -> DataFrame:
    """Apply `_expand_by_cutoff` with a lookback of `months`, pruning other dates from the scan."""
    earliest = F.add_months(F.array_min(cutoffs), -months)
    latest = F.array_max(cutoffs)
    expanded = _expand_by_cutoff(
        df.where(F.col(date_col).between(earliest, latest)), cutoffs, date_col
    )
    return expanded.where(F.col(date_col) >= F.add_months("cutoff", -months))


def _usage_before(usage: DataFrame, cutoffs: Column) -> DataFrame:
    recent_usage = _expand_within_lookback(
        usage, cutoffs, "usage_date", _LOOKBACK_MONTHS
    )
    return recent_usage.groupBy("customer_id", "cutoff").agg(
        F.count("*").alias("recent_events"),
        F.count_if(F.col("usage_date") >= F.add_months("cutoff", -1)).alias(
            "last_events"
        ),
    )


def _rentals_before(billing: DataFrame, cutoffs: Column) -> DataFrame:
    rentals = _expand_within_lookback(
        rental_lines(billing), cutoffs, "bill_month", months=1
    )
    grouped = rentals.groupBy("customer_id", "cutoff")
    return grouped.agg(mean(F.col("billed_amount")).alias("last_rental"))


def _numeric_features() -> dict[str, Column]:
    """Build the numeric features. Quarterly churn is rare, so coarse bins reduce overfitting."""
    tenure = F.greatest(calendar_months_between("signup_date", "cutoff"), F.lit(1))
    avg_monthly_events = F.zeroifnull("recent_events") / F.least(
        tenure, F.lit(_LOOKBACK_MONTHS)
    )
    log_events = F.log2(1 + F.zeroifnull("last_events"))
    return {
        "is_new": tenure < _LOOKBACK_MONTHS,
        "usage_level": F.round(log_events),
        "usage_change": F.round(2 * (log_events - F.log2(1 + avg_monthly_events))),
        "rental_to_list_price": ratio(F.col("last_rental"), F.col("monthly_rental")),
    }


def build_cutoff_snapshots(
    usage: DataFrame,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    cutoffs: Column,
) -> DataFrame:
    """Build point-in-time features and churn labels for the customers active at each cutoff."""
    join_keys = ["customer_id", "cutoff"]
    churn_date = F.col("churn_date")
    cutoff = F.col("cutoff")
    at_risk = _expand_by_cutoff(
        stage_table("dim_customer", customers), cutoffs, "signup_date"
    ).where(churn_date.isNull() | (churn_date >= cutoff))
    history = _usage_before(usage, cutoffs).join(
        _rentals_before(billing, cutoffs), join_keys, "full"
    )
    snapshots = with_base_plan(
        salted_join(at_risk, history, join_keys, "left"),
        plans,
        format_label("tier").alias("plan_tier"),
        "monthly_rental",
    ).withColumns(_numeric_features())
    churns_in_horizon = (churn_date < F.add_months(cutoff, HORIZON_MONTHS)).eqNullSafe(
        True
    )
    return snapshots.select(
        "customer_key",
        "cutoff",
        churns_in_horizon.alias("churned_next"),
        *FORWARD_CHURN.features
    )


def forward_backtest(
    usage: DataFrame,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    cutoff: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score customers active at `cutoff`, training on the snapshot from one horizon earlier."""
    train_cutoff = F.add_months(F.lit(cutoff), -HORIZON_MONTHS)
    cutoffs = F.array(train_cutoff, F.lit(cutoff))
    snapshots = checkpoint(
        build_cutoff_snapshots(usage, billing, customers, plans, cutoffs)
    )
    estimator = build_random_forest(
        trees=60, depth=4, min_leaf=30, feature_share=0.3, seed=seed
    )
    model = FORWARD_CHURN.fit(
        snapshots.where(F.col("cutoff") == train_cutoff), estimator
    )
    scored = FORWARD_CHURN.score(model, snapshots.where(F.col("cutoff") == cutoff))
    return scored.select("customer_key", "churned_next", "churn_probability")
