"""Prioritize reconciled customer-months for audit with a model trained on the fault ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.money import ratio
from tollgauge.models.classifier import (
    ClassificationTask,
    build_random_forest,
    is_held_out,
)
from tollgauge.operators.billing import CUSTOMER_MONTH, usage_lines
from tollgauge.operators.scorecards import with_logged_fault
from tollgauge.sources.storage import checkpoint

FAULT = ClassificationTask(
    keys=CUSTOMER_MONTH,
    label="logged_fault",
    text_features=["leakage_category"],
    numeric_features=[
        "expected_amt",
        "gap_size",
        "billed_share",
        "dup_lines",
        "usage_lines",
        "altered_lines",
        "unhashed_lines",
    ],
    probability="fault_probability",
)


def fault_features(reconciled: DataFrame, billing: DataFrame) -> DataFrame:
    """Add billing gap and bill line integrity features to the reconciled customer-months.

    A line that no longer matches its stored hash was modified after issue. This distinguishes a
    billing fault from late-arriving usage, which produces the same gap.
    """
    stored_hash = F.col("bill_line_hash")
    grouped = usage_lines(billing).groupBy(
        "customer_id", truncate_to_month("bill_month").alias("m")
    )
    line_counts = grouped.agg(
        F.count("*").alias("usage_lines"),
        F.count_if(stored_hash != bill_line_hash()).alias("altered_lines"),
        F.count_if(stored_hash.isNull()).alias("unhashed_lines"),
    )
    return reconciled.join(line_counts, CUSTOMER_MONTH, "left").withColumns(
        {
            "gap_size": F.abs("gap"),
            "billed_share": ratio(F.col("billed_amt"), F.col("expected_amt")),
        }
    )


def rank_faults(
    reconciled: DataFrame,
    billing: DataFrame,
    ledger: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every customer-month. The ledger supplies only labels; the holdout is by customer."""
    labelled = with_logged_fault(fault_features(reconciled, billing), ledger)
    features = checkpoint(labelled.select(*FAULT.keys, FAULT.label, *FAULT.features))
    features = features.withColumn("held_out", is_held_out("customer_id", seed))
    estimator = build_random_forest(trees=20, depth=5, min_leaf=5, seed=seed)
    model = FAULT.fit(features.where(~F.col("held_out")), estimator)
    scored = FAULT.score(model, features)
    return scored.select(*FAULT.keys, FAULT.label, "held_out", FAULT.probability)
