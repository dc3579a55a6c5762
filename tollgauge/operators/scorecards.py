"""Metrics that evaluate reconciliation results against the faults in the anomaly ledger."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.labels import normalise_label
from tollgauge.functions.money import (
    AMOUNT,
    Number,
    decimal_lit,
    ratio,
    total,
    total_if,
)
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.faults import RATING_ERROR
from tollgauge.operators.reconciliation import (
    CLEAN,
    DUPLICATE,
    UNBILLED,
    VARIANCE,
    leakage_category,
)
from tollgauge.operators.rowsets import summary_rows

NO_FAULT = "NONE"
SEVERAL_FAULTS = "MULTIPLE"
NOT_RECONCILED = "NOT_RECONCILED"

# Expected leakage category for each fault type. Downgrades are excluded as they are not leakage.
EXPECTED_CATEGORIES = {DUPLICATE: DUPLICATE, UNBILLED: UNBILLED, RATING_ERROR: VARIANCE}
SWEEP_TOLERANCES = tuple(map(Decimal, (0, 1, 2, 5, 10, 20, 50)))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Count ledger entries by anomaly type, most frequent first."""
    types = ledger.select(
        normalise_label("anomaly_type").alias("anomaly_type")
    ).dropna()
    counts = types.groupBy("anomaly_type").agg(F.count("*").alias("faults"))
    return counts.orderBy(F.desc("faults"), "anomaly_type")


def faulty_months(ledger: DataFrame) -> DataFrame:
    """Return the fault type (`planted`) and total impact per customer-month with logged leakage."""
    anomaly_type = normalise_label("anomaly_type")
    entries = ledger.where(anomaly_type.isin(*EXPECTED_CATEGORIES)).withColumn(
        "m", truncate_to_month("bill_month")
    )
    fault_type = F.when(
        F.min(anomaly_type) == F.max(anomaly_type), F.min(anomaly_type)
    ).otherwise(SEVERAL_FAULTS)
    return (
        entries.dropna(subset=CUSTOMER_MONTH)
        .groupBy(CUSTOMER_MONTH)
        .agg(fault_type.alias("planted"), total("amount_impact").alias("amount_impact"))
    )


def confusion_matrix(reconciled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count customer-months and sum gaps and ledger impact per (`planted`, `detected`) pair."""
    joined = reconciled.join(faulty_months(ledger), CUSTOMER_MONTH, "full")
    return joined.groupBy(
        F.nvl("planted", F.lit(NO_FAULT)).alias("planted"),
        F.nvl("leakage_category", F.lit(NOT_RECONCILED)).alias("detected"),
    ).agg(
        F.count("*").alias("customer_months"),
        total("gap").alias("gap"),
        total("amount_impact").alias("amount_impact"),
    )


def detection_scorecard(reconciled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each `confusion_matrix` pair's share of its fault type and whether it is expected."""
    expected_pairs = [
        F.lit(list(pair)) for pair in (EXPECTED_CATEGORIES | {NO_FAULT: CLEAN}).items()
    ]
    months_per_fault_type = F.sum("customer_months").over(Window.partitionBy("planted"))
    return confusion_matrix(reconciled, ledger).select(
        "planted",
        "detected",
        "customer_months",
        ratio(F.col("customer_months"), months_per_fault_type).alias("planted_share"),
        "amount_impact",
        F.array("planted", "detected").isin(expected_pairs).alias("as_intended"),
    )


def with_logged_fault(reconciled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `logged_fault` flag that is true if the ledger has leakage for the customer-month."""
    joined = reconciled.join(faulty_months(ledger), CUSTOMER_MONTH, "left")
    return joined.select(
        *reconciled.columns, F.col("planted").isNotNull().alias("logged_fault")
    )


def tolerance_sweep(
    reconciled: DataFrame,
    ledger: DataFrame,
    tolerances: Sequence[Number] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Compute counts, precision, recall and tolerated amount per tolerance in one aggregation."""

    def build_metrics(tolerance: Number) -> dict[str, Column]:
        is_flagged = leakage_category(tolerance) != CLEAN
        is_faulty = F.col("logged_fault")
        flagged_count, faulty_count, true_positives = map(
            F.count_if, (is_flagged, is_faulty, is_flagged & is_faulty)
        )
        return {
            "tolerance_amt": decimal_lit(tolerance).cast(AMOUNT),
            "flagged": flagged_count,
            "faulty": faulty_count,
            "caught": true_positives,
            "precision_score": ratio(true_positives, flagged_count),
            "recall_score": ratio(true_positives, faulty_count),
            "tolerated_amt": total_if(~is_flagged, F.abs("gap")),
        }

    return summary_rows(
        with_logged_fault(reconciled, ledger), map(build_metrics, tolerances)
    )
