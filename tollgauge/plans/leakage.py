"""Jobs that detect and report revenue leakage and evaluate detection accuracy.

Jobs that accept `from_marts` read their facts from the warehouse at that path when it is set.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.models import fault_ranking, outliers
from tollgauge.operators import estimation, leakage, reconciliation, scorecards
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.marts import (
    BILLING_FACT,
    USAGE_FACT,
    filter_known_plan_and_date,
)
from tollgauge.operators.reconciliation import TOLERANCE
from tollgauge.operators.scorecards import SWEEP_TOLERANCES
from tollgauge.plans import layers
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import checkpoint
from tollgauge.sources.warehouse import QA, Warehouse


def _valid_facts(inputs: Inputs, since: date | None = None) -> list[DataFrame]:
    """Return usage and billing rows with a known plan and date, optionally from a given month on."""
    facts = []
    for df, fact in ((inputs.usage, USAGE_FACT), (inputs.billing, BILLING_FACT)):
        recent_df = df.where(F.col(fact.date) >= since.replace(day=1)) if since else df
        facts.append(
            filter_known_plan_and_date(recent_df, fact, inputs.plans, inputs.dates)
        )
    return facts


def _reconcile(
    inputs: Inputs, tolerance: Decimal = TOLERANCE, from_marts: str | None = None
) -> DataFrame:
    """Reconcile the marts at `from_marts` if set, otherwise the raw facts under the same rules."""
    if from_marts:
        facts = layers.read_mart_facts(Warehouse(inputs.spark, from_marts))
        return reconciliation.reconcile(*facts, tolerance)
    return reconciliation.reconcile(
        *_valid_facts(inputs), tolerance, customers=inputs.customers
    )


def reconcile_usage_billing(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = TOLERANCE,
    since: date | None = None,
    missing_as_zero: bool = False,
    from_marts: str | None = None,
) -> DataFrame:
    """Compare billed and expected usage charges per customer-month and classify each gap.

    For a monthly close, `since` skips the files of earlier months. With `missing_as_zero`, a
    month with no usage line is classified as unbilled usage rather than as a variance.
    """
    if from_marts:
        facts = layers.read_mart_facts(Warehouse(spark, from_marts), since)
        return reconciliation.reconcile(
            *facts, tolerance, missing_as_zero=missing_as_zero
        )
    inputs = Inputs(spark, data_dir)
    usage, bills = _valid_facts(inputs, since)
    return reconciliation.reconcile(
        usage,
        bills,
        tolerance,
        customers=inputs.customers,
        missing_as_zero=missing_as_zero,
    )


def reconcile_all_charges(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare the total bill, including rental, with expected usage charges.

    A correct bill therefore shows its rental as a rating variance. Use this only to validate a
    migration against legacy reports that were computed this way.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile(
        *_valid_facts(inputs), tolerance, charge_types=None, customers=inputs.customers
    )


def two_sided_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile the raw facts in both directions, flagging unbilled months and bills without usage."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_both_ways(inputs.usage, inputs.billing, tolerance)


def leakage_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = TOLERANCE,
    from_marts: str | None = None,
) -> DataFrame:
    """Report leakage by month, region and segment, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return leakage.leakage_rollup(
        _reconcile(inputs, tolerance, from_marts), inputs.customers
    )


def top_leakage_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    per_month: int = 100,
    tolerance: Decimal = TOLERANCE,
    from_marts: str | None = None,
) -> DataFrame:
    """List the top customers by unbilled usage in each month, for revenue recovery."""
    leaks = checkpoint(
        leakage.find_leaks(_reconcile(Inputs(spark, data_dir), tolerance, from_marts))
    )
    return leakage.top_leaks(leaks, per_month)


def leakage_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_months: int = 2,
    tolerance: Decimal = TOLERANCE,
    from_marts: str | None = None,
) -> DataFrame:
    """Find customers misbilled in consecutive months, which suggests a persistent fault."""
    reconciled = _reconcile(Inputs(spark, data_dir), tolerance, from_marts)
    return leakage.leakage_streaks(reconciled, min_months)


def leakage_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = TOLERANCE,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Distinguish late-billed usage from outstanding leakage and report the age of that leakage."""
    inputs = Inputs(spark, data_dir)
    reconciled = reconciliation.reconcile_both_ways(
        inputs.usage, inputs.billing, tolerance
    )
    with_faults = scorecards.with_logged_fault(reconciled, inputs.ledger)
    return leakage.leakage_recovery(with_faults, inputs.billing, period_end)


def gap_carry_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Decimal = TOLERANCE,
    from_marts: str | None = None,
) -> DataFrame:
    """Carry forward gaps within the tolerance and raise an adjustment once their total exceeds it."""
    reconciled = _reconcile(Inputs(spark, data_dir), tolerance, from_marts)
    return leakage.carry_gaps_forward(reconciled, tolerance)


def sampled_leakage_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = 0.1,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate total under- and over-billing by reconciling a stratified sample of customers.

    Precision depends on the sample size rather than the sampling fraction, so a large customer base
    needs only a small `rate`. The sample is written to the QA layer for auditing.
    """
    inputs = Inputs(spark, data_dir)
    sampled_customers = estimation.sample_customers_by_stratum(
        inputs.customers, inputs.plans, rate, seed=seed
    )
    sample = Warehouse(spark, out_dir).write(QA, "leakage_sample", sampled_customers)
    usage, bills = (
        join_dimension(df, sample.select("customer_id"), "customer_id", "left_semi")
        for df in _valid_facts(inputs)
    )
    reconciled = reconciliation.reconcile(usage, bills, customers=inputs.customers)
    return estimation.estimate_misbilling(reconciled, sample, confidence)


def detection_scorecard(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Report which logged faults the reconciliation detects, misses or misclassifies."""
    inputs = Inputs(spark, data_dir)
    return scorecards.detection_scorecard(_reconcile(inputs, tolerance), inputs.ledger)


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[Decimal] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Report the trade-off between false positives and false negatives at each tolerance."""
    inputs = Inputs(spark, data_dir)
    return scorecards.tolerance_sweep(_reconcile(inputs), inputs.ledger, tolerances)


def fault_classifier(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a fault classifier on labels from the ledger and rank customer-months for auditors."""
    inputs = Inputs(spark, data_dir)
    return fault_ranking.rank_faults(
        _reconcile(inputs), inputs.billing, inputs.ledger, seed
    )


def bill_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier score and leakage category of every billed customer-month.

    High scores on clean or unreconciled months indicate anomalies that the rules miss.
    """
    inputs = Inputs(spark, data_dir)
    features = outliers.bill_features(
        inputs.usage, inputs.billing, inputs.customers, inputs.plans
    )
    categories = _reconcile(inputs).select(*CUSTOMER_MONTH, "leakage_category")
    scored = outliers.outlier_scores(features.join(categories, CUSTOMER_MONTH, "left"))
    return scored.fillna({"leakage_category": scorecards.NOT_RECONCILED})
