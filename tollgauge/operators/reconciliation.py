"""Reconciliation of billed amounts against expected charges, per customer and month.

Both sides are aggregated to one row per customer-month before the join, which reuses the
partitioning from those aggregations. High-volume accounts therefore cannot skew the join.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.labels import USAGE, has_charge_type
from tollgauge.functions.money import TOTAL, Number, decimal_lit, total
from tollgauge.operators.billing import CUSTOMER_MONTH, monthly_usage
from tollgauge.operators.marts import scale_by_registration_count
from tollgauge.operators.rowsets import distinct_events

TOLERANCE = Decimal("5.00")

DUPLICATE = "OVER_BILLING_DUPLICATE"
UNBILLED = "UNBILLED_USAGE_LEAKAGE"
CLEAN = "CLEAN"
VARIANCE = "RATING_VARIANCE"
WITHOUT_USAGE = "BILLED_WITHOUT_USAGE"

_GAP_COLUMNS = [*CUSTOMER_MONTH, "expected_amt", "billed_amt", "gap", "dup_lines"]
_BILLED_MEASURES = ["billed_amt", "line_count", "distinct_hashes"]


def monthly_billed(
    billing: DataFrame, charge_types: Sequence[str] | None = (USAGE,)
) -> DataFrame:
    """Aggregate the billed amount, line count and distinct hash count per customer-month.

    Pass `charge_types=None` to include every line.
    """
    lines = (
        billing
        if charge_types is None
        else billing.where(has_charge_type(*charge_types))
    )
    return lines.groupBy("customer_id", truncate_to_month("bill_month").alias("m")).agg(
        F.sum("billed_amount").cast(TOTAL).alias("billed_amt"),
        F.count("*").alias("line_count"),
        F.count_distinct("bill_line_hash").alias("distinct_hashes"),
    )


def with_billing_gap(monthly_totals: DataFrame) -> DataFrame:
    """Add `gap` (billed minus expected) and `dup_lines`. Null hashes count as duplicates."""
    return monthly_totals.withColumns(
        {
            "gap": (F.col("billed_amt") - F.col("expected_amt")).cast(TOTAL),
            "dup_lines": F.col("line_count") - F.col("distinct_hashes"),
        }
    )


def leakage_category(
    tolerance: Number = TOLERANCE, fallback: Column | str = VARIANCE
) -> Column:
    """Categorise a month by its `gap` and `dup_lines`. A null gap gets the `fallback` category."""
    gap = F.col("gap")
    threshold = decimal_lit(tolerance)
    return (
        F.when((F.col("dup_lines") > 0) & (gap > 0), DUPLICATE)
        .when(gap < -threshold, UNBILLED)
        .when(gap <= threshold, CLEAN)
        .otherwise(fallback)
    )


def classify_months(
    monthly_totals: DataFrame, tolerance: Number = TOLERANCE
) -> DataFrame:
    """Build the reconciliation report from monthly expected and billed totals."""
    category = leakage_category(tolerance).alias("leakage_category")
    return with_billing_gap(monthly_totals).select(*_GAP_COLUMNS, category)


def _fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({column: F.zeroifnull(column) for column in columns})


def reconcile(
    usage: DataFrame,
    billing: DataFrame,
    tolerance: Number = TOLERANCE,
    charge_types: Sequence[str] | None = (USAGE,),
    *,
    customers: DataFrame | None = None,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Classify every customer-month that has usage. Stored charges and hashes are not recomputed.

    Pass mart facts directly, or raw facts filtered by `filter_known_plan_and_date` together with
    `customers`. A month with no bill has a null gap and is classified as a rating variance. Set
    `missing_as_zero` to treat it as billed at zero, so it can be reported as revenue leakage.
    """
    billed = monthly_billed(billing, charge_types)
    totals = monthly_usage(usage).join(billed, CUSTOMER_MONTH, "left")
    if customers is not None:
        totals = scale_by_registration_count(
            totals, customers, "expected_amt", "billed_amt", "line_count"
        )
    if missing_as_zero:
        totals = _fill_nulls_with_zero(totals, _BILLED_MEASURES)
    return classify_months(totals, tolerance)


def reconcile_both_ways(
    usage: DataFrame, billing: DataFrame, tolerance: Number = TOLERANCE
) -> DataFrame:
    """Classify every customer-month found in usage or billing, after deduplicating events."""
    events = distinct_events(usage, "customer_id", "usage_date", "expected_charge")
    expected = (
        monthly_usage(events)
        .dropna(subset=CUSTOMER_MONTH)
        .withColumn("used", F.lit(True))
    )
    billed = monthly_billed(billing).dropna(subset=CUSTOMER_MONTH)
    match_status = (
        F.when(F.col("used").isNull(), "BILL_ONLY")
        .when(F.col("line_count").isNull(), "USAGE_ONLY")
        .otherwise("BOTH")
    )
    totals = expected.join(billed, CUSTOMER_MONTH, "full").withColumn(
        "sides", match_status
    )
    fallback = F.when(F.col("used"), VARIANCE).otherwise(WITHOUT_USAGE)
    return with_billing_gap(
        _fill_nulls_with_zero(totals, ["expected_amt", *_BILLED_MEASURES])
    ).select(
        *_GAP_COLUMNS,
        "sides",
        leakage_category(tolerance, fallback).alias("leakage_category"),
    )


def category_totals(reconciled: DataFrame) -> DataFrame:
    """Aggregate reconciliation results by month and leakage category."""
    amounts = [
        total(column).alias(column) for column in ("expected_amt", "billed_amt", "gap")
    ]
    return reconciled.groupBy("m", "leakage_category").agg(
        F.count("*").alias("customer_months"), *amounts
    )
