"""Line-level audits for billing faults that are not visible in monthly totals."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.money import TOTAL, Number, decimal_lit, total
from tollgauge.operators.billing import (
    CUSTOMER_MONTH,
    monthly_revenue,
    monthly_usage,
    rental_lines,
)
from tollgauge.operators.catalogue import deduplicate_plans, with_base_plan
from tollgauge.operators.customers import active_months, current_customers
from tollgauge.operators.joins import join_dimension, salted_join
from tollgauge.operators.rating import event_charge, rate_card
from tollgauge.operators.rowsets import distinct_events

# Rounding tolerance: stored charges were calculated before their units were rounded.
RERATING_MARGIN = Decimal("0.02")

FINGERPRINT_KEYS = ["customer_id", "bill_line_hash"]


def find_altered_lines(billing: DataFrame) -> DataFrame:
    """Return bill lines whose stored fingerprint is missing or differs from the recomputed one."""
    stored_hash = F.col("bill_line_hash")
    hashed = billing.select(
        "bill_id", stored_hash, bill_line_hash().alias("computed_hash")
    )
    finding = F.when(stored_hash.isNull(), "MISSING").otherwise("CHANGED")
    return hashed.where(~stored_hash.eqNullSafe(F.col("computed_hash"))).withColumn(
        "finding", finding
    )


def find_duplicate_fingerprints(billing: DataFrame) -> DataFrame:
    """Return each customer's duplicate fingerprints with the excess amount billed.

    The line with the lowest `bill_id` is treated as the original. Supports streaming input.
    """
    original_amount = F.zeroifnull(F.min_by("billed_amount", "bill_id"))
    grouped = billing.dropna(subset=FINGERPRINT_KEYS).groupBy(FINGERPRINT_KEYS)
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.min("bill_id").alias("original_bill_id"),
        (total("billed_amount") - original_amount).cast(TOTAL).alias("excess_amt"),
    ).where(F.col("line_count") > 1)


def duplicate_refunds(billing: DataFrame) -> DataFrame:
    """Return each duplicate bill line with the original line's id and the refund amount."""
    originals = find_duplicate_fingerprints(billing).select(
        *FINGERPRINT_KEYS, "original_bill_id"
    )
    lines = billing.select("bill_id", *FINGERPRINT_KEYS, "bill_month", "billed_amount")
    joined = salted_join(lines, originals, FINGERPRINT_KEYS)
    return joined.where(F.col("bill_id") != F.col("original_bill_id")).select(
        "bill_id",
        "original_bill_id",
        "customer_id",
        "bill_month",
        F.col("billed_amount").alias("refund_amt"),
    )


def audit_rental_lines(
    billing: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return rental lines that fail a contract or list price check, with the first failure."""
    lines = rental_lines(billing).drop("charge_type", "bill_line_hash")
    contracts = current_customers(
        customers, "signup_date", "churn_date", F.lit(1).alias("known")
    )
    list_prices = deduplicate_plans(plans, F.col("monthly_rental").alias("list_rental"))
    month = truncate_to_month("bill_month")
    finding = (
        F.when(F.col("known").isNull(), "UNKNOWN_CUSTOMER")
        .when(month.isNull(), "UNDATED")
        .when(month < truncate_to_month("signup_date"), "BEFORE_SIGNUP")
        .when(month > F.col("churn_date"), "AFTER_CHURN")
        .when(F.col("list_rental").isNull(), "UNKNOWN_PLAN")
        .when(~F.col("billed_amount").eqNullSafe(F.col("list_rental")), "WRONG_PRICE")
    )
    with_contract = join_dimension(lines, contracts, "customer_id", "left")
    audited = join_dimension(with_contract, list_prices, "plan_id", "left").withColumn(
        "finding", finding
    )
    return audited.select(*lines.columns, "list_rental", "finding").dropna(
        subset="finding"
    )


def find_unbilled_rentals(
    usage: DataFrame,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return active customer-months that have no rental line, with the unbilled rental amount."""
    with_rental = with_base_plan(
        customers, plans, F.col("monthly_rental").alias("missed_rental")
    )
    contracts = current_customers(
        with_rental, "signup_date", "churn_date", "missed_rental"
    )
    rental_months = monthly_revenue(rental_lines(billing))
    usage_months = monthly_usage(usage).withColumn("used", F.lit(True))
    return (
        active_months(contracts, dates)
        .join(rental_months, CUSTOMER_MONTH, "left_anti")
        .join(usage_months, CUSTOMER_MONTH, "left")
        .select(
            *CUSTOMER_MONTH,
            F.col("used").isNotNull().alias("had_usage"),
            "missed_rental"
        )
    )


def find_misrated_events(
    usage: DataFrame, plans: DataFrame, tolerance: Number = RERATING_MARGIN
) -> DataFrame:
    """Return events whose stored charge is null or not within `tolerance` of the rerated charge.

    Deduplication runs last so that only the misrated events are shuffled.
    """
    with_rates = join_dimension(
        usage.dropna(subset="units"), rate_card(plans), "plan_id"
    )
    rerated = with_rates.withColumn(
        "rerated_charge", event_charge(F.col("prices"))
    ).withColumn(
        "difference", (F.col("expected_charge") - F.col("rerated_charge")).cast(TOTAL)
    )
    is_misrated = F.col("expected_charge").isNull() | (
        F.abs("difference") > decimal_lit(tolerance)
    )
    output_columns = [
        "customer_id",
        "plan_id",
        "expected_charge",
        "rerated_charge",
        "difference",
    ]
    return distinct_events(rerated.where(is_misrated), *output_columns)
