"""Fact tables of the star schema.

A mart contains each fact row with a known plan and date, once per registration of its customer.
Reports that only need totals can skip building the marts: filter with `filter_known_plan_and_date`,
aggregate per customer id, and then apply `scale_by_registration_count`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.money import TOTAL
from tollgauge.operators.calendar import calendar_days
from tollgauge.operators.catalogue import deduplicate_plans
from tollgauge.operators.customers import registration_counts
from tollgauge.operators.joins import hot_key_predicate, join_dimension, salted_join


class FactSpec(NamedTuple):
    """The table and column names of a fact table, for code that handles both usage and billing."""

    table: str
    id: str
    date: str
    amount: str


USAGE_FACT = FactSpec("fact_usage", "usage_id", "usage_date", "expected_charge")
BILLING_FACT = FactSpec("fact_billing", "bill_id", "bill_month", "billed_amount")


def filter_known_plan_and_date(
    facts: DataFrame, spec: FactSpec, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the fact rows whose plan and date exist in their dimensions."""
    with_known_plan = join_dimension(
        facts, plans.select("plan_id"), "plan_id", "left_semi"
    )
    return join_dimension(
        with_known_plan,
        dates.select(F.col("date").alias(spec.date)),
        spec.date,
        "left_semi",
    )


def scale_by_registration_count(
    totals: DataFrame, customers: DataFrame, *measures: str
) -> DataFrame:
    """Multiply additive measures by the customer's registration count, dropping unknown ids."""
    scaled_measures = {
        measure: (F.col(measure) * F.col("registrations")).cast(
            totals.schema[measure].dataType
        )
        for measure in measures
    }
    with_counts = totals.join(registration_counts(customers), "customer_id")
    return with_counts.withColumns(scaled_measures).select(totals.columns)


def duplicate_registrations(customers: DataFrame) -> DataFrame:
    """Return every `customer_key` except the lowest for each customer id.

    Excluding these keys from a mart leaves one copy of each fact row.
    """
    min_keys = customers.groupBy("customer_id").agg(
        F.min("customer_key").alias("customer_key")
    )
    return customers.select("customer_key").join(min_keys, "customer_key", "left_anti")


def _with_surrogate_keys(
    facts: DataFrame,
    spec: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    with_keys = join_dimension(facts, deduplicate_plans(plans, "plan_key"), "plan_id")
    with_keys = join_dimension(
        with_keys, calendar_days(dates, spec.date, "date_key"), spec.date
    )
    # Both sides are plain shuffles, so AQE handles skew without sampling for hot keys.
    return with_keys.join(
        customers.select("customer_id", "customer_key"), "customer_id"
    )


def usage_fact(
    usage: DataFrame, customers: DataFrame, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add customer, plan and date keys to staged usage events, dropping unmatched events."""
    return _with_surrogate_keys(usage, USAGE_FACT, customers, plans, dates).select(
        "usage_id",
        "customer_key",
        "plan_key",
        "date_key",
        "customer_id",
        "usage_date",
        "event_type",
        "units",
        "expected_charge",
    )


def billing_fact(
    billing: DataFrame, customers: DataFrame, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add customer, plan and date keys to staged bill lines, dropping unmatched lines.

    Lines join on the calendar's unique `date`; `month_start` would fan out to one row per day.
    """
    return _with_surrogate_keys(billing, BILLING_FACT, customers, plans, dates).select(
        "bill_id",
        "customer_key",
        "plan_key",
        F.col("date_key").alias("bill_month_key"),
        "customer_id",
        "bill_month",
        "charge_type",
        "billed_amount",
        "bill_line_hash",
    )


def daily_charges(usage: DataFrame) -> DataFrame:
    """Compute `daily_charge` per customer id and day. Null dates form their own group."""
    by_customer_day = usage.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "usage_date"
    )
    return by_customer_day.agg(
        F.sum("expected_charge").cast(TOTAL).alias("daily_charge")
    )


def partition_charges_by_customer(usage: DataFrame) -> DataFrame:
    """Repartition charges by customer so `daily_usage` aggregates and joins without reshuffling.

    Hot customer ids are pre-aggregated by day to avoid skewed partitions.
    """
    charges = usage.select("customer_id", "usage_date", "expected_charge")
    charges = charges.where(F.col("customer_id").isNotNull())
    is_hot_key = hot_key_predicate(charges, ["customer_id"])
    if is_hot_key is not None:
        charges = charges.where(~is_hot_key).union(
            daily_charges(charges.where(is_hot_key))
        )
    return charges.repartition("customer_id")


def with_customer_keys(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_key` to the totals, repeating them for each registration of the customer id.

    The totals have few rows per id even for high-volume accounts, so only the dimension can be skewed.
    """
    customer_keys = customers.select("customer_id", "customer_key")
    return salted_join(customer_keys, totals, "customer_id").select(
        "customer_key", *totals.columns
    )


def daily_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum charges per registration and day. Unlike `usage_fact`, no plan or date match is required."""
    return with_customer_keys(daily_charges(usage), customers)
