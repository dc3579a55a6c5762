"""Churn model features derived from customer profile, plan, usage and billing data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.labels import OVERAGE, RENTAL, has_charge_type, format_label
from tollgauge.functions.money import mean, ratio, total, total_if
from tollgauge.operators.catalogue import with_base_plan
from tollgauge.operators.joins import salted_join
from tollgauge.operators.marts import (
    BILLING_FACT,
    filter_known_plan_and_date,
    daily_charges,
)
from tollgauge.operators.rowsets import scalar_aggregate
from tollgauge.operators.staging import stage_table
from tollgauge.sources.storage import checkpoint

RECENT_MONTHS = 3

PROFILE_FEATURES = ["region", "segment", "tenure_months", "complaint_count"]
PLAN_FEATURES = ["plan_tier", "plan_type", "monthly_rental"]
ACTIVITY_FEATURES = [
    "avg_daily_charge",
    "usage_volatility",
    "max_daily_charge",
    "usage_days",
    "avg_charge_last_3mo",
    "avg_charge_earlier",
    "usage_trend",
    "total_billed",
    "avg_bill_amount",
    "billing_months",
    "total_overage",
    "total_rental",
    "overage_ratio",
]
FEATURE_TABLE_COLUMNS = [
    "customer_key",
    *PROFILE_FEATURES,
    "churn_flag",
    *PLAN_FEATURES,
    *ACTIVITY_FEATURES,
]


def usage_trend(as_of: Column, months: int = RECENT_MONTHS) -> list[Column]:
    """Return aggregates for the recent and earlier mean daily charge, and their difference.

    The recent period starts `months` months before `as_of`.
    """
    is_recent = F.col("usage_date") >= F.add_months(as_of, -months)
    recent_avg = mean(F.when(is_recent, F.col("daily_charge")))
    earlier_avg = mean(F.when(~is_recent, F.col("daily_charge")))
    return [
        recent_avg.alias("avg_charge_last_3mo"),
        earlier_avg.alias("avg_charge_earlier"),
        (recent_avg - earlier_avg).alias("usage_trend"),
    ]


def usage_stats(
    daily: DataFrame, as_of: Column | date, by: str = "customer_key"
) -> DataFrame:
    """Compute each customer's daily charge statistics and trend over the days with usage."""
    charge = F.col("daily_charge")
    by_customer = daily.withColumn("as_of", F.lit(as_of)).groupBy(by)
    return by_customer.agg(
        mean(charge).alias("avg_daily_charge"),
        F.stddev_samp(charge).alias("usage_volatility"),
        F.max(charge).alias("max_daily_charge"),
        F.min(charge).alias("min_daily_charge"),
        F.count("*").alias("usage_days"),
        *usage_trend(F.col("as_of")),
    )


def billing_stats(
    billing: DataFrame, by: str = "customer_key", overage_type: str = OVERAGE
) -> DataFrame:
    """Compute each customer's total billed, mean line amount, and overage and rental metrics."""
    amount = F.col("billed_amount")
    overage = total_if(has_charge_type(overage_type), amount)
    rental = total_if(has_charge_type(RENTAL), amount)
    return billing.groupBy(by).agg(
        total(amount).alias("total_billed"),
        mean(amount).alias("avg_bill_amount"),
        F.count_distinct("bill_month").alias("billing_months"),
        overage.alias("total_overage"),
        rental.alias("total_rental"),
        F.when(rental > 0, ratio(overage, rental)).alias("overage_ratio"),
    )


def activity_stats(
    daily: DataFrame, billing: DataFrame, as_of: Column | date, by: str = "customer_key"
) -> DataFrame:
    """Combine `usage_stats` and `billing_stats` with a full outer join."""
    return usage_stats(daily, as_of, by).join(billing_stats(billing, by), by, "full")


def with_features(
    customers: DataFrame, plans: DataFrame, stats: DataFrame, by: str = "customer_key"
) -> DataFrame:
    """Stage customers and add plan attributes and `activity_stats`, filling null stats with 0."""
    with_stats = salted_join(
        stage_table("dim_customer", customers),
        stats.select(by, *ACTIVITY_FEATURES),
        by,
        "left",
    )
    return with_base_plan(
        with_stats.withColumns(
            {name: F.zeroifnull(name) for name in ACTIVITY_FEATURES}
        ),
        plans,
        format_label("tier").alias("plan_tier"),
        format_label("plan_type"),
        format_label("plan_name"),
        "monthly_rental",
    )


def churn_features(
    customers: DataFrame,
    plans: DataFrame,
    daily: DataFrame,
    billing: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build the feature table from the marts. `as_of` defaults to the latest usage date."""
    stats = activity_stats(
        daily, billing, as_of or scalar_aggregate(daily, F.max("usage_date"))
    )
    return with_features(customers, plans, stats).select(FEATURE_TABLE_COLUMNS)


def churn_features_from_raw(
    usage: DataFrame,
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the same result as `churn_features` from raw tables, without building the marts."""
    daily = daily_charges(usage)
    if as_of is None:
        daily = checkpoint(
            daily.join(customers.select("customer_id").distinct(), "customer_id")
        )
        as_of = scalar_aggregate(daily, F.max("usage_date"))
    bill_lines = filter_known_plan_and_date(billing, BILLING_FACT, plans, dates)
    stats = activity_stats(daily, bill_lines, as_of, by="customer_id")
    return with_features(customers, plans, stats, by="customer_id").select(
        FEATURE_TABLE_COLUMNS
    )
