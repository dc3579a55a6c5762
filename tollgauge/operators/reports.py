"""Management reports on subscribers, revenue and usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month, calendar_months_between
from tollgauge.functions.labels import format_label
from tollgauge.functions.money import TOTAL_UNITS_TYPE, ratio, total, total_if
from tollgauge.operators.billing import CUSTOMER_MONTH, monthly_revenue
from tollgauge.operators.calendar import calendar_days, calendar_months, expand_months
from tollgauge.operators.catalogue import deduplicate_plans
from tollgauge.operators.customers import (
    active_months,
    current_customers,
    is_active_in,
    registration_counts,
)
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.rowsets import scalar_aggregate, union_all


def _contract_months() -> list[Column]:
    return [
        truncate_to_month(column).alias(column)
        for column in ("signup_date", "churn_date")
    ]


def subscriber_kpis(
    customers: DataFrame, billing: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute active customers, signups, churn and revenue per month and segment.

    Customers are pre-aggregated by segment, signup month and churn month before being expanded
    to one row per active month.
    """
    contracts = current_customers(
        customers, format_label("segment"), *_contract_months()
    )
    contract_counts = contracts.groupBy("segment", "signup_date", "churn_date").count()
    month, customer_count = F.col("m"), F.col("count")
    active_revenue = (
        monthly_revenue(billing)
        .join(contracts, "customer_id")
        .where(is_active_in(month))
    )
    active = F.sum(customer_count)
    revenue = total("revenue")
    churned = total_if(F.col("churn_date") == month, customer_count, "bigint")
    return (
        union_all([active_months(contract_counts, dates), active_revenue])
        .groupBy("m", "segment")
        .agg(
            active.alias("active_customers"),
            total_if(F.col("signup_date") == month, customer_count, "bigint").alias(
                "joined"
            ),
            churned.alias("churned"),
            ratio(churned, active).alias("churn_rate"),
            revenue.alias("revenue"),
            ratio(revenue, active).alias("arpu"),
        )
        .where(F.col("active_customers") > 0)
    )


def cohort_retention(
    customers: DataFrame, billing: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute retention and cumulative revenue by signup cohort and months since signup.

    Signups, churn and revenue are first aggregated by the month in which they occur, so only
    those small aggregates are expanded across the following months.
    """
    cohort = F.col("cohort_month")
    members = current_customers(customers, *_contract_months()).withColumnRenamed(
        "signup_date", "cohort_month"
    )
    member_counts = members.groupBy("cohort_month", "churn_date").count()
    signups = member_counts.select(
        cohort, cohort.alias("since"), F.col("count").alias("joined")
    )
    churned = member_counts.dropna(subset="churn_date").select(
        cohort,
        F.greatest(cohort, "churn_date").alias("since"),
        F.col("count").alias("left"),
    )
    cohort_revenue = (
        monthly_revenue(billing)
        .join(members, "customer_id")
        .where(F.col("m") >= cohort)
        .groupBy(cohort, F.col("m").alias("since"))
        .agg(total("revenue").alias("revenue"))
    )
    monthly_deltas = union_all([signups, churned, cohort_revenue]).join(
        calendar_months(dates).toDF("cohort_month"), "cohort_month", "left_semi"
    )
    cohort_size = F.sum("joined")
    retained = cohort_size - total("left", "bigint")
    return (
        expand_months(monthly_deltas, dates, F.col("since"))
        .groupBy(cohort, calendar_months_between(cohort, "m").alias("age_months"))
        .agg(
            cohort_size.alias("cohort_size"),
            retained.alias("retained"),
            ratio(retained, cohort_size).alias("retention_rate"),
            total("revenue").alias("cumulative_revenue"),
        )
    )


def revenue_bridge(billing: DataFrame, dates: DataFrame) -> DataFrame:
    """Split each month's revenue change into new, expansion, contraction and lost revenue.

    Each bill line counts towards its own month's closing amount and the next month's opening
    amount, so a single aggregation pairs consecutive months.
    """
    lines = billing.dropna(subset=["customer_id", "bill_month"])
    month_offset = F.col("ahead")
    amount = F.zeroifnull("billed_amount")
    customer_months = (
        lines.withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("m", F.add_months(truncate_to_month("bill_month"), month_offset))
        .groupBy(CUSTOMER_MONTH)
        .agg(
            F.sum(F.when(month_offset == 1, amount)).alias("opening"),
            F.sum(F.when(month_offset == 0, amount)).alias("closing"),
        )
    )
    opening = F.col("opening")
    closing = F.col("closing")
    amounts = {
        "opening_amt": total(opening),
        "gained_amt": total_if(opening.isNull(), closing),
        "grown_amt": total_if(closing > opening, closing - opening),
        "shrunk_amt": total_if(closing < opening, closing - opening),
        "lost_amt": total_if(closing.isNull(), -opening),
        "closing_amt": total(closing),
    }
    bridge = customer_months.groupBy("m").agg(
        *[expr.alias(name) for name, expr in amounts.items()]
    )
    months = calendar_months(dates).where(
        F.col("m") > scalar_aggregate(dates, F.min("month_start"))
    )
    return months.join(bridge, "m", "left").withColumns(
        {name: F.zeroifnull(name) for name in amounts}
    )


def usage_mix(
    usage: DataFrame, customers: DataFrame, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute usage mart totals by quarter, weekend flag, segment, plan tier and event type.

    Each customer key belongs to one customer ID, so summing the registration counts of the IDs
    in a group gives an exact distinct count of its customer keys.
    """
    period_columns = ["year", "quarter", "is_weekend"]
    events = join_dimension(
        usage, deduplicate_plans(plans, format_label("tier")), "plan_id"
    )
    events = join_dimension(
        events, calendar_days(dates, "usage_date", *period_columns), "usage_date"
    )
    customer_usage = events.groupBy(
        "customer_id", *period_columns, "tier", format_label("event_type")
    ).agg(
        F.count("*").alias("events"),
        F.sum("units").alias("units"),
        F.sum("expected_charge").alias("charge"),
    )
    segments = registration_counts(customers, format_label("segment"))
    registrations = F.col("registrations")
    return (
        customer_usage.join(segments, "customer_id")
        .groupBy(*period_columns, "segment", "tier", "event_type")
        .agg(
            F.sum(F.col("events") * registrations).alias("event_count"),
            F.sum(registrations).alias("customers"),
            total(F.col("units") * registrations, TOTAL_UNITS_TYPE).alias(
                "total_units"
            ),
            total(F.col("charge") * registrations).alias("total_charge"),
        )
    )
