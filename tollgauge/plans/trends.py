"""Jobs that track each customer's spend, revenue and plan over time."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import billing, customers, lifecycle, marts, trends
from tollgauge.operators.reconciliation import DUPLICATE
from tollgauge.operators.trends import DROP_THRESHOLD, ROLLING_DAYS
from tollgauge.plans import leakage
from tollgauge.sources.inputs import Inputs


def rolling_usage_rows(
    spark: SparkSession, data_dir: str, *, n: int = ROLLING_DAYS
) -> DataFrame:
    """Compute each customer's rolling spend over their last `n` days with usage, ignoring gaps."""
    inputs = Inputs(spark, data_dir)
    rolling = trends.rolling_usage_rows(
        marts.daily_charges(inputs.usage), n, series="customer_id"
    )
    return marts.with_customer_keys(rolling, inputs.customers)


def rolling_usage_days(
    spark: SparkSession, data_dir: str, *, n: int = ROLLING_DAYS
) -> DataFrame:
    """Compute each customer's rolling spend over the last `n` calendar days."""
    inputs = Inputs(spark, data_dir)
    rolling = trends.rolling_usage_days(
        marts.daily_charges(inputs.usage), n, series="customer_id"
    )
    return marts.with_customer_keys(rolling, inputs.customers)


def _mart_revenue(inputs: Inputs) -> DataFrame:
    lines = marts.filter_known_plan_and_date(
        inputs.billing, marts.BILLING_FACT, inputs.plans, inputs.dates
    )
    return marts.scale_by_registration_count(
        billing.monthly_revenue(lines), inputs.customers, "revenue"
    )


def revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer-month's revenue with the customer's previous billed month."""
    return trends.revenue_change(_mart_revenue(Inputs(spark, data_dir)))


def revenue_drops(
    spark: SparkSession, data_dir: str, *, threshold: Decimal = DROP_THRESHOLD
) -> DataFrame:
    """Flag customer-months whose revenue fell over 30% (by default) from the prior billed month."""
    return trends.revenue_drops(_mart_revenue(Inputs(spark, data_dir)), threshold)


def plan_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downgrades to a cheaper plan in the rental history, an early churn signal."""
    inputs = Inputs(spark, data_dir)
    return trends.plan_downgrades(inputs.billing, inputs.plans)


def last_rental_lines(
    spark: SparkSession, data_dir: str, *, per_churner: int = 2, per_other: int = 1
) -> DataFrame:
    """Return each customer's latest rental lines: by default two for churners, otherwise one."""
    inputs = Inputs(spark, data_dir)
    latest = billing.latest_rental_lines(inputs.billing, max(per_churner, per_other))
    churners = customers.churner_ids(inputs.customers).withColumn(
        "wanted", F.lit(per_churner)
    )
    return (
        latest.join(churners, "customer_id", "left")
        .where(F.col("recency") <= F.nvl("wanted", F.lit(per_other)))
        .select(
            "bill_id",
            "customer_id",
            "bill_month",
            "plan_id",
            "billed_amount",
            "recency",
        )
    )


def churn_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift of downgrades, revenue drops and duplicate charges as churn predictors."""
    inputs = Inputs(spark, data_dir)
    reconciled = leakage.reconcile_usage_billing(spark, data_dir)
    signals = {
        "DOWNGRADE": billing.billed_months(plan_downgrades(spark, data_dir)),
        "REVENUE_DROP": billing.billed_months(revenue_drops(spark, data_dir)),
        "DUPLICATE_CHARGE": reconciled.where(F.col("leakage_category") == DUPLICATE),
    }
    return trends.signal_lift(signals, inputs.billing, inputs.customers, inputs.dates)


def dormant_spells(
    spark: SparkSession, data_dir: str, *, min_days: int = lifecycle.DORMANT_DAYS
) -> DataFrame:
    """Find long inactive periods of registered customers, to catch churn the churn flag misses."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.find_dormant_periods(
        inputs.usage, inputs.customers, inputs.dates, min_days
    )
