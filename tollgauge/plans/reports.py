"""Jobs that feed dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.models import segments
from tollgauge.operators import lifecycle, reports, sketches
from tollgauge.sources.inputs import Inputs


def monthly_subscriber_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active customers, signups, churn and revenue per user, by month and segment."""
    inputs = Inputs(spark, data_dir)
    return reports.subscriber_kpis(inputs.customers, inputs.billing, inputs.dates)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and cumulative revenue for each monthly signup cohort."""
    inputs = Inputs(spark, data_dir)
    return reports.cohort_retention(inputs.customers, inputs.billing, inputs.dates)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into acquisition, expansion, contraction and churn."""
    inputs = Inputs(spark, data_dir)
    return reports.revenue_bridge(inputs.billing, inputs.dates)


def usage_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by quarter, weekend flag, segment, plan tier and event type."""
    inputs = Inputs(spark, data_dir)
    return reports.usage_mix(inputs.usage, inputs.customers, inputs.plans, inputs.dates)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's distinct customers per month and over a trailing three-month window."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_active_customers(inputs.usage, inputs.plans)


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event charge percentiles by month and event type, to set alert thresholds."""
    return sketches.approx_spend_percentiles(Inputs(spark, data_dir).usage)


def heavy_usage_accounts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: accounts that produce a disproportionate share of all usage events."""
    return sketches.heavy_hitter_accounts(Inputs(spark, data_dir).usage, min_share)


def usage_segments(
    spark: SparkSession, data_dir: str, *, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers by usage volume and pattern, for offer targeting."""
    inputs = Inputs(spark, data_dir)
    return segments.usage_segments(
        segments.usage_profiles(inputs.usage, inputs.customers), k, seed
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = lifecycle.VALUE_HORIZON_MONTHS
) -> DataFrame:
    """Forecast the remaining lifetime and future revenue of each active customer."""
    inputs = Inputs(spark, data_dir)
    return lifecycle.forecast_customer_value(
        inputs.customers, inputs.billing, inputs.dates, horizon
    )
