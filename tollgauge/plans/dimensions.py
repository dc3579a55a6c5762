"""Jobs that build and maintain the dimension tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import calendar, catalogue, customers
from tollgauge.operators.calendar import PERIOD_END, PERIOD_MONTHS
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import PREPARED, Warehouse


def build_plan_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the plan dimension from the tariff sheet, with keys, types, tiers and SMS terms."""
    plans = catalogue.plan_dimension(Inputs(spark, data_dir).read("tariff_sheet"))
    return Warehouse(spark, out_dir).write(PREPARED, "dim_plan", plans)


def build_date_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    months: int = PERIOD_MONTHS,
) -> DataFrame:
    """Build the date dimension for a billing period, by default following the existing dates."""
    start_date = start or calendar.next_period_start(Inputs(spark, data_dir).dates)
    dates = calendar.date_dimension(spark, start_date, months)
    return Warehouse(spark, out_dir).write(PREPARED, "dim_date", dates)


def build_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Build customer rows from new sign-ups, with consecutive keys, padded ids and tenure."""
    inputs = Inputs(spark, data_dir)
    new_customers = customers.new_customers(
        inputs.read("customer_feed"), inputs.customers, period_end
    )
    return Warehouse(spark, out_dir).write(PREPARED, "new_customers", new_customers)


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each registration into one row per calendar month from signup through churn."""
    inputs = Inputs(spark, data_dir)
    return customers.active_months(inputs.customers, inputs.dates).select(
        "customer_key",
        "customer_id",
        F.col("m").alias("month_start"),
        "base_plan_id",
        "segment",
    )
