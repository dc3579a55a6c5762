"""Jobs that estimate the revenue impact of alternative plans and prices."""

from pyspark.sql import DataFrame, SparkSession

from tollgauge.operators import billing, catalogue, forecast, pricing
from tollgauge.sources.inputs import Inputs


def next_cheaper_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next cheaper plan of the same type and the downgrade cost to each rental line."""
    inputs = Inputs(spark, data_dir)
    lines = billing.rental_lines(inputs.billing).select(
        "bill_id", "plan_id", "billed_amount"
    )
    return catalogue.with_next_cheaper_plan(lines, inputs.plans)


def alternate_plan_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor by which a usage charge changes when it is rated under the wrong plan."""
    return catalogue.alternate_plan_factors(Inputs(spark, data_dir).plans)


def tariff_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all historical usage and rentals under the upcoming tariff sheet, by plan."""
    inputs = Inputs(spark, data_dir)
    return pricing.tariff_change_impact(
        inputs.usage, inputs.plans, inputs.read("tariff_sheet")
    )


def best_plan_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the cheapest plan of the same type for each active customer, based on past usage."""
    inputs = Inputs(spark, data_dir)
    return pricing.recommend_cheapest_plan(inputs.usage, inputs.customers, inputs.plans)


def allowance_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate monthly usage above plan allowances and the overage charges it would incur."""
    inputs = Inputs(spark, data_dir)
    return pricing.allowance_overage(inputs.usage, inputs.plans)


def plan_mix_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Forecast customers and rental revenue per plan from past upgrades, downgrades and lapses."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_plan_mix(
        inputs.billing, inputs.plans, inputs.dates, months
    )
