"""Rating: price each usage event at its plan's rates. Allowances are never deducted."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.labels import DATA, VOICE, matches_label
from tollgauge.functions.money import (
    AMOUNT,
    RATE_TYPE,
    TOTAL,
    TOTAL_UNITS_TYPE,
    round_to_cents,
    total_if,
)
from tollgauge.operators.catalogue import deduplicate_plans
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.rowsets import latest_per_key
from tollgauge.sources import schemas
from tollgauge.sources.conform import try_conform_schema, conform_schema

# Maps each usage meter to the plan column that holds its unit rate.
METER_RATES = {"minutes": "per_min_rate", "gb": "per_gb_rate", "sms": "per_sms_rate"}
RATES = tuple(METER_RATES.values())


def _by_meter(get_value: Callable[[str], Column]) -> Column:
    """Select a value by meter: `minutes` for voice, `gb` for data, `sms` for other or null types."""
    return (
        F.when(matches_label("event_type", VOICE), get_value("minutes"))
        .when(matches_label("event_type", DATA), get_value("gb"))
        .otherwise(get_value("sms"))
    )


def meter_name() -> Column:
    """Return a `meter` column with the name of the event's meter."""
    return _by_meter(F.lit).alias("meter")


def metered_units() -> list[Column]:
    """Return one aggregate per meter that sums its units, aliased to the meter name."""
    return [
        total_if(F.col("meter") == meter, F.col("units"), TOTAL_UNITS_TYPE).alias(meter)
        for meter in METER_RATES
    ]


def price_struct(name: str = "prices") -> Column:
    """Return a struct of a plan's monthly rental and unit rates."""
    return F.struct("monthly_rental", *RATES).alias(name)


def event_charge(plan_prices: Column, data_type: str = TOTAL) -> Column:
    """Multiply the event's units by its rate in the `plan_prices` struct and round to cents."""
    rate = _by_meter(lambda meter: plan_prices[METER_RATES[meter]])
    return round_to_cents(F.col("units") * rate, data_type)


def typed_plans(plans: DataFrame) -> DataFrame:
    """Cast raw plans to the plan schema. Missing rate columns default to zero."""
    column_names = {column.lower() for column in plans.columns}
    if "plan_id" not in column_names:
        raise ValueError(f"the plans have no plan_id column, only {plans.columns}")
    default_rates = {
        rate: F.lit(0).cast(RATE_TYPE) for rate in RATES if rate not in column_names
    }
    return conform_schema(plans.withColumns(default_rates), schemas.PLAN)


def typed_records(feed: DataFrame) -> DataFrame:
    """Cast raw network records to `record_id` plus the usage schema. Invalid values become null."""
    return try_conform_schema(feed, {"record_id": "bigint", **schemas.USAGE}).drop(
        "cast_error"
    )


def rate_card(plans: DataFrame) -> DataFrame:
    """Cast and deduplicate raw plans, returning each plan's `prices` struct."""
    return deduplicate_plans(typed_plans(plans), price_struct())


def rate_events(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Set `expected_charge`. Events with an unknown plan or null units get a null charge."""
    priced = join_dimension(events, rate_card(plans), "plan_id", "left").select(
        *events.columns, "prices"
    )
    charge = event_charge(F.col("prices"), AMOUNT)
    return priced.withColumn("expected_charge", charge).drop("prices")


def rate_feed(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Cast a network feed, keep the latest record for each event, and rate it.

    The result contains that record's `record_id`, followed by the usage table's columns.
    """
    return rate_events(
        latest_per_key(typed_records(feed), ["usage_id"], ["record_id"]), plans
    )
