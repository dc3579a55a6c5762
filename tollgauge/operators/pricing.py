"""What-if pricing: reprice historical usage with other tariffs, plans or enforced allowances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.money import TOTAL, TOTAL_UNITS_TYPE, round_to_cents, total
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.catalogue import (
    with_plan_terms,
    deduplicate_plans,
    with_base_plan,
    with_same_type_plans,
)
from tollgauge.operators.joins import join_dimension, salted_join
from tollgauge.operators.rating import (
    METER_RATES,
    RATES,
    event_charge,
    meter_name,
    metered_units,
    price_struct,
)
from tollgauge.operators.rowsets import distinct_events


def _monthly_events(usage: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated events that have a customer and a date, with their month and units."""
    valid_usage = usage.dropna(subset=["customer_id", "usage_date"])
    month = truncate_to_month("usage_date").alias("m")
    return distinct_events(valid_usage, "customer_id", month, "units", *columns)


def _metered_cost(plan_prices: Column, prefix: str = "") -> Column:
    """Return the unrounded total cost of the units in the `<prefix><meter>` columns."""
    minutes_cost, gb_cost, sms_cost = (
        F.col(prefix + meter) * plan_prices[rate] for meter, rate in METER_RATES.items()
    )
    return minutes_cost + gb_cost + sms_cost


def tariff_change_impact(
    usage: DataFrame, plans: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Compare revenue from historical usage at old and new prices for each continuing plan."""
    new_plans = with_plan_terms(tariffs).withColumnRenamed("line_no", "plan_key")
    events = _monthly_events(usage, "plan_id", "event_type")
    events = join_dimension(
        events, deduplicate_plans(plans, price_struct("old")), "plan_id"
    )
    events = join_dimension(
        events, deduplicate_plans(new_plans, price_struct("new")), "plan_id"
    )

    def aggregate_cost(price_column: str) -> Column:
        rental = F.max(F.col(price_column).monthly_rental)
        return (rental + total(event_charge(F.col(price_column)))).alias(
            f"{price_column}_cost"
        )

    costs = events.groupBy("plan_id", *CUSTOMER_MONTH).agg(
        aggregate_cost("old"), aggregate_cost("new")
    )
    return costs.groupBy("plan_id").agg(
        F.count("*").alias("customer_months"),
        total("old_cost").alias("old_revenue"),
        total("new_cost").alias("new_revenue"),
        F.count_if(F.col("new_cost") > F.col("old_cost")).alias("dearer_months"),
    )


def allowance_overage(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly units and charges beyond plan allowances. A null allowance is unlimited."""
    grouped = _monthly_events(usage, "plan_id", meter_name()).groupBy(
        *CUSTOMER_MONTH, "plan_id"
    )
    plan_terms = deduplicate_plans(
        plans, price_struct(), *[f"incl_{meter}" for meter in METER_RATES]
    )
    excess = {
        f"excess_{meter}": F.greatest(F.col(meter) - F.col(f"incl_{meter}"), F.lit(0))
        for meter in METER_RATES
    }
    return (
        join_dimension(grouped.agg(*metered_units()), plan_terms, "plan_id")
        .withColumns(
            {name: units.cast(TOTAL_UNITS_TYPE) for name, units in excess.items()}
        )
        .where(F.greatest(*excess) > 0)
        .withColumn(
            "overage_charge", round_to_cents(_metered_cost(F.col("prices"), "excess_"))
        )
        .select(*CUSTOMER_MONTH, "plan_id", *excess, "overage_charge")
    )


def recommend_cheapest_plan(
    usage: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Find the cheapest plan of the same type for each active customer's historical usage.

    Cost is linear in the month count and the units per meter, so usage is aggregated to those
    four values before comparing plans. Ties go to the base plan, then to the highest plan key.
    """
    usage_totals = (
        _monthly_events(usage, meter_name())
        .groupBy("customer_id")
        .agg(F.count_distinct("m").alias("usage_months"), *metered_units())
    )
    active = customers.where(~F.col("churn_flag"))
    accounts = salted_join(
        active.select("customer_key", "customer_id", "base_plan_id"),
        usage_totals,
        "customer_id",
    )
    accounts = with_base_plan(accounts, plans, price_struct(), how="inner")
    plan_columns = ("plan_key", "plan_id", "monthly_rental", *RATES)

    def compute_cost(plan_prices: Column) -> Column:
        # Cast to int: a bigint would exceed Spark's maximum precision and lose a decimal place.
        rentals = F.col("usage_months").cast("int") * plan_prices.monthly_rental
        return round_to_cents(rentals + _metered_cost(plan_prices))

    def build_quote(plan: Column) -> Column:
        plan_key_desc = F.bitwise_not(plan.plan_key).alias("tie_break")
        return F.struct(
            compute_cost(plan).alias("cost"),
            plan_key_desc,
            plan.plan_id.alias("plan_id"),
        )

    quoted = with_same_type_plans(
        accounts, plans, "base_plan_id", *plan_columns
    ).withColumns(
        {
            "current_cost": compute_cost(F.col("prices")),
            "cheapest": F.array_min(F.transform("same_type", build_quote)),
        }
    )
    current_cost = F.col("current_cost")
    best_cost = F.least("current_cost", "cheapest.cost")
    best_plan = F.when(best_cost < current_cost, F.col("cheapest.plan_id"))
    return quoted.select(
        "customer_key",
        "base_plan_id",
        "usage_months",
        "current_cost",
        F.coalesce(best_plan, "base_plan_id").alias("best_plan_id"),
        best_cost.alias("best_cost"),
        (current_cost - best_cost).cast(TOTAL).alias("saving"),
    )
