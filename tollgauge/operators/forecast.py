"""Forecast the plan mix as a Markov chain over customers' monthly plans.

A customer's state in a month is the plan on their rental line, or null if there is no such line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month, calendar_months_between
from tollgauge.operators.billing import rental_history
from tollgauge.operators.catalogue import deduplicate_plans
from tollgauge.operators.marts import BILLING_FACT, filter_known_plan_and_date
from tollgauge.operators.rowsets import scalar_aggregate, union_all
from tollgauge.sources.storage import checkpoint


def _count_plan_spells(
    billing: DataFrame, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count billed months by `plan_id`, `next_plan_id` and the `idle` months between them.

    Idle months are counted rather than generated as rows. After a customer's last billed month,
    the next plan is null and the idle months extend to the end of the calendar.
    """
    rental_lines = filter_known_plan_and_date(
        rental_history(billing), BILLING_FACT, plans, dates
    )
    monthly_plans = rental_lines.groupBy(
        "customer_id", truncate_to_month("bill_month").alias("m")
    ).agg(F.max_by("plan_id", "bill_id").alias("plan_id"))
    customer_window = Window.partitionBy("customer_id").orderBy("m")
    month_after_calendar = scalar_aggregate(
        dates, F.add_months(F.max("month_start"), 1)
    )
    spells = monthly_plans.select(
        "plan_id",
        F.lead("plan_id").over(customer_window).alias("next_plan_id"),
        "m",
        F.coalesce(F.lead("m").over(customer_window), month_after_calendar).alias(
            "next_m"
        ),
    )
    idle_months = (calendar_months_between("m", "next_m") - 1).alias("idle")
    return spells.groupBy("plan_id", "next_plan_id", idle_months).count()


def _count_transitions(spells: DataFrame) -> DataFrame:
    """Return the observed transition counts (`moves`) from `source` to `target` states."""
    plan = F.col("plan_id")
    next_plan = F.col("next_plan_id")
    idle_months = F.col("idle")
    lapsed_state = F.lit(None).cast("string")
    has_next_plan = next_plan.isNotNull()

    def build_transition(source: Column, target: Column, occurrences: Column) -> Column:
        count = occurrences.cast("bigint") * F.col("count")
        return F.struct(
            source.alias("source"), target.alias("target"), count.alias("moves")
        )

    transitions = F.array(
        build_transition(plan, next_plan, (idle_months == 0) & has_next_plan),
        build_transition(plan, lapsed_state, idle_months > 0),
        build_transition(lapsed_state, lapsed_state, idle_months - 1),
        build_transition(lapsed_state, next_plan, (idle_months > 0) & has_next_plan),
    )
    return spells.select(F.inline(transitions)).where(F.col("moves") > 0)


def _transition_probabilities(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Convert transition counts to probabilities per source, adding a self-loop to every state."""
    self_loops = states.select(
        F.col("plan_id").alias("source"), F.col("plan_id").alias("target")
    )
    edges = (
        union_all([transitions, self_loops])
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"))
    )
    probability = F.zeroifnull("moves") / F.sum("moves").over(
        Window.partitionBy("source")
    )
    return edges.select(
        "source", "target", F.nvl(probability, F.lit(1.0)).alias("share")
    )


def _advance(forecast: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Append one month to each state's `headcounts`, read from its self-loop row."""
    flows = forecast.join(probabilities, F.col("plan_id").eqNullSafe(F.col("source")))
    prior_headcounts = F.max(
        F.when(F.col("source").eqNullSafe(F.col("target")), F.col("headcounts"))
    )
    next_headcount = F.sum(F.element_at("headcounts", -1) * F.col("share"))
    return flows.groupBy(F.col("target").alias("plan_id")).agg(
        F.array_append(prior_headcounts, next_headcount).alias("headcounts")
    )


def forecast_plan_mix(
    billing: DataFrame, plans: DataFrame, dates: DataFrame, months: int = 12
) -> DataFrame:
    """Forecast monthly customer counts and rental revenue per state beyond the calendar's end."""
    spells = checkpoint(_count_plan_spells(billing, plans, dates))
    lapsed_state = plans.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("monthly_rental")
    )
    states = union_all([deduplicate_plans(plans, "monthly_rental"), lapsed_state])
    probabilities = checkpoint(
        _transition_probabilities(_count_transitions(spells), states)
    )

    last_month_counts = spells.where(F.col("next_plan_id").isNull()).select(
        F.when(F.col("idle") == 0, F.col("plan_id")).alias("plan_id"), "count"
    )
    headcount = F.zeroifnull(F.sum("count")).cast("double")
    forecast = union_all([last_month_counts, states]).groupBy("plan_id")
    forecast = forecast.agg(F.array(headcount).alias("headcounts"))
    for _ in range(months):
        forecast = _advance(forecast, probabilities)

    expected_customers = F.col("expected_customers")
    return (
        forecast.join(deduplicate_plans(plans, "monthly_rental"), "plan_id", "left")
        .select(
            "*", F.posexplode("headcounts").alias("months_ahead", "expected_customers")
        )
        .where(F.col("months_ahead") > 0)
        .select(
            F.col("months_ahead").cast("bigint"),
            "plan_id",
            expected_customers,
            (expected_customers * F.zeroifnull("monthly_rental")).alias(
                "expected_rental"
            ),
        )
    )
