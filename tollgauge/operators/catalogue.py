"""Build the plan dimension and compare plans by price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.labels import normalise_label
from tollgauge.functions.money import (
    RATE_TYPE,
    TOTAL,
    decimal_lit,
    ratio,
    round_to_cents,
)
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.operators.rowsets import latest_per_key
from tollgauge.sources import schemas

# Messages included per month, by tier. Unlisted tiers have no allowance.
SMS_ALLOWANCES = {"S": 100, "M": 300, "L": 1000}
SMS_SHARE_OF_VOICE_RATE = "0.5"


def with_plan_terms(tariffs: DataFrame) -> DataFrame:
    """Add the plan type, tier, name and SMS terms, derived from the plan id and voice rate."""
    id_parts = F.split("plan_id", "_")
    plan_type = id_parts[0]
    tier = F.nvl(F.get(id_parts, 1), F.lit(""))
    allowances = [
        F.when(tier == name, sms_count) for name, sms_count in SMS_ALLOWANCES.items()
    ]
    return tariffs.withColumns(
        {
            "plan_name": F.concat_ws(
                " ", F.initcap(plan_type), F.nullif(tier, F.lit(""))
            ),
            "plan_type": plan_type,
            "tier": tier,
            "incl_sms": F.coalesce(*allowances, F.lit(0)).cast("bigint"),
            "per_sms_rate": round_to_cents(
                F.col("per_min_rate") * decimal_lit(SMS_SHARE_OF_VOICE_RATE), RATE_TYPE
            ),
        }
    )


def plan_dimension(tariffs: DataFrame) -> DataFrame:
    """Build the plan dimension from a price list, assigning surrogate keys in `line_no` order."""
    return with_plan_terms(
        assign_surrogate_keys(tariffs, "plan_key", ["line_no"])
    ).select(*schemas.PLAN)


def deduplicate_plans(
    plans: DataFrame, *columns: Column | str, id_name: str = "plan_id"
) -> DataFrame:
    """Return the given columns of the latest row per plan id, to prevent join fan-out."""
    projected = plans.select(
        F.col("plan_id").alias(id_name), F.col("plan_key").alias("_rank"), *columns
    )
    return latest_per_key(projected, [id_name], ["_rank"]).drop("_rank")


def with_base_plan(
    customers: DataFrame, plans: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Add the given columns of each customer's base plan."""
    base_plans = deduplicate_plans(plans, *columns, id_name="base_plan_id")
    return join_dimension(customers, base_plans, "base_plan_id", how)


def with_same_type_plans(
    df: DataFrame, plans: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Add `same_type`, a sorted array of all plans with the same type as the plan in `join_key`.

    Elements hold the given columns. The array is null if the plan is unknown or has no type. Its
    size depends on the catalogue, not the fact table, and it allows plan lookups without fan-out.
    """
    plan_type = normalise_label("plan_type").alias("family")
    plan_struct = F.struct(*columns).alias("plan")
    plan_lookup = deduplicate_plans(plans, plan_type, plan_struct, id_name=join_key)
    plans_by_type = plan_lookup.groupBy("family").agg(
        F.sort_array(F.collect_list("plan")).alias("same_type")
    )
    with_type = join_dimension(df, plan_lookup.drop("plan"), join_key, "left")
    return join_dimension(with_type, plans_by_type, "family", "left").drop("family")


def with_next_cheaper_plan(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the most expensive plan of the same type priced strictly below the billed amount.

    Ties are broken by highest plan key. `cheaper_plan_id`, `cheaper_rental` and
    `amount_impact` are null if there is no such plan.
    """
    sort_columns = ("monthly_rental", "plan_key", "plan_id")
    cheaper_plans = F.filter(
        "same_type", lambda plan: plan.monthly_rental < F.col("billed_amount")
    )
    with_cheaper_plan = with_same_type_plans(
        lines, plans, "plan_id", *sort_columns
    ).withColumn("step", F.try_element_at(cheaper_plans, F.lit(-1)))
    return with_cheaper_plan.select(
        *lines.columns,
        F.col("step.plan_id").alias("cheaper_plan_id"),
        F.col("step.monthly_rental").alias("cheaper_rental"),
        (F.col("step.monthly_rental") - F.col("billed_amount"))
        .cast(TOTAL)
        .alias("amount_impact"),
    )


class PlanRing:
    """A circular index of plans, used to look up an alternate plan by offset with a join."""

    def __init__(self, plans: DataFrame):
        rate_sum = F.col("per_min_rate") + F.col("per_gb_rate") + F.col("per_sms_rate")
        plan_rates = deduplicate_plans(plans, rate_sum.alias("rate_sum"))
        self.seats = assign_surrogate_keys(plan_rates, "seat", ["plan_id"], after=-1)
        self.size = self.seats.count()

    def with_other_plan(self, df: DataFrame, offset: Column) -> DataFrame:
        """Add `other_plan_id`, at `offset` from the row's plan, and both plans' rate sums."""
        other_plans = self.seats.toDF(
            *[f"other_{column}" for column in self.seats.columns]
        )
        other_index = F.try_mod(F.col("seat") + offset, F.lit(self.size))
        indexed = join_dimension(df, self.seats, "plan_id", "left").withColumn(
            "other_seat", other_index
        )
        return join_dimension(indexed, other_plans, "other_seat", "left").drop(
            "seat", "other_seat"
        )


def rate_factor() -> Column:
    """Return the charge multiplier for the alternate plan, or 1 if `rate_sum` is zero."""
    return F.nvl(ratio(F.col("other_rate_sum"), F.col("rate_sum")), F.lit(1.0))


def alternate_plan_factors(plans: DataFrame) -> DataFrame:
    """Return the `rate_factor` for misrating each plan's usage under every other plan."""
    ring = PlanRing(plans)
    offsets = F.explode(F.sequence(F.lit(0), F.lit(ring.size - 1))).alias("steps")
    plan_offsets = ring.seats.select("plan_id", offsets).where(F.col("steps") > 0)
    return ring.with_other_plan(plan_offsets, F.col("steps")).select(
        "plan_id", "other_plan_id", rate_factor().alias("rate_factor")
    )
