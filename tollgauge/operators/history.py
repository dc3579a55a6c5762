"""SCD Type 2 customer history, preserving the versions the current-state dimension overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.operators.customers import current_customers, with_customer_state
from tollgauge.operators.joins import salted_join
from tollgauge.operators.ordering import assign_surrogate_keys, with_previous_row
from tollgauge.operators.rowsets import latest_per_key, union_all
from tollgauge.operators.staging import stage_table
from tollgauge.sources.storage import checkpoint

TRACKED_COLUMNS = ["region", "segment", "base_plan_id", "churn_date"]


def build_customer_scd2(customers: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Build one row per change in a customer's tracked columns, with its validity interval.

    The dimension row is the first version and has a null `valid_from`. Feed records without a
    timestamp are ignored, and ties resolve to the last record delivered. Versions are numbered
    and linked by a global ranking to avoid shuffling all of a customer's records into one task.
    """
    version_keys = ["customer_id", "updated_at"]
    deduplicated = latest_per_key(
        change_feed.dropna(subset=version_keys).drop("agent_note"),
        version_keys,
        ["record_id"],
    )
    updates = with_customer_state(deduplicated).select(*version_keys, *TRACKED_COLUMNS)
    states = stage_table(
        "dim_customer",
        union_all([updates, current_customers(customers, *TRACKED_COLUMNS)]),
    )
    with_previous = with_previous_row(
        checkpoint(states), "customer_id", ["updated_at"], TRACKED_COLUMNS
    )
    changes = with_previous.where(
        ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    ).drop("previous")

    updated_at_utc = F.concat(F.col("updated_at").cast("string"), F.lit("Z")).cast(
        "timestamp"
    )
    ranked = assign_surrogate_keys(changes, "place", version_keys).withColumn(
        "valid_from", updated_at_utc
    )
    first_ranks = ranked.groupBy("customer_id").agg(F.min("place").alias("first_place"))
    end_times = ranked.select("customer_id", F.col("place") - 1, "valid_from").toDF(
        "customer_id", "place", "valid_to"
    )
    return (
        salted_join(ranked, first_ranks, "customer_id")
        .join(end_times, ["customer_id", "place"], "left")
        .select(
            "customer_id",
            (F.col("place") - F.col("first_place") + 1).alias("version_no"),
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
