"""Approximate dashboard metrics from mergeable sketches: one scan each, no shuffle by customer."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.labels import normalise_label
from tollgauge.operators.joins import join_dimension

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 5_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The count error of a frequent-items sketch with k entries is at most this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def approx_active_customers(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Estimate distinct customers per plan, monthly and over a trailing three-month window."""
    valid_usage = usage.dropna(subset=["customer_id", "usage_date"])
    events = join_dimension(
        valid_usage, plans.select("plan_id"), "plan_id", "left_semi"
    )
    monthly_sketches = events.groupBy(
        "plan_id", truncate_to_month("usage_date").alias("m")
    ).agg(
        F.count("*").alias("event_count"),
        # Hash the id first because the HLL sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_PRECISION).alias("sketch"),
    )
    month_index = F.year("m") * 12 + F.month("m")
    window = Window.partitionBy("plan_id").orderBy(month_index).rangeBetween(-2, 0)
    return monthly_sketches.select(
        "plan_id",
        "m",
        "event_count",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "quarter_customers"
        ),
    )


def approx_spend_percentiles(usage: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 event charges per month and event type."""
    grouped = usage.dropna(subset=["usage_date", "expected_charge"]).groupBy(
        truncate_to_month("usage_date").alias("m"),
        normalise_label("event_type").alias("event_type"),
    )
    quantiles = list(_PERCENTILES.values())
    aggregated = grouped.agg(
        F.count("*").alias("event_count"),
        F.percentile_approx("expected_charge", quantiles, _PERCENTILE_ACCURACY).alias(
            "charges"
        ),
    )
    percentile_cols = {
        name: F.col("charges")[index] for index, name in enumerate(_PERCENTILES)
    }
    return aggregated.withColumns(percentile_cols).drop("charges")


def heavy_hitter_accounts(usage: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the customer ids whose estimated share of all events exceeds `min_share`.

    The estimation error is at most `min_share / 4`, so every id above `min_share` is returned and
    none below `min_share / 2` is. The per-task sketches are merged in two stages.
    """
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    sketches = (
        usage.dropna(subset="customer_id")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(customer_id, {max_items})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("events").alias("events"),
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    estimates = merged.select(
        "events", F.expr(f"inline(approx_top_k_estimate(sketch, {max_items}))")
    )
    shares = estimates.select(
        F.col("item").alias("customer_id"),
        F.col("count").alias("estimated_events"),
        (F.col("count") / F.col("events")).alias("estimated_share"),
    )
    return shares.where(F.col("estimated_share") > min_share)
