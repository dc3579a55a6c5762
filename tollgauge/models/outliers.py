"""Unsupervised outlier scoring for bills.

A customer-month's score is the sum of its features' negative log tail probabilities, where the
tail probability is the fraction of all customer-months that deviate at least as far in the same
direction. Most features are exactly zero on a correct bill, which leaves no variance for a
z-score, so the probabilities are estimated from small histograms instead.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.labels import RENTAL, USAGE, has_charge_type
from tollgauge.functions.money import ratio, total, total_if
from tollgauge.operators.billing import CUSTOMER_MONTH, monthly_usage
from tollgauge.operators.catalogue import deduplicate_plans
from tollgauge.operators.customers import current_customers, is_active_in
from tollgauge.operators.joins import join_dimension
from tollgauge.sources.storage import checkpoint

OUTLIER_FEATURES = [
    "usage_gap",
    "rental_off_list",
    "rental_lines",
    "other_charges",
    "altered_lines",
    "outside_contract",
    "change_from_usual",
]


def _relative_difference(difference: Column, scale: Column) -> Column:
    return ratio(difference, F.greatest(F.abs(scale), F.lit(1)))


def bill_features(
    usage: DataFrame, billing: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute `OUTLIER_FEATURES` for every billed customer-month, normalized for account size."""
    amount = F.col("billed_amount")
    is_rental = has_charge_type(RENTAL)
    lines = billing.dropna(subset=["customer_id", "bill_month"])
    bills = (
        join_dimension(
            lines, deduplicate_plans(plans, "monthly_rental"), "plan_id", "left"
        )
        .groupBy("customer_id", truncate_to_month("bill_month").alias("m"))
        .agg(
            total(amount).alias("billed_amt"),
            total_if(has_charge_type(USAGE), amount).alias("usage_amt"),
            total_if(is_rental, amount).alias("rental_amt"),
            total_if(is_rental, F.col("monthly_rental")).alias("list_amt"),
            F.count_if(is_rental).alias("rentals"),
            F.count_if(F.col("bill_line_hash") != bill_line_hash()).alias("altered"),
        )
        .join(monthly_usage(usage), CUSTOMER_MONTH, "left")
        .join(
            current_customers(customers, "signup_date", "churn_date"),
            "customer_id",
            "left",
        )
    )
    billed = F.col("billed_amt")
    expected = F.zeroifnull("expected_amt")
    median_bill = F.median(billed).over(Window.partitionBy("customer_id"))
    features = {
        "usage_gap": _relative_difference(F.col("usage_amt") - expected, expected),
        "rental_off_list": _relative_difference(
            F.col("rental_amt") - F.col("list_amt"), F.col("list_amt")
        ),
        "rental_lines": F.col("rentals") - 1,
        "other_charges": _relative_difference(
            billed - F.col("usage_amt") - F.col("rental_amt"), median_bill
        ),
        "altered_lines": F.col("altered"),
        "outside_contract": ~is_active_in(F.col("m")).eqNullSafe(True),
        "change_from_usual": _relative_difference(billed - median_bill, median_bill),
    }
    feature_cols = [
        features[name].cast("double").alias(name) for name in OUTLIER_FEATURES
    ]
    return bills.select(*CUSTOMER_MONTH, billed, *feature_cols)


def _log_bin(feature: str) -> Column:
    """Return a signed log2 bin index. Bin widths double, so there are at most about 150 bins."""
    return (F.signum(feature) * F.floor(F.log2(1 + 8 * F.abs(feature)))).cast("int")


def _rarity_score(feature: str, counts: dict[int, int]) -> Column:
    """Return the negative log of a value's one-sided tail probability, or 0 for the zero bin."""
    total_count = sum(counts.values())
    map_entries = []
    for bin_index in filter(None, counts):
        tail_count = sum(
            count for other_bin, count in counts.items() if other_bin / bin_index >= 1
        )
        map_entries += [F.lit(bin_index), F.lit(math.log(total_count / tail_count))]
    score_by_bin = F.create_map(F.lit(0), F.lit(0.0), *map_entries)
    return score_by_bin[_log_bin(feature)]


def outlier_scores(features: DataFrame) -> DataFrame:
    """Add `outlier_score` (0 for a normal bill) and `main_signal`, its top contributing feature."""
    features = checkpoint(features)
    bins = features.select([_log_bin(name).alias(name) for name in OUTLIER_FEATURES])
    histograms = {name: {} for name in OUTLIER_FEATURES}
    bin_counts = (
        bins.unpivot([], OUTLIER_FEATURES, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    for name, bin_index, count in bin_counts.collect():
        histograms[name][bin_index] = count
    rarity_scores = {
        name: _rarity_score(name, counts) for name, counts in histograms.items()
    }
    top_feature = F.greatest(
        *[
            F.struct(score.alias("rarity"), F.lit(name).alias("signal"))
            for name, score in rarity_scores.items()
        ]
    )
    return features.withColumns(
        {
            "outlier_score": reduce(add, rarity_scores.values()),
            "main_signal": F.when(top_feature.rarity > 0, top_feature.signal),
        }
    )
