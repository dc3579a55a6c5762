"""Measure feature distribution drift from compact profiles of two tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.money import ratio, total_if
from tollgauge.models.classifier import ClassificationTask
from tollgauge.operators.rowsets import summary_rows, union_all
from tollgauge.sources.storage import checkpoint

_QUANTILES = 1_000
_ACCURACY = 4_000
_SIDES = ("baseline", "current")


def feature_profile(task: ClassificationTask, df: DataFrame) -> DataFrame:
    """Build a table's profile for `profile_drift`, small enough to store with a model.

    Each `feature` has a row with its non-null count in `values`. A numeric feature also has a row
    of `quantiles`, and a categorical feature has one row per `label`, with its `count`.
    """
    levels = ", ".join(str((index + 0.5) / _QUANTILES) for index in range(_QUANTILES))
    sketch = F.expr(f"percentile_approx(value, array({levels}), {_ACCURACY})").alias(
        "quantiles"
    )
    numeric_df = df.select(
        [F.col(name).cast("double") for name in task.numeric_features]
    )
    categorical_df = df.unpivot(
        [], list(task.text_features), "feature", "label"
    ).dropna()
    counts = (
        {"feature": F.lit(name), "values": F.count(name)} for name in task.features
    )
    return union_all(
        [
            summary_rows(df, counts),
            numeric_df.unpivot([], None, "feature", "value")
            .groupBy("feature")
            .agg(sketch),
            categorical_df.groupBy("feature", "label").count(),
        ]
    )


def profile_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two profiles, returning each feature's non-null counts and a `distance` in [0, 1].

    Categorical features use the exact total variation distance. Numeric features use the
    Kolmogorov-Smirnov distance, estimated to within 0.003 from quantile sketches. The distance is
    null if either side has no values.
    """
    sides = zip(_SIDES, (baseline, current))
    profiles = checkpoint(
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides)
    )
    counts = profiles.groupBy("feature").agg(
        *_sum_by_side(F.col("values"), "{}_values")
    )
    labels = (
        profiles.dropna(subset="label")
        .groupBy("feature", "label")
        .agg(*_sum_by_side(F.col("count")))
    )
    proportions = [ratio(F.col(side), F.col(f"{side}_values")) for side in _SIDES]
    total_variation = (F.sum(F.abs(proportions[0] - proportions[1])) / 2).alias(
        "distance"
    )
    tv_distances = (
        labels.join(counts, "feature").groupBy("feature").agg(total_variation)
    )
    drift = counts.join(
        tv_distances.unionByName(_ks_distances(profiles)), "feature", "left"
    )
    is_defined = F.least("baseline_values", "current_values") > 0
    return drift.withColumn(
        "distance", F.when(is_defined, F.least("distance", F.lit(1.0)))
    )


def feature_drift(
    task: ClassificationTask, baseline: DataFrame, current: DataFrame
) -> DataFrame:
    """Profile two feature tables and compare them with `profile_drift`."""
    return profile_drift(
        feature_profile(task, baseline), feature_profile(task, current)
    )


def _sum_by_side(count: Column, alias_template: str = "{}") -> list[Column]:
    sums = (total_if(F.col("side") == side, count, "bigint") for side in _SIDES)
    return [
        sum_col.alias(alias_template.format(side))
        for side, sum_col in zip(_SIDES, sums)
    ]


def _ks_distances(profiles: DataFrame) -> DataFrame:
    """Estimate KS distances from equal-sized quantile sketches, which keeps the window small."""
    points = profiles.select("feature", "side", F.explode("quantiles").alias("value"))
    counts = points.groupBy("feature", "value").agg(*_sum_by_side(F.lit(1)))
    window = Window.partitionBy("feature").orderBy("value")
    cumulative_diff = F.sum(F.col("baseline") - F.col("current")).over(window)
    cdf_gaps = counts.withColumn("gap", F.abs(cumulative_diff) / _QUANTILES)
    return cdf_gaps.groupBy("feature").agg(F.max("gap").alias("distance"))
