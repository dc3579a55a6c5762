"""Tests that joins, row numbering and sampling are exact and spread hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_dicts
from tollgauge.functions.draws import draw
from tollgauge.operators import sampling
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.ordering import assign_surrogate_keys, with_previous_row


def make_skewed_df(spark, hot_key, size=3_000):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("bigint")).otherwise(
        F.col("id") % 500
    )
    return spark.range(size, numPartitions=16).withColumn("key", key)


def largest_partition_share(df):
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [6, None])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how, hot_key):
    fact_df = make_skewed_df(spark, hot_key)
    dimension_df = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("row")
    )
    salted_df = join_dimension(fact_df, dimension_df, "key", how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(
        collect_dicts(salted_df), collect_dicts(fact_df.join(dimension_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [6, None])
def test_salting_spreads_identical_rows_across_partitions(spark, as_if_huge, hot_key):
    fact_df = make_skewed_df(spark, hot_key).drop("id")
    dimension_df = spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert largest_partition_share(fact_df.join(dimension_df, "key", "left")) > 0.45
    assert (
        largest_partition_share(join_dimension(fact_df, dimension_df, "key", "left"))
        < 0.36
    )


def simulate_shuffle_output_loss(spark):
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if status.numAvailableMapOutputs():
            status.removeMapOutput(0, block_manager_id)


def test_salted_join_is_deterministic_after_shuffle_output_loss(spark, as_if_huge):
    fact_df = make_skewed_df(spark, 6).repartition("id")
    joined_df = join_dimension(fact_df, spark.range(500).toDF("key"), "key")
    expected_rows = sorted(joined_df.collect())
    simulate_shuffle_output_loss(spark)
    assert sorted(joined_df.collect()) == expected_rows


def test_small_dimension_is_broadcast(spark):
    joined_df = join_dimension(
        make_skewed_df(spark, 6), spark.range(10).toDF("key"), "key"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_surrogate_keys_are_contiguous_and_ordered_across_partitions(spark, as_if_huge):
    df = make_skewed_df(spark, 6)
    keyed_rows = collect_dicts(
        assign_surrogate_keys(df, "number", ["key", F.desc("id")], after=2**40)
    )
    keyed_rows.sort(key=lambda row: (row["key"], -row["id"]))
    assert [row["number"] - 2**40 for row in keyed_rows] == list(range(1, 3_001))


def test_assign_surrogate_keys_handles_empty_input(spark):
    assert collect_dicts(assign_surrogate_keys(spark.range(0), "number", ["id"])) == []


def test_previous_row_matches_lag_when_hot_key_spans_range_partitions(
    spark, as_if_huge
):
    df = make_skewed_df(spark, 6).withColumn(
        "value", F.nullif(F.col("id") % 7, F.lit(0))
    )
    lag_col = F.lag(F.struct("id", "value")).over(
        Window.partitionBy("key").orderBy("id")
    )
    result_df = with_previous_row(df, "key", ["id"], ["id", "value"])
    assert sorted(result_df.collect()) == sorted(
        df.withColumn("previous", lag_col).collect()
    )


@pytest.mark.parametrize(
    ("candidates", "size"), [(0, 0), (10, 1), (1_000, 15), (1_999, 29)]
)
def test_sample_has_exact_size(spark, candidates, size):
    assert sampling.sample_exact(spark.range(candidates), "id", 0.015).count() == size


def test_sample_size_avoids_floating_point_error():
    assert [sampling.sample_size(100, rate) for rate in (0.29, 0.57, 0, 1)] == [
        29,
        57,
        0,
        100,
    ]
    with pytest.raises(ValueError, match="rate"):
        sampling.sample_size(100, 1.5)


def test_sample_depends_on_seed_but_not_row_order(spark):
    def get_sampled_ids(input_df, seed):
        return {
            row["id"]
            for row in collect_dicts(sampling.sample_exact(input_df, "id", 0.1, seed))
        }

    df = spark.range(2_000)
    assert get_sampled_ids(df, 1) == get_sampled_ids(
        df.orderBy(F.desc("id")).repartition(7), 1
    )
    assert get_sampled_ids(df, 1) != get_sampled_ids(df, 2)


def test_sampling_refines_oversized_bins_to_find_lowest_random_values(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_MAX_SORTED_ROWS", 1)
    df = spark.range(40_000)
    expected_df = df.orderBy(draw("id", 5, "sample")).limit(12_000)
    assert_same_rows(
        collect_dicts(sampling.sample_exact(df, "id", 0.3, seed=5)),
        collect_dicts(expected_df),
    )
