"""Tests comparing sketches, samples and unsupervised models with exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    collect_by_key,
    run_sql_definition,
    make_df,
    collect_dicts,
    run_sql,
)
from tollgauge.models import segments
from tollgauge.operators import sketches
from tollgauge.plans import leakage, reports


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_distinct_customers_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = run_sql_definition(data_dir, "exact_active_customers")
    exact_by_key = {
        (exact_row["plan_id"], exact_row["m"]): exact_row for exact_row in exact_rows
    }
    estimates = collect_dicts(reports.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        expected = exact_by_key[row["plan_id"], row["m"]]
        assert row["event_count"] == expected["event_count"]
        for column in ("month_customers", "quarter_customers"):
            assert abs(row[column] - expected[column]) <= 0.03 * expected[column]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = run_sql_definition(data_dir, "sorted_event_charges")
    charges_by_group = {
        (group["m"], group["event_type"]): group["charges"] for group in exact_rows
    }
    estimates = collect_dicts(reports.approx_spend_percentiles(spark, data_dir))
    assert len(estimates) == len(charges_by_group)
    for row in estimates:
        charges = charges_by_group[row["m"], row["event_type"]]
        group_size = len(charges)
        assert row["event_count"] == group_size
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, charge in enumerate(charges, 1)
                if charge == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile / 100 * group_size) for rank in ranks)
                <= 0.001 * group_size + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, row_id = 600_000, F.col("id")
    account_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 990 == 1, -2)
        .when(row_id % 2_100 == 2, -3)
        .otherwise(row_id)
    )
    usage_df = spark.range(num_rows, numPartitions=9).select(
        account_id.cast("string").alias("customer_id")
    )
    heavy_hitters = collect_by_key(
        sketches.heavy_hitter_accounts(usage_df), "customer_id"
    )
    assert set(heavy_hitters) == {"-1", "-2"}
    for key, expected_count in (("-1", num_rows / 3), ("-2", num_rows / 990)):
        assert (
            abs(heavy_hitters[key]["estimated_events"] - expected_count)
            <= 0.00025 * num_rows
        )
        assert (
            heavy_hitters[key]["estimated_share"]
            == heavy_hitters[key]["estimated_events"] / num_rows
        )


def test_heavy_hitters_count_all_rows_with_non_null_customer_id(spark, awkward_dir):
    events = run_sql(awkward_dir, "FROM fact_usage WHERE customer_id IS NOT NULL")
    heavy_hitters = collect_dicts(reports.heavy_usage_accounts(spark, awkward_dir))
    counts = {row["customer_id"]: row["estimated_events"] for row in heavy_hitters}
    assert counts == Counter(event["customer_id"] for event in events)


def get_exact_totals(data_dir):
    return next(
        row
        for row in run_sql_definition(data_dir, "leakage_rollup")
        if row["grain"] == "TOTAL"
    )


def test_usage_segments_form_compact_clusters(spark, medium_dir):
    rows = collect_dicts(reports.usage_segments(spark, medium_dir))
    features = np.array(
        [(np.log(r["event_count"]), r["voice_share"], r["data_share"]) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.97
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("event_counts", [[], [3, 3, 3], [3, 3, 9]])
def test_usage_segments_handle_fewer_distinct_profiles_than_clusters(
    spark, event_counts
):
    schema = {"customer_id": "string", "event_count": "bigint"}
    profiles_df = make_df(
        spark, schema, [dict(zip(schema, ("a", n))) for n in event_counts]
    )
    profiles_df = profiles_df.withColumns(
        {"voice_share": F.lit(0.1), "data_share": F.lit(0.0)}
    )
    rows = collect_dicts(segments.usage_segments(profiles_df))
    assert len({row["cluster_id"] for row in rows}) == len(set(event_counts))


def test_every_billed_month_has_outlier_score(spark, as_if_huge, awkward_dir):
    scored_rows = collect_dicts(leakage.bill_outlier_scores(spark, awkward_dir))
    assert_matches_definition(scored_rows, awkward_dir, "billed_months")
    assert all(
        (row["outlier_score"] > 0) == (row["main_signal"] is not None)
        for row in scored_rows
    )
