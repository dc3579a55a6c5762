"""Tests for the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    capture_executed_plans,
    get_physical_plan,
    collect_dicts,
    session_settings,
)
from tollgauge.operators import marts
from tollgauge.operators.joins import BucketedTable
from tollgauge.operators.rowsets import distinct_events
from tollgauge.plans import audits, churn, faults, leakage, pricing, quality, trends
from tollgauge.sources.inputs import Inputs


def get_scanned_columns(plan):
    schemas = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return sorted(re.sub(r"#\w+", "", columns) for columns in schemas)


def test_reconciliation_scans_each_fact_table_once_with_column_pruning(
    spark, small_dir
):
    assert get_scanned_columns(
        get_physical_plan(leakage.reconcile_usage_billing(spark, small_dir))
    ) == [
        "customer_id",
        "customer_id,bill_month,charge_type,plan_id,billed_amount,bill_line_hash",
        "customer_id,usage_date,plan_id,expected_charge",
        "date",
        "date",
        "plan_id",
        "plan_id",
    ]


def test_rolling_spend_join_and_window_share_partitioning(spark, as_if_huge, small_dir):
    plan = get_physical_plan(trends.rolling_usage_rows(spark, small_dir))
    assert plan.count("Exchange") == 3
    assert plan.count("Window ") == 1


def test_daily_usage_shuffles_events_once_for_aggregation_and_join(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        daily_usage_df = marts.daily_usage(
            marts.partition_charges_by_customer(inputs.usage), inputs.customers
        )
        assert get_physical_plan(daily_usage_df).count("Exchange") == 2


def test_skewed_customer_is_aggregated_before_repartitioning(spark, as_if_huge):
    usage_date_expr = "date_from_unix_date(int(id % 3)) AS usage_date"
    events_df = spark.range(3_000).selectExpr(
        "'fleet' AS customer_id", usage_date_expr, "1.50 AS expected_charge"
    )
    partitioned_df = marts.partition_charges_by_customer(events_df)
    assert [row.expected_charge for row in partitioned_df.collect()] == [1_500] * 3


def test_both_price_lists_are_broadcast_with_low_threshold(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = get_physical_plan(pricing.tariff_change_impact(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 2


def test_rank_limits_apply_before_shuffle(spark, small_dir):
    for df in (
        distinct_events(Inputs(spark, small_dir).usage, "customer_id"),
        trends.last_rental_lines(spark, small_dir),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(df)
        )


def test_single_key_lookup_reads_one_bucket(spark):
    bucketed_table = BucketedTable.of(
        spark.range(200).selectExpr("id", "-id AS value"), "id", 10
    )
    matched_df = bucketed_table.rows_for(spark.range(7, 8))
    assert collect_dicts(matched_df) == [{"id": 7, "value": -7}]
    assert re.search(
        r"PartitionFilters: \[.*key_bucket#\d+ = \d+", get_physical_plan(matched_df)
    )
    assert len(bucketed_table.rows.inputFiles()) == 21
    assert bucketed_table.rows_for(spark.range(500)).count() == 200


def test_exact_sample_plan_has_no_exchange_or_sort(spark, small_dir):
    assert not re.search(
        "Exchange|Sort", get_physical_plan(audits.audit_sample(spark, small_dir))
    )


def test_large_inputs_are_semi_joined_to_sample_before_reconciliation(
    spark, as_if_huge, small_dir
):
    plan = get_physical_plan(leakage.sampled_leakage_estimate(spark, small_dir))
    assert len(re.findall(r"Join \[customer_id#.*LeftSemi", plan)) == 2


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (quality.pre_load_gate, {"fact_usage": 1, "fact_billing": 1}),
        (churn.churn_features, {"fact_usage": 1, "fact_billing": 1}),
        (faults.plant_faults, {"fact_billing": 4}),
    ],
)
def test_fact_scan_counts_when_customers_exceed_broadcast_threshold(
    spark, large_dir, job, scans
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        plans = capture_executed_plans(spark, lambda: job(spark, large_dir))
    assert (
        Counter(re.findall(rf"FileScan.*{large_dir}/(fact_\w+)", "".join(plans)))
        == scans
    )
