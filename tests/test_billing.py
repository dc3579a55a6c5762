"""Tests for dimensions, rating and the bill run."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key, make_df, collect_dicts
from tollgauge.operators import bill_audits, catalogue, rating
from tollgauge.operators.reconciliation import CLEAN, reconcile
from tollgauge.plans import billing, dimensions
from tollgauge.sources import schemas
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import PREPARED, QA, REPAIRED, Warehouse


def test_date_dimension_covers_requested_period(spark, small_dir):
    dates_df = dimensions.build_date_dimension(
        spark, small_dir, start=date(2024, 2, 10), months=2
    )
    days = collect_by_key(dates_df, "date_key")
    assert (min(days), max(days), len(days)) == (20240201, 20240331, 60)
    assert (days[20240303]["day_of_week"], days[20240303]["is_weekend"]) == (6, True)


def get_rated_charges(spark, plans_df):
    cases = [("P", " voice"), ("P", "DATA"), ("P", None), ("unknown", "VOICE")]
    events = [
        {
            "usage_id": usage_id,
            "plan_id": plan_id,
            "event_type": event_type,
            "units": "0.250",
        }
        for usage_id, (plan_id, event_type) in enumerate(cases)
    ]
    rated_df = rating.rate_events(
        make_df(spark, schemas.USAGE, events), plans_df
    ).orderBy("usage_id")
    return [row["expected_charge"] for row in collect_dicts(rated_df)]


def test_missing_rate_defaults_to_zero_and_missing_plan_id_column_raises(spark):
    schema = {"PLAN_ID": "string", "per_min_rate": "double", "per_sms_rate": "double"}
    plans_df = make_df(spark, schema, [dict(zip(schema, ("P", 0.5, 2.0)))])
    assert get_rated_charges(spark, plans_df) == [
        Decimal("0.12"),
        0,
        Decimal("0.50"),
        None,
    ]
    with pytest.raises(ValueError, match="plan_id"):
        get_rated_charges(spark, plans_df.drop("PLAN_ID"))


def test_next_cheaper_plan_breaks_price_ties_by_highest_key(spark):
    plans = [
        {
            "plan_key": key,
            "plan_id": str(key),
            "plan_type": "T",
            "monthly_rental": price,
        }
        for key, price in enumerate([100, 100, 150, 300], 1)
    ]
    lines = [
        {"plan_id": "4", "billed_amount": amount}
        for amount in (301, 300, 150, 100, None)
    ]
    result_df = catalogue.with_next_cheaper_plan(
        make_df(spark, schemas.BILLING, lines), make_df(spark, schemas.PLAN, plans)
    )
    plan_by_amount = {
        row["billed_amount"]: row["cheaper_plan_id"] for row in collect_dicts(result_df)
    }
    assert plan_by_amount == {301: "4", 300: "3", 150: "2", 100: None, None: None}


def test_clean_bill_run_passes_controls(spark, awkward_dir):
    bills_df = billing.bill_run(spark, awkward_dir)
    reconciled_df = reconcile(Inputs(spark, awkward_dir).usage, bills_df).dropna(
        subset=["customer_id", "m"]
    )
    billable_rows = collect_dicts(reconciled_df.where(F.col("expected_amt") > 0))
    assert {(row["gap"], row["leakage_category"]) for row in billable_rows} == {
        (0, CLEAN)
    }
    assert collect_dicts(bill_audits.find_altered_lines(bills_df)) == []


def test_records_with_cast_errors_are_quarantined(spark, awkward_dir, tmp_path):
    billing.conform_usage_feed(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))

    def get_cast_errors(layer, table):
        return {
            row["cast_error"] for row in collect_dicts(warehouse.read(layer, table))
        }

    assert get_cast_errors(PREPARED, "conformed_usage") == {None}
    assert get_cast_errors(QA, "usage_cast_errors") == {"usage_date", "units"}


def test_bill_month_repair_changes_only_dates_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    billing.repair_bill_months(spark, awkward_dir, str(tmp_path))
    repaired_dir = str(tmp_path / REPAIRED)
    for table in ("fact_billing", "anomaly_ledger"):
        expected = [
            row | {"bill_month": row["bill_month"] and row["bill_month"].replace(day=1)}
            for row in collect_dicts(Inputs(spark, awkward_dir).read(table))
        ]
        assert_same_rows(
            collect_dicts(Inputs(spark, repaired_dir).read(table)), expected
        )
    assert collect_dicts(billing.repair_bill_months(spark, repaired_dir)) == []
