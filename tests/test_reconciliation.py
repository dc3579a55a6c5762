"""Tests for revenue leakage rules and trend windows against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_by_key, make_df, collect_dicts
from tollgauge.functions.money import TOTAL
from tollgauge.operators import leakage
from tollgauge.operators.reconciliation import (
    CLEAN,
    DUPLICATE,
    UNBILLED,
    VARIANCE,
    reconcile,
)
from tollgauge.sources import schemas

# Per customer: expected charge, usage lines as (amount, hash), gap, duplicate count and category.
CASES = {
    "exact": ("20", [("20", "a")], "0", 0, CLEAN),
    "upper bound": ("20", [("25", "a")], "5", 0, CLEAN),
    "lower bound": ("20", [("15", "a")], "-5", 0, CLEAN),
    "just over": ("20", [("25.01", "a")], "5.01", 0, VARIANCE),
    "just under": ("20", [("14.99", "a")], "-5.01", 0, UNBILLED),
    "small duplicate": ("1", [("1", "a"), ("1", "a")], "1", 1, DUPLICATE),
    "duplicate, then zeroed": ("20", [("20", "a"), ("0", "a")], "0", 1, CLEAN),
    "small leak": ("3", [("0", "a")], "-3", 0, CLEAN),
    "no usage line": ("20", [], None, None, VARIANCE),
    "missing hash": ("20", [("21", None)], "1", 1, DUPLICATE),
}
DAILY_CHARGE_SCHEMA = {
    "customer_key": "bigint",
    "usage_date": "date",
    "daily_charge": TOTAL,
}


@pytest.fixture(scope="module")
def facts(spark):
    usage_events, bill_lines = [], []
    for customer_id, (expected_charge, usage_lines, *_) in CASES.items():
        usage_events.append(
            {
                "customer_id": customer_id,
                "usage_date": "2022-03-31",
                "expected_charge": expected_charge,
            }
        )
        charges = [("RENTAL", "199", "r"), *[("USAGE", *line) for line in usage_lines]]
        columns = [
            "customer_id",
            "bill_month",
            "charge_type",
            "billed_amount",
            "bill_line_hash",
        ]
        bill_lines += [
            dict(zip(columns, (customer_id, "2022-03-01", *charge)))
            for charge in charges
        ]
    return make_df(spark, schemas.USAGE, usage_events), make_df(
        spark, schemas.BILLING, bill_lines
    )


def collect_reconciliation_results(reconciled_df):
    return {
        customer_id: (row["gap"], row["dup_lines"], row["leakage_category"])
        for customer_id, row in collect_by_key(reconciled_df, "customer_id").items()
    }


def test_first_matching_rule_determines_leakage_category(facts):
    assert collect_reconciliation_results(reconcile(*facts)) == {
        customer_id: (gap and Decimal(gap), duplicate_count, category)
        for customer_id, (_, _, gap, duplicate_count, category) in CASES.items()
    }


def test_including_all_charge_types_reports_rental_as_variance(facts):
    assert collect_reconciliation_results(reconcile(*facts, charge_types=None))[
        "exact"
    ] == (199, 0, VARIANCE)


def test_missing_as_zero_classifies_missing_bill_as_unbilled(facts):
    assert collect_reconciliation_results(reconcile(*facts, missing_as_zero=True))[
        "no usage line"
    ] == (-20, 0, UNBILLED)


def test_tolerance_boundary_is_exact(facts):
    assert (
        collect_reconciliation_results(reconcile(*facts, tolerance=5.01))["just under"][
            2
        ]
        == CLEAN
    )
    assert (
        collect_reconciliation_results(reconcile(*facts, tolerance=2.99))["small leak"][
            2
        ]
        == UNBILLED
    )


def compute_rolling_charges(spark, rolling_fn, charges_by_date):
    daily_df = make_df(
        spark,
        DAILY_CHARGE_SCHEMA,
        [
            dict(zip(DAILY_CHARGE_SCHEMA, (1, *item)))
            for item in charges_by_date.items()
        ],
    )
    return [
        row["rolling_90d_charge"]
        for row in collect_dicts(rolling_fn(daily_df).orderBy("usage_date"))
    ]


def test_carried_gaps_are_settled_when_total_exceeds_tolerance(spark):
    schema = {
        "customer_id": "string",
        "m": "date",
        "gap": TOTAL,
        "leakage_category": "string",
    }
    gaps = [(3, CLEAN), (2, CLEAN), (-90, UNBILLED), (1, CLEAN), (-4, CLEAN)]
    monthly_rows = [
        dict(zip(schema, ("a", date(2022, m, 1), *gap)))
        for m, gap in enumerate(gaps, 1)
    ]
    result_rows = collect_dicts(
        leakage.carry_gaps_forward(make_df(spark, schema, monthly_rows)).orderBy("m")
    )
    balances = [
        (row["carried_in"], row["adjustment_amt"], row["carried_out"])
        for row in result_rows
    ]
    assert balances == [(0, 0, 3), (3, 0, 5), (5, -6, 0), (0, 0, -4)]
