"""Tests for reports against small, hand-calculated examples."""

import hashlib
from datetime import date

import pytest

from tests.support import collect_dicts, write_inputs
from tollgauge.plans import leakage, merges, pricing, quality, reports

JAN, FEB, MAR = MONTHS = [date(2023, month, 1) for month in (1, 2, 3)]
CALENDAR = [
    {"date_key": key, "date": day, "month_start": day} for key, day in enumerate(MONTHS)
]
PLAN_DEFAULTS = {"plan_type": "PRE", "per_gb_rate": 0, "per_sms_rate": 0}
PLANS = [
    {
        "plan_key": 1,
        "plan_id": "S",
        "monthly_rental": 10,
        "per_min_rate": 1,
        **PLAN_DEFAULTS,
    },
    {
        "plan_key": 2,
        "plan_id": "L",
        "monthly_rental": 30,
        "per_min_rate": "0.5",
        **PLAN_DEFAULTS,
    },
]
BILL_LINE_COLUMNS = "bill_id customer_id bill_month billed_amount"


def rows(columns, *values, **common_fields):
    return [dict(zip(columns.split(), row)) | common_fields for row in values]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, columns, **tables):
        data_dir = write_inputs(
            tmp_path, {"dim_date": CALENDAR, "dim_plan": PLANS, **tables}
        )
        result_rows = collect_dicts(job(spark, data_dir).select(columns.split()))
        return {tuple(row.values()) for row in result_rows}

    return run_job


def test_leakage_is_recovered_only_by_later_unexplained_overbilling(run):
    billed = {
        "late": (60, 130),
        "logged": (60, 130),
        "altered": (60, 130),
        "small": (60, 103),
    }
    billed["early"] = (130, 60)
    charges = [
        (name, *pair)
        for name, amounts in billed.items()
        for pair in zip(MONTHS, amounts)
    ]
    records = [(row_id, *charge) for row_id, charge in enumerate(charges)]
    lines = rows(BILL_LINE_COLUMNS, *records, charge_type="USAGE")
    for line in lines:
        hash_input = "{customer_id}|{bill_month}|USAGE|nan|{billed_amount}.0".format(
            **line
        )
        line["bill_line_hash"] = hashlib.sha1(hash_input.encode()).hexdigest()
    lines[5]["bill_line_hash"] = "that of another amount"
    recovery = run(
        leakage.leakage_recovery,
        "customer_id recovered_amt outstanding_amt",
        fact_usage=rows(
            "usage_id customer_id usage_date", *records, expected_charge=100
        ),
        fact_billing=lines,
        anomaly_ledger=rows(
            "customer_id bill_month anomaly_type", ("logged", FEB, "RATING_ERROR")
        ),
    )
    unrecovered = {(name, 0, 40) for name in ("logged", "altered", "early")}
    assert recovery == {("late", 30, 10), ("small", 3, 37), *unrecovered}


def test_ledger_audit_reports_each_finding_type(run):
    entries = [
        (1, 1, "A", 5),
        (2, 1, "A", 5),
        (3, 9, "A", 5),
        (4, 1, "B", 6),
        (5, 1, "A", None),
    ]
    columns = "ledger_id bill_id customer_id amount_impact"
    assert run(
        quality.ledger_audit,
        "ledger_id finding",
        fact_billing=rows(BILL_LINE_COLUMNS, (1, "A", JAN, 5)),
        anomaly_ledger=rows(
            columns, *entries, bill_month=JAN, anomaly_type="RATING_ERROR"
        ),
    ) == {(2, "REPEATED"), (3, "UNKNOWN_LINE"), (4, "WRONG_LINE"), (5, "INCOMPLETE")}


def test_customer_dimension_audit_reports_each_finding_type(run):
    customers = rows(
        "customer_key customer_id base_plan_id signup_date tenure_months churn_date",
        (1, "sound", "S", JAN, 6),
        (2, "twice", "s", JAN, 6),
        (3, "twice", "S", JAN, 5),
        (4, None, "S", None, 6),
        (5, "backwards", "S", FEB, -1, JAN),
        churn_flag=False,
    )
    findings = run(
        quality.customer_dimension_audit, "customer_key finding", dim_customer=customers
    )
    assert findings == {
        *[
            (2, "REPEATED_ID"),
            (2, "UNKNOWN_PLAN"),
            (3, "REPEATED_ID"),
            (3, "WRONG_TENURE"),
        ],
        *[(4, "MISSING_ID"), (4, "MISSING_SIGNUP")],
        *[(5, "CHURN_BEFORE_SIGNUP"), (5, "CHURN_FLAG_MISMATCH")],
    }


def test_orphan_id_suggestion_requires_unique_match(run):
    events = [(" a", 2), (" a", 3), ("BB ", 7), ("A", 1), (None, 1)]
    assert run(
        quality.orphan_id_suggestions,
        "orphan_id row_count amount suggested_id",
        dim_customer=rows("customer_id", ["A"], ["bB"], ["Bb"]),
        fact_usage=rows("customer_id expected_charge", *events, plan_id="S"),
        fact_billing=rows(BILL_LINE_COLUMNS, (1, "A", JAN, 4), plan_id="l"),
    ) == {(" a", 2, 5, "A"), ("BB ", 1, 7, None), ("l", 1, 4, "L")}


def test_plan_mix_forecast_applies_monthly_upgrade_rate(run):
    lines = [(name, *pair) for name in ("SSL", "LLL") for pair in zip(MONTHS, name)]
    records = [
        (bill_id, *line) for bill_id, line in enumerate([*lines, ("new", MAR, "S")])
    ]
    rentals = rows(
        "bill_id customer_id bill_month plan_id", *records, charge_type="RENTAL"
    )
    forecast = run(
        pricing.plan_mix_forecast,
        "months_ahead plan_id expected_customers expected_rental",
        fact_billing=rentals,
    )
    assert {
        (1, "S", 0.5, 5),
        (1, "L", 2.5, 75),
        (2, "S", 0.25, 2.5),
        (2, None, 0, 0),
    } < forecast


def test_recommends_larger_plan_above_break_even_usage(run):
    minutes = [(1, "light", 10), (2, "even", 40), (3, "heavy", 100)]
    assert run(
        pricing.best_plan_advice,
        "customer_key current_cost best_plan_id saving",
        dim_customer=rows(
            "customer_key customer_id", *minutes, base_plan_id="S", churn_flag=False
        ),
        fact_usage=rows(
            "usage_id customer_id units", *minutes, usage_date=JAN, event_type="VOICE"
        ),
    ) == {(1, 20, "S", 0), (2, 50, "S", 0), (3, 110, "L", 30)}


def test_revenue_bridge_splits_monthly_change_into_four_components(run):
    january = [(1, "grows", JAN, 10), (2, "shrinks", JAN, 20), (3, "leaves", JAN, 40)]
    february = [(4, "grows", FEB, 11), (5, "shrinks", FEB, 18), (6, "joins", FEB, 8)]
    assert run(
        reports.revenue_bridge,
        "m opening_amt gained_amt grown_amt shrunk_amt lost_amt closing_amt",
        fact_billing=rows(BILL_LINE_COLUMNS, *january, *february),
    ) == {(FEB, 70, 8, 1, -2, -40, 37), (MAR, 37, 0, 0, 0, -37, 0)}


def test_cohort_retention_tracks_churn_and_cumulative_revenue(run):
    members = [(1, "stays", None), (2, "leaves", "2023-03-31")]
    assert run(
        reports.signup_cohort_retention,
        "cohort_month age_months retained retention_rate cumulative_revenue",
        dim_customer=rows(
            "customer_key customer_id churn_date", *members, signup_date=FEB
        ),
        fact_billing=rows(
            BILL_LINE_COLUMNS,
            (1, "stays", JAN, 1),
            (2, "stays", FEB, 10),
            (3, "leaves", MAR, 5),
        ),
    ) == {(FEB, 0, 2, 1, 10), (FEB, 1, 1, 0.5, 15)}


def test_customer_history_adds_version_only_when_attributes_change(run):
    feed = rows(
        "record_id region updated_at",
        (1, " NORTH", "2023-06-01"),
        (2, "west", "2023-06-02"),
        (3, "south", "2023-06-02"),
        (4, "east", None),
        (5, "north", "2023-06-03"),
        customer_id="C",
    )
    customers = rows("customer_key region", (1, "old"), (2, "north"), customer_id="C")
    columns = "version_no region is_current valid_from valid_to"
    versions = run(
        merges.customer_history, columns, dim_customer=customers, customer_feed=feed
    )
    assert {(*row[:3], *[ts and ts.day for ts in row[3:]]) for row in versions} == {
        (1, "North", False, None, 2),
        (2, "South", False, 2, 3),
        (3, "North", True, 3, None),
    }


def test_bill_line_is_reported_once_per_fan_out_join(run):
    tables = {
        "dim_customer": rows(
            "customer_key customer_id", *enumerate([*"AAAB", None, None])
        ),
        "dim_date": [
            *CALENDAR,
            {"date_key": 9, "date": "2023-01-02", "month_start": JAN},
        ],
        "fact_billing": rows(
            BILL_LINE_COLUMNS,
            (1, "A", JAN, 10),
            (2, "B", FEB, 10),
            (3, None, JAN, None),
        ),
    }
    assert run(
        quality.fanned_out_bill_lines, "bill_id joined_on excess_amt", **tables
    ) == {
        (1, "customer_id", 20),
        (1, "month_start", 10),
        (3, "month_start", None),
    }
