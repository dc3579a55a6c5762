"""Tests for fault injection, verified row by row against plain Python calculations."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    collect_dicts,
    run_sql,
    write_inputs,
)
from tollgauge.operators import faults as planting
from tollgauge.operators.faults import DOWNGRADE, RATING_ERROR
from tollgauge.operators.reconciliation import DUPLICATE, UNBILLED
from tollgauge.plans import audits, faults, quality
from tollgauge.sources import schemas
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import CONTROL_TESTS, Warehouse


@pytest.fixture(scope="module")
def lines(awkward_dir):
    return {line["bill_id"]: line for line in run_sql(awkward_dir, "FROM fact_billing")}


@pytest.fixture(scope="module")
def plans(awkward_dir):
    return {
        plan["plan_id"]: plan
        for plan in run_sql_definition(awkward_dir, "current_plans")
    }


def get_ids_by_charge_type(lines, charge_type):
    charge_types = {
        key: (line["charge_type"] or "").strip(" ").upper()
        for key, line in lines.items()
    }
    return {key for key, line_type in charge_types.items() if line_type == charge_type}


def total(rows, column):
    return sum(row[column] or 0 for row in rows)


def read_reconciled_output(spark, out_dir, name, lines):
    """Read the output bills and ledger, asserting that ledger impact equals the change in total billed."""
    warehouse = Warehouse(spark, str(out_dir))
    layer = f"{CONTROL_TESTS}/{name}"
    bills = collect_by_key(warehouse.read(layer, "fact_billing"), "bill_id")
    ledger = collect_by_key(warehouse.read(layer, "anomaly_ledger"), "ledger_id")
    assert sorted(ledger) == list(range(1, len(ledger) + 1))
    assert list(ledger[1]) == list(schemas.LEDGER)
    billed_delta = total(bills.values(), "billed_amount") - total(
        lines.values(), "billed_amount"
    )
    assert billed_delta == total(ledger.values(), "amount_impact")
    return bills, list(ledger.values())


def get_sampled_half(outcomes, lines):
    assert set(outcomes) == get_ids_by_charge_type(lines, "USAGE")
    sampled_ids = sorted(key for key, outcome in outcomes.items() if outcome["picked"])
    assert len(sampled_ids) == len(outcomes) // 2
    return sampled_ids


def test_audit_sample_returns_complete_usage_lines(spark, awkward_dir, lines):
    sample = collect_by_key(audits.audit_sample(spark, awkward_dir), "bill_id")
    candidate_ids = get_ids_by_charge_type(lines, "USAGE")
    assert len(sample) == len(candidate_ids) * 15 // 1000
    assert all(
        key in candidate_ids and line == lines[key] for key, line in sample.items()
    )


def test_injects_duplicates(spark, as_if_huge, awkward_dir, tmp_path, lines):
    result_df = faults.plant_duplicates(spark, awkward_dir, str(tmp_path), rate=0.5)
    outcomes = collect_by_key(result_df, "bill_id")
    bills, ledger = read_reconciled_output(spark, tmp_path, "duplicates", lines)
    copy_ids = {
        key: new_id
        for new_id, key in enumerate(get_sampled_half(outcomes, lines), max(lines) + 1)
    }
    assert bills == lines | {
        new_id: lines[key] | {"bill_id": new_id} for key, new_id in copy_ids.items()
    }
    assert all(
        outcome["copy_bill_id"] == copy_ids.get(key)
        for key, outcome in outcomes.items()
    )
    assert sorted(entry["bill_id"] for entry in ledger) == list(copy_ids)
    assert total(outcomes.values(), "amount_impact") == total(ledger, "amount_impact")


@pytest.mark.parametrize("fraction", [1, 0.5])
def test_injects_unbilled_usage(spark, awkward_dir, tmp_path, lines, fraction):
    result_df = faults.plant_unbilled(
        spark, awkward_dir, str(tmp_path), rate=0.5, fraction=fraction
    )
    outcomes = collect_by_key(result_df, "bill_id")
    bills, ledger = read_reconciled_output(spark, tmp_path, "unbilled", lines)
    reduced_amounts = {
        key: round(
            Fraction(lines[key]["billed_amount"] or 0) * Fraction(1 - fraction), 2
        )
        for key in get_sampled_half(outcomes, lines)
    }
    assert bills == lines | {
        key: lines[key] | {"billed_amount": reduced_amounts[key]}
        for key in reduced_amounts
    }
    assert all(
        row["new_amount"] == bills[key]["billed_amount"]
        for key, row in outcomes.items()
    )
    assert sorted(entry["bill_id"] for entry in ledger) == list(reduced_amounts)


def test_injects_rating_errors(spark, as_if_huge, awkward_dir, tmp_path, lines, plans):
    result_df = faults.plant_rating_errors(spark, awkward_dir, str(tmp_path), rate=0.5)
    outcomes = collect_by_key(result_df, "bill_id")
    bills, ledger = read_reconciled_output(spark, tmp_path, "rating_errors", lines)
    rates = {
        key: Fraction(plan["per_min_rate"] + plan["per_gb_rate"] + plan["per_sms_rate"])
        for key, plan in plans.items()
    }
    rescaled_lines = {}
    for key in get_sampled_half(outcomes, lines):
        plan_id, rated_plan_id, amount = (
            outcomes[key][c] for c in ("plan_id", "rated_plan_id", "old_amount")
        )
        if plan_id in plans and amount is not None:
            assert rated_plan_id != plan_id
            factor = rates[rated_plan_id] / rates[plan_id] if rates[plan_id] else 1
            rescaled_lines[key] = lines[key] | {
                "billed_amount": round(Fraction(amount) * factor, 2)
            }
    assert bills == lines | rescaled_lines
    assert {key for key, row in outcomes.items() if row["rated_plan_id"]} == set(
        rescaled_lines
    )
    assert {outcomes[key]["rated_plan_id"] for key in rescaled_lines} == set(plans)
    assert sorted(entry["bill_id"] for entry in ledger) == list(rescaled_lines)
    assert all(
        outcomes[entry["bill_id"]]["rated_plan_id"] in entry["detail"]
        for entry in ledger
    )


def test_rating_errors_skip_lines_that_would_overflow(spark, tmp_path):
    rates = [{"plan_key": n, "plan_id": f"P{n}", "per_min_rate": n} for n in (1, 2)]
    amounts = enumerate(["4999999999.99", "5000000000.00"])
    tables = {
        "dim_plan": [plan | {"per_gb_rate": 0, "per_sms_rate": 0} for plan in rates],
        "fact_billing": [
            {
                "bill_id": n,
                "plan_id": "P1",
                "charge_type": "USAGE",
                "billed_amount": amount,
            }
            for n, amount in amounts
        ],
    }
    faults.plant_rating_errors(
        spark, write_inputs(tmp_path, tables), str(tmp_path), rate=1
    )
    output_tables = Inputs(spark, f"{tmp_path}/{CONTROL_TESTS}/rating_errors")
    billed_amounts = {
        row["bill_id"]: str(row["billed_amount"])
        for row in collect_dicts(output_tables.billing)
    }
    assert billed_amounts == {0: "9999999999.98", 1: "5000000000.00"}
    assert list(collect_by_key(output_tables.ledger, "bill_id")) == [0]


def test_single_plan_produces_no_rating_errors(spark, awkward_dir, plans):
    single_plan_df = make_df(spark, schemas.PLAN, [plans["PRE_S"]])
    result = planting.plant_rating_errors(
        Inputs(spark, awkward_dir).billing, single_plan_df, rate=1
    )
    assert collect_dicts(result.entries) == []


def find_cheaper_plans(line, plans):
    plan_type = plans.get(line["plan_id"], {}).get("plan_type")
    if plan_type is None or line["billed_amount"] is None:
        return []
    return [
        (plan["monthly_rental"], plan["plan_key"], plan["plan_id"])
        for plan in plans.values()
        if plan["plan_type"] == plan_type
        and plan["monthly_rental"] < line["billed_amount"]
    ]


def test_injects_downgrades(spark, as_if_huge, awkward_dir, tmp_path, lines, plans):
    outcomes = collect_by_key(
        faults.plant_downgrades(spark, awkward_dir, str(tmp_path)), "bill_id"
    )
    bills, ledger = read_reconciled_output(spark, tmp_path, "downgrades", lines)
    churned_customers = run_sql(
        awkward_dir, "FROM dim_customer WHERE churn_flag AND customer_id IS NOT NULL"
    )
    churned_ids = {customer["customer_id"] for customer in churned_customers}
    rentals_by_customer = defaultdict(list)
    for key in get_ids_by_charge_type(lines, "RENTAL"):
        if lines[key]["customer_id"] in churned_ids and lines[key]["bill_month"]:
            rentals_by_customer[lines[key]["customer_id"]].append(lines[key])
    assert len(outcomes) == sum(map(len, rentals_by_customer.values()))

    downgraded_lines, draw_counts = {}, Counter()
    for rental_lines in rentals_by_customer.values():
        (lines_drawn,) = {
            outcomes[line["bill_id"]]["lines_drawn"] for line in rental_lines
        }
        draw_counts[lines_drawn] += 1
        rental_lines.sort(
            key=lambda line: (line["bill_month"], line["bill_id"]), reverse=True
        )
        for line in rental_lines[:lines_drawn]:
            if cheaper_plans := find_cheaper_plans(line, plans):
                rental, _, plan_id = max(cheaper_plans)
                downgraded_lines[line["bill_id"]] = line | {
                    "plan_id": plan_id,
                    "billed_amount": rental,
                }
    assert set(rentals_by_customer) == churned_ids and set(draw_counts) == {0, 1, 2}
    assert draw_counts[1] + draw_counts[2] == len(churned_ids) * 6 // 10
    assert bills == lines | downgraded_lines
    assert all(
        row["new_plan_id"] == bills[key]["plan_id"] for key, row in outcomes.items()
    )
    assert sorted(entry["bill_id"] for entry in ledger) == sorted(downgraded_lines)


def test_combined_faults_reconcile_and_are_deterministic(
    spark, awkward_dir, tmp_path, lines
):
    steps = collect_by_key(
        faults.plant_faults(spark, awkward_dir, str(tmp_path)), "anomaly_type"
    )
    bills, ledger = read_reconciled_output(spark, tmp_path, "all_faults", lines)
    running_total = total(lines.values(), "billed_amount")
    for anomaly_type, per_mille in {
        DUPLICATE: 15,
        UNBILLED: 20,
        RATING_ERROR: 10,
        DOWNGRADE: 600,
    }.items():
        step = steps[anomaly_type]
        assert step["picked"] == step["candidates"] * per_mille // 1000
        assert step["ledger_rows"] == sum(
            entry["anomaly_type"] == anomaly_type for entry in ledger
        )
        assert step["total_before"] == running_total
        running_total += step["amount_impact"]
        assert step["total_after"] == running_total
    assert steps[DUPLICATE]["candidates"] == len(get_ids_by_charge_type(lines, "USAGE"))
    assert steps[UNBILLED]["candidates"] == len(get_ids_by_charge_type(bills, "USAGE"))
    assert all(
        bills[key]["bill_line_hash"] == lines[key]["bill_line_hash"] for key in lines
    )

    faults.plant_faults(spark, awkward_dir, str(tmp_path))
    rerun_bills, rerun_ledger = read_reconciled_output(
        spark, tmp_path, "all_faults", lines
    )
    assert rerun_bills == bills
    assert_same_rows(rerun_ledger, ledger)


@pytest.mark.parametrize(
    "name", "duplicates unbilled rating_errors downgrades faults".split()
)
def test_fault_injection_output_is_valid_audit_input(spark, small_dir, tmp_path, name):
    getattr(faults, f"plant_{name}")(spark, small_dir, str(tmp_path))
    (out_dir,) = map(str, (tmp_path / CONTROL_TESTS).iterdir())
    for audit in (quality.ledger_audit, audits.duplicate_line_refunds):
        assert_same_rows(
            collect_dicts(audit(spark, out_dir)),
            run_sql_definition(out_dir, audit.__name__),
        )


def test_injection_on_affected_lines_matches_full_table_injection(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    bills_df = planting.plant_unbilled(
        planting.plant_duplicates(inputs.billing).billing
    ).billing
    bills_df = planting.plant_rating_errors(bills_df, inputs.plans).billing
    bills_df = planting.plant_downgrades(
        bills_df, inputs.customers, inputs.plans
    ).billing
    result = planting.plant_faults(inputs.billing, inputs.customers, inputs.plans)
    assert_same_rows(collect_dicts(result.billing), collect_dicts(bills_df))
