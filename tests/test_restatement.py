"""Tests that refreshes and corrections are idempotent and match a full rebuild."""

import pytest
from tests.support import collect_dicts, write_inputs
from tollgauge.plans import restatement
from tollgauge.plans.quality import validate_issued_bills
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import REPAIRED, Warehouse

USAGE_EVENT = {
    "usage_id": 1,
    "customer_id": "C",
    "usage_date": "2023-01-09",
    "expected_charge": 20,
}
BILL_LINE = {
    "bill_id": 7,
    "customer_id": "C",
    "bill_month": "2023-01-01",
    "charge_type": "USAGE",
}


def test_correction_bill_run_is_idempotent(spark, tmp_path):
    tables = {
        "dim_customer": [{"customer_key": 1, "customer_id": "C"}],
        "dim_date": [{"date": "2023-01-01", "month_start": "2023-01-01"}],
        "fact_usage": [
            USAGE_EVENT,
            USAGE_EVENT | {"usage_id": 2, "customer_id": "unknown"},
        ],
        "fact_billing": [BILL_LINE | {"billed_amount": 50}],
    }
    data_dir = write_inputs(tmp_path, tables)
    warehouse = Warehouse(spark)
    (credit,) = collect_dicts(
        restatement.correction_bill_run(spark, data_dir, warehouse.root)
    )
    assert (credit["bill_id"], credit["billed_amount"]) == (8, -30)
    (quarantined_row,) = collect_dicts(
        warehouse.read(f"{REPAIRED}/corrections", "held_back")
    )
    assert (quarantined_row["customer_id"], quarantined_row["gap"]) == ("unknown", -20)
    corrected_rows = collect_dicts(
        warehouse.read(f"{REPAIRED}/corrections", "fact_billing")
    )
    write_inputs(tmp_path, {"fact_billing": corrected_rows})
    assert collect_dicts(restatement.correction_bill_run(spark, data_dir)) == []


@pytest.mark.parametrize("more, lines", [("0.99", 1), ("1.00", 0)])
def test_gap_that_overflows_billed_amount_is_quarantined(spark, tmp_path, more, lines):
    charges = enumerate(["9999999999", more])
    tables = {
        "dim_customer": [{"customer_key": 1, "customer_id": "C"}],
        "dim_date": [{"date": "2023-01-01", "month_start": "2023-01-01"}],
        "fact_usage": [
            USAGE_EVENT | {"usage_id": n, "expected_charge": charge}
            for n, charge in charges
        ],
        "fact_billing": [],
    }
    warehouse = Warehouse(spark)
    layer = f"{REPAIRED}/corrections"
    restatement.correction_bill_run(
        spark, write_inputs(tmp_path, tables), warehouse.root
    )
    assert len(collect_dicts(Inputs(spark, warehouse.folder(layer)).billing)) == lines
    assert warehouse.read(layer, "held_back").count() == 1 - lines
