"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    collect_by_key,
    make_df,
    collect_dicts,
    session_settings,
    write_inputs,
)
from tollgauge.plans.churn import churn_classifier
from tollgauge.sources import schemas
from tollgauge.sources.keyed_table import KeyedTable
from tollgauge.streaming import billing, churn, usage
from tollgauge.streaming.runner import BATCH_BYTES_SETTING, INTERVAL_SETTING

STREAMED_TABLES = {
    usage.stream_rate_usage: ["usage_feed"],
    usage.stream_feed_lateness: ["usage_feed"],
    usage.stream_daily_usage: ["fact_usage"],
    usage.stream_rolling_spend: ["fact_usage"],
    billing.stream_duplicate_charges: ["fact_billing"],
    billing.stream_reconciliation: ["fact_usage", "fact_billing"],
}
NUM_PARTS = 3


@pytest.fixture
def one_file_per_batch(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        yield


def fail_after_next_write(patch):
    """Fail after the upsert but before the micro-batch is committed, to force a replay."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df, version):
        original_upsert(table, df, version)
        raise InterruptedError("stopped by the test")

    patch.setattr(KeyedTable, "upsert", upsert_then_fail)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    line = {"customer_id": "C", "bill_line_hash": "h", "billed_amount": 3}
    data_dir = write_inputs(tmp_path, {"fact_billing": [line | {"bill_id": 2}]})
    with session_settings(
        spark, {INTERVAL_SETTING: "1 second"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(billing.stream_duplicate_charges, spark, data_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            duplicate_df = make_df(spark, schemas.BILLING, [line | {"bill_id": 1}])
            duplicate_df.write.parquet(
                f"{data_dir}/fact_billing.parquet", mode="append"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    (alert,) = collect_dicts(future.result())
    assert (alert["line_count"], alert["original_bill_id"], alert["excess_amt"]) == (
        2,
        1,
        3,
    )


def test_churn_alerts_use_latest_record_per_customer(spark, tmp_path):
    tables = generate_edge_case_tables(seed=11)
    out_dir = str(tmp_path / "warehouse")
    profile = {
        "region": "north",
        "segment": "sme",
        "base_plan_id": "PRE_S",
        "complaint_count": 2,
    }
    customer = {
        "customer_key": 10**9,
        "customer_id": "CUST00000001",
        "tenure_months": 6,
        **profile,
    }
    tables["dim_customer"].append(customer)

    def make_record(record_id, customer_id, day, **overrides):
        times = {
            "signup_at": datetime(2023, 1, 1),
            "updated_at": day and datetime(2023, 6, day),
        }
        return {
            "record_id": record_id,
            "customer_id": customer_id,
            **profile,
            **times,
            **overrides,
        }

    def ingest_and_get_alerts(*records):
        write_inputs(
            tmp_path, {"customer_feed": records}, f"part-{records[0]['record_id']}"
        )
        return collect_by_key(
            churn.stream_churn_alerts(spark, str(tmp_path), out_dir), "customer_id"
        )

    write_inputs(tmp_path, tables)
    initial_alerts = ingest_and_get_alerts(
        make_record(0, "CUST00000001", 5),
        make_record(1, "leaves", 5),
        make_record(2, "complains", 5, complaint_count=1),
        make_record(3, "too early", 5, signup_at=datetime(2022, 12, 31, 23, 59)),
        make_record(4, "no plan", 5, base_plan_id="pre_s"),
        make_record(5, None, 5),
    )
    assert set(initial_alerts) == {"CUST00000001", "leaves"}
    final_alerts = ingest_and_get_alerts(
        make_record(6, "leaves", 6, churn_at=datetime(2023, 6, 6)),
        make_record(7, "complains", 5),
        make_record(8, "no plan", 4),
        make_record(9, "CUST00000001", None, complaint_count=0),
    )
    record_ids = {key: row["record_id"] for key, row in final_alerts.items()}
    assert record_ids == {"CUST00000001": 0, "complains": 7}

    batch_scores = collect_by_key(
        churn_classifier(spark, str(tmp_path)), "customer_key"
    )
    expected = batch_scores[customer["customer_key"]]["churn_probability"]
    assert final_alerts["CUST00000001"]["churn_probability"] == expected
