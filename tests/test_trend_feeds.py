"""Tests that trend reports catch up with feeds applied to the marts and write only changed rows."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    write_merged_inputs,
    collect_dicts,
    write_inputs,
)
from tollgauge.plans import layers
from tollgauge.plans.restatement import incremental_refresh, trend_refresh
from tollgauge.sources.feed_log import FeedLog
from tollgauge.sources.warehouse import REPORTS, Warehouse

MILLIS_PER_DAY = 86_400_000


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def make_usage_event(day_offset, charge=1):
    dimensions = {
        "customer_id": "steady",
        "usage_date": day(day_offset),
        "plan_id": "LONER",
    }
    return {
        "usage_id": day_offset,
        "units": charge,
        "expected_charge": charge,
        **dimensions,
    }


def record(record_id, day_offset, charge, **overrides):
    millis = (day(day_offset) - date(1970, 1, 1)).days * MILLIS_PER_DAY
    return (
        make_usage_event(day_offset, charge)
        | {"record_id": record_id, "usage_date": millis}
        | overrides
    )


def make_bill_line(month, amount):
    dimensions = {
        "customer_id": "new",
        "bill_month": date(2023, month, 1),
        "plan_id": "LONER",
    }
    return {
        "bill_id": month,
        "charge_type": "RENTAL",
        "billed_amount": amount,
        **dimensions,
    }


def assert_reports_match_definitions(warehouse, data_dir):
    for report in layers.TREND_REPORTS:
        assert_same_rows(
            collect_dicts(warehouse.read(REPORTS, report)),
            run_sql_definition(data_dir, report),
        )


def test_refresh_applies_pending_feeds_after_interruption(spark, tmp_path, monkeypatch):
    tables = generate_edge_case_tables(seed=3) | {
        "dim_customer": [{"customer_key": 1, "customer_id": "steady"}],
        "fact_usage": [make_usage_event(offset) for offset in range(150)],
        "fact_billing": [make_bill_line(5, 100), make_bill_line(6, 60)],
    }
    first_feed = {"usage_feed": [record(1, 10, 4)], "customer_feed": []}
    second_feed = {"usage_feed": [record(2, 148, 9)], "customer_feed": []}
    third_feed = {
        "usage_feed": [record(3, 148, 1), record(4, 149, 1, customer_id="new")],
        "customer_feed": [{"record_id": 1, "customer_id": "new"}],
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job_args = (
        spark,
        write_inputs(tmp_path / "landing", tables | first_feed),
        warehouse.root,
    )

    def refresh():
        return sorted(trend_refresh(*job_args).drop("customer_key").collect())

    def fail_commit(*_):
        raise InterruptedError

    rolling_sums = {day(offset): min(offset + 1, 90) for offset in range(10, 100)}
    assert refresh() == [
        ("rolling_usage_rows", "steady", period, "RESTATED", total, total + 3)
        for period, total in rolling_sums.items()
    ]

    for feed in (second_feed, third_feed):
        write_inputs(job_args[1], feed)
        incremental_refresh(*job_args)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedLog, "commit", fail_commit)
        refresh()
    assert_reports_match_definitions(
        warehouse, write_merged_inputs(tmp_path / "first", tables | first_feed)
    )

    # The third feed reverts the second, so no changes are reported for the second.
    assert refresh() == [
        ("revenue_drops", "new", date(2023, 6, 1), "ADDED", None, -40),
        ("rolling_usage_rows", "new", day(149), "ADDED", None, 1),
        ("rolling_usage_rows", "steady", day(149), "REMOVED", 90, None),
    ]
    assert refresh() == []
    change_paths = sorted(
        tmp_path.glob("warehouse/feeds/*/*/rolling_usage_rows.parquet")
    )
    assert [len(pq.read_table(path)) for path in change_paths] == [90, 2]

    layers.write_reports(warehouse)
    combined_feed = third_feed | {
        "usage_feed": first_feed["usage_feed"] + third_feed["usage_feed"]
    }
    assert_reports_match_definitions(
        warehouse, write_merged_inputs(tmp_path / "all", tables | combined_feed)
    )
