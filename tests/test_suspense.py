"""Tests that the suspense account is built without shuffling the fact tables."""

import re

from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    collect_dicts,
    session_settings,
)
from tollgauge.operators.suspense import suspense_rows
from tollgauge.plans import layers
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import SUSPENSE, Warehouse


def test_shuffles_only_ids_when_customers_exceed_broadcast_threshold(spark, large_dir):
    raw = Inputs(spark, large_dir)
    warehouse = Warehouse(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        plans = capture_executed_plans(
            spark, lambda: layers.store_suspense(raw, warehouse)
        )
    full_row_scan_pattern = rf"FileScan parquet \[(usage|bill)_id.*{large_dir}/fact_"
    scans = [plan for plan in plans if re.search(full_row_scan_pattern, plan)]
    assert len(scans) == 2
    assert not re.search(
        r"SortMergeJoin|ShuffledHash|partitioning\(customer_id", "".join(scans)
    )
    for table, fact in layers.SUSPENSE_TABLES.items():
        expected = suspense_rows(
            raw.read(fact.table), fact, raw.customers, raw.plans, raw.dates
        )
        assert_same_rows(
            collect_dicts(warehouse.read(SUSPENSE, table)), collect_dicts(expected)
        )
