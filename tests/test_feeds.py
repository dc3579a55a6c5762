"""Tests for incremental, atomic mart updates from feeds, and for lineage tracking."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    collect_dicts,
    write_inputs,
)
from tollgauge.plans.leakage import reconcile_usage_billing
from tollgauge.plans.restatement import incremental_refresh, suspense_clearance
from tollgauge.sources.feed_log import FeedLog
from tollgauge.sources.lineage import LINEAGE_FILE, Lineage
from tollgauge.sources.warehouse import MARTS, Warehouse

MILLIS_PER_DAY = 86_400_000


def test_event_date_change_writes_only_affected_days_and_months(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    event = {"usage_id": -1, "customer_id": "M", "plan_id": "LONER", "units": 9}
    epoch_day = (date(2023, 6, 2) - date(1970, 1, 1)).days
    tables["dim_customer"].append({"customer_key": 1, "customer_id": "M"})
    tables["fact_usage"] += [
        event | {"usage_date": "2023-05-31", "expected_charge": 1}
    ] * 2
    tables["usage_feed"] = [
        event | {"record_id": 1, "usage_date": epoch_day * MILLIS_PER_DAY}
    ]
    data_dir = write_inputs(tmp_path, tables | {"customer_feed": []})

    refreshed_df = incremental_refresh(spark, data_dir, warehouse.root).where(
        "customer_id = 'M'"
    )
    assert refreshed_df.sort("m").select(
        "previous_category", "expected_amt"
    ).collect() == [
        ("RATING_VARIANCE", None),
        (None, 9),
    ]
    incremental_refresh(spark, data_dir, warehouse.root)
    change_paths = tmp_path.glob("warehouse/feeds/*/*/*.parquet")
    removed_flags = [
        (path.stem, pq.read_table(path)["removed"].to_pylist()) for path in change_paths
    ]
    assert sorted(
        (name, flags.count(False), sum(flags)) for name, flags in removed_flags if flags
    ) == [
        ("fact_usage", 1, 1),
        ("fact_usage_daily", 1, 2),
        ("rated_events", 1, 0),
        ("reconcile_usage_billing", 1, 2),
    ]
    warehouse.publish_views(MARTS)
    usage_dates_df = spark.sql(
        "SELECT usage_date FROM marts_fact_usage_daily WHERE customer_id = 'M'"
    )
    assert usage_dates_df.collect() == [(date(2023, 6, 2),)]


def test_feed_log_upserts_deletes_and_reinserts_keys(spark, tmp_path):
    def make_records_df(values):
        return spark.sql(f"FROM VALUES {values} AS records (customer_id, state)")

    def get_current_states(log):
        return sorted(row.state for row in log.apply("care_records", base_df).collect())

    base_df = make_records_df("('a', 1), ('a', 2), ('b', 3), (NULL, 4), ('c', 5)")
    log_v0 = FeedLog.open(spark, str(tmp_path), Lineage.of(files=1))
    log_v1 = log_v0.begin()
    log_v1.write(
        "care_records",
        make_records_df("('a', 6)"),
        touched=make_records_df("('a', 0), ('b', 0), (NULL, 0)"),
    )
    log_v1.commit(Lineage.of(feed=1))
    log_v2 = log_v1.begin()
    log_v2.write("care_records", make_records_df("('b', 7), ('b', 7)"))
    assert [get_current_states(log) for log in (log_v0, log_v1, log_v2)] == [
        [1, 2, 3, 4, 5],
        [5, 6],
        [5, 6, 7, 7],
    ]

    # Write a truncated lineage file to simulate a crash during commit.
    Path(log_v2.folder, "2", LINEAGE_FILE).write_text('{"feed": ')
    assert FeedLog.open(spark, str(tmp_path), log_v0.built) == log_v1
    assert FeedLog.open(spark, str(tmp_path), Lineage.of(files=2)).count == 0
    with pytest.raises(ValueError, match="already committed"):
        log_v1.write("care_records", base_df)
