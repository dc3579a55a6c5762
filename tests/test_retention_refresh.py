"""Tests that retention outputs and the stored view use the same mart snapshot and model."""

from datetime import date
from pathlib import Path

import pytest
from tests.support import (
    collect_by_key,
    run_sql_definition,
)
from tollgauge.models.churn import score_churn
from tollgauge.operators import features
from tollgauge.plans import retention
from tollgauge.plans.restatement import incremental_refresh
from tollgauge.sources.lineage import LINEAGE_FILE
from tollgauge.sources.warehouse import EXPORTS, MARTS, Warehouse

MONDAY = date(2023, 7, 3)
NEXT_MONDAY = date(2023, 7, 10)


def get_written_artifacts(root, action):
    """Run `action` and return the names of the tables and models it writes."""

    def get_lineage_mtimes():
        return {
            (file.parent.stem, file.stat().st_mtime_ns) for file in root.glob(pattern)
        }

    pattern = f"*/*/{LINEAGE_FILE}"
    mtimes_before = get_lineage_mtimes()
    action()
    return {name for name, _ in get_lineage_mtimes() - mtimes_before}


def test_refresh_from_marts_propagates_feed_updates_to_outputs_and_view(
    spark, awkward_dir, tmp_path
):
    marts_dir = str(tmp_path / "marts")
    output_warehouse = Warehouse(spark, str(tmp_path / "out"))
    incremental_refresh(spark, awkward_dir, marts_dir)
    overview = retention.retention_refresh(
        spark, "unused", output_warehouse.root, from_marts=marts_dir
    )
    merged_customers = run_sql_definition(awkward_dir, "merge_customer_updates")
    overview = collect_by_key(overview, "customer_key")
    assert set(overview) == {
        row["customer_key"] for row in merged_customers if row["churn_flag"] is False
    }
    snapshot, _ = Warehouse(spark, marts_dir).read_together(MARTS, ["dim_customer"])
    assert (
        output_warehouse.lineage(EXPORTS, "crm_contacts").sources["marts"]
        == snapshot.version
    )

    watch_list = collect_by_key(
        retention.read_watch_list(spark.newSession(), output_warehouse.root),
        "customer_key",
    )
    assert (
        set(watch_list)
        == {key for key, row in overview.items() if row["on_watch_list"]}
        != set()
    )
    assert all(
        (date.today() - row["report_date"]).days <= 1 for row in watch_list.values()
    )
