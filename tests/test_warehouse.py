"""Tests that loads, refreshes and merges are idempotent and resumable."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    write_inputs,
)
from tollgauge.plans import merges
from tollgauge.plans.churn import churn_features
from tollgauge.plans.leakage import reconcile_usage_billing


def to_loose_schema(table):
    """Uppercase column names and mimic a DataFrame library's float and timestamp types."""

    def cast_column(column):
        if pa.types.is_decimal(column.type):
            return column.cast(pa.string()).cast(pa.float64())
        return (
            column.cast(pa.timestamp("ms")) if pa.types.is_date(column.type) else column
        )

    return pa.table(
        {name.upper(): cast_column(table[name]) for name in table.column_names}
    )


@pytest.mark.parametrize(
    "merge", [merges.merge_usage_feed, merges.merge_customer_updates]
)
def test_merge_is_idempotent_except_for_origin(spark, awkward_dir, tmp_path, merge):
    first, second = (
        collect_dicts(merge(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert {row["origin"] for row in first} == {"INSERTED", "UPDATED", "KEPT"}
    expected = [
        row | {"origin": row["origin"].replace("INSERTED", "UPDATED")} for row in first
    ]
    assert_same_rows(second, expected)


def test_subsequent_feed_merges_into_existing_customers(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "warehouse")
    before = collect_by_key(
        merges.merge_customer_updates(spark, awkward_dir, out_dir), "customer_key"
    )
    record = {"record_id": 1, "customer_id": "NEW", "signup_at": datetime(2023, 6, 30)}
    tables = {
        "dim_customer": generate_edge_case_tables(seed=1)["dim_customer"],
        "customer_feed": [record],
    }
    merged_df = merges.merge_customer_updates(
        spark, write_inputs(tmp_path, tables), out_dir
    )
    after = collect_by_key(merged_df, "customer_key")
    added = after.pop(max(before) + 1)
    assert (added["customer_id"], added["tenure_months"], added["origin"]) == (
        "NEW",
        1,
        "INSERTED",
    )
    assert after == {key: row | {"origin": "KEPT"} for key, row in before.items()}
