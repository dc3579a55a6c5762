"""Tests for loading files with mixed schemas and ingesting new files exactly once."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tollgauge.plans.billing import rate_usage
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.landing import read_grouped_by_schema

DAY = date(2023, 3, 26)
SCHEMA_VARIANTS = [
    {"usage_id": [1], "usage_date": [DAY], "units": [Decimal("1.250")]},
    {
        "usage_id": pa.array([2], pa.int32()),
        "usage_date": [datetime(2023, 3, 26, 0, 30, tzinfo=UTC)],
        "units": [1.25],
    },
    {
        "UNITS": ["1.25"],
        "Usage_Date": ["2023-03-26"],
        "USAGE_ID": ["3"],
        "extra": [True],
    },
    {
        "usage_id": [4],
        "usage_date": [datetime(2023, 3, 26, 23, 30)],
        "units": [Decimal("1.25")],
    },
]


def write_landing_file(landing_dir, file_name, columns):
    (landing_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), landing_dir / file_name)


def collect_events(df):
    return sorted(
        map(tuple, df.select("usage_id", "usage_date", "units", "plan_id").collect())
    )


def expected_events(*usage_ids):
    return [(usage_id, DAY, Decimal("1.25"), None) for usage_id in usage_ids]


def test_files_are_grouped_into_one_scan_per_schema(spark, tmp_path):
    for i in range(40):
        usage_ids = pa.array([i], pa.int32() if i % 7 else pa.int64())
        write_landing_file(
            tmp_path,
            f"fact_usage.parquet/plan_id=P{i % 2}/{i}",
            {"usage_id": usage_ids},
        )
    assert len(read_grouped_by_schema(spark, str(tmp_path / "fact_usage.parquet"))) == 2
    usage_df = (
        Inputs(spark, str(tmp_path))
        .conformed("fact_usage")
        .select("usage_id", "plan_id")
    )
    assert sorted(usage_df.collect()) == [(i, f"P{i % 2}") for i in range(40)]
