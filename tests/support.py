"""Helpers for building test data and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tollgauge.definitions import load_sql_definition
from tollgauge.operators.joins import HOT_KEY_ROWS_SETTING
from tollgauge.sources.schemas import INPUT_TABLES, to_ddl

# Simulate tables too large to broadcast, with skewed join keys and a non-UTC time zone.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    HOT_KEY_ROWS_SETTING: "10",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def _make_arrow_column(values, data_type):
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(int(decimal_match[1]), int(decimal_match[2]))
        )
    parse = _STRING_PARSERS.get(data_type, str)
    parsed = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(parsed, _ARROW_TYPES[data_type])


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts. Missing columns are null; dates and decimals may be strings."""
    columns = {name: [row.get(name) for row in rows] for name in schema}
    return pa.table(
        {
            name: _make_arrow_column(values, schema[name])
            for name, values in columns.items()
        }
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, with the same conversions as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_inputs(data_dir, tables, file_name="part-0"):
    """Write one Parquet file to each given input table and return the input directory."""
    for table, rows in tables.items():
        path = Path(data_dir, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[table], rows), path / f"{file_name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    """Collect a DataFrame as dicts indexed by `key`, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table().to_pylist()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition and return the rows as dicts."""
    return run_sql(data_dir, load_sql_definition(name))


def write_merged_inputs(base_dir, tables):
    """Write the input tables with the customer and usage feeds upserted, and return the directory."""
    data_dir = write_inputs(base_dir / "with feeds", tables)
    unchanged_usage = run_sql(
        data_dir, "FROM fact_usage ANTI JOIN usage_feed USING (usage_id)"
    )
    merged_tables = {
        "dim_customer": run_sql_definition(data_dir, "merge_customer_updates"),
        "fact_usage": unchanged_usage + run_sql_definition(data_dir, "rate_usage"),
    }
    return write_inputs(base_dir / "merged", tables | merged_tables)


def _null_safe_sort_key(row):
    return [(value is None, value) for value in row]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and with a tolerance for floats."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    exact_cols = [name for name in actual[0] if name not in float_cols]

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _null_safe_sort_key(row[name] for name in exact_cols)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in float_cols:
            if None not in (actual_row[name], expected_row[name]):
                if math.isclose(
                    actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                ):
                    actual_row = actual_row | {name: expected_row[name]}
        assert actual_row == expected_row


def assert_matches_definition(rows, data_dir, name):
    """Assert that the rows match a SQL definition, comparing only the columns it returns."""
    expected = run_sql_definition(data_dir, name)
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in rows], expected
    )


def compute_roc_auc(rows, label_col, score_col):
    """Compute ROC AUC: the probability that a positive outranks a negative, with ties counting half."""
    ranks = (
        pa.table({"score": [row[score_col] for row in rows]})
        .to_pandas()["score"]
        .rank()
    )
    positive_ranks = [rank for rank, row in zip(ranks, rows) if row[label_col]]
    num_positives = len(positive_ranks)
    u_statistic = sum(positive_ranks) - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(rows) - num_positives))


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark, action):
    """Call `action` and return the final physical plan of each query it runs, as strings."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query():
        spark.range(1).count()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_id = run_marker_query() + 1
    action()
    executions = [
        status_store.execution(i).get() for i in range(first_id, run_marker_query())
    ]
    plans = [execution.physicalPlanDescription() for execution in executions]
    return [plan.partition("\n+- == Initial Plan")[0] for plan in plans]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
