"""Build the warehouse layers. Each layer depends only on the stored layers upstream of it."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.operators import (
    billing,
    marts,
    quality,
    reconciliation,
    staging,
    suspense,
    trends,
)
from tollgauge.operators.calendar import PERIOD_MONTHS
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.lineage import Lineage
from tollgauge.sources.schemas import RAW_TABLES
from tollgauge.sources.storage import (
    enable_concurrent_writers,
    publish_view,
    run_concurrently,
)
from tollgauge.sources.warehouse import (
    MARTS,
    MONTH_FOLDER,
    QA,
    RAW,
    REPORTS,
    SUSPENSE,
    Warehouse,
)

STAGING_VIEWS = {table: f"staging_{table}" for table in staging.LABEL_COLUMNS}
DIMENSIONS = ("dim_customer", "dim_plan", "dim_date")
FACTS = ("fact_usage", "fact_billing", "fact_usage_daily")
MART_INPUTS = (*DIMENSIONS, "fact_usage", "fact_billing")
SUSPENSE_TABLES = {"events": marts.USAGE_FACT, "bill_lines": marts.BILLING_FACT}
LEAKAGE_REPORT = "reconcile_usage_billing"
ROLLING_REPORT = "rolling_usage_rows"
DROPS_REPORT = "revenue_drops"
TREND_REPORTS = (ROLLING_REPORT, DROPS_REPORT)
WATCH_LIST_VIEW = "weekly_churn_monitor"


def load_raw(landed: Inputs, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the raw tables with the landed files, cast to their schemas but otherwise unchanged."""
    source_lineage = landed.lineage(*RAW_TABLES)
    stored = warehouse.write_all(
        RAW, {table: landed.conformed(table) for table in RAW_TABLES}
    )
    warehouse.raw.mark_as_copy(source_lineage)
    return stored


def read_staged(raw: Inputs, table: str) -> DataFrame:
    """Read a raw table and normalize its label columns."""
    return staging.stage_table(table, raw.read(table))


def publish_staging(raw: Inputs) -> None:
    """Register the `STAGING_VIEWS` in the session without materializing them."""
    for table, view in STAGING_VIEWS.items():
        columns = staging.staging_select_exprs(table, RAW_TABLES[table])
        publish_view(raw.spark, view, raw.path(table), columns)


def build_mart(raw: Inputs, table: str) -> DataFrame:
    """Build the DataFrame for one of the `DIMENSIONS` or `FACTS`.

    The usage and billing facts are partitioned by month; the calendar keeps the partition count low.
    Daily usage is sorted by customer and day, so both it and the reports' shuffles compress well.
    """
    if table in DIMENSIONS:
        return read_staged(raw, table)
    if table == "fact_usage_daily":
        daily_df = marts.daily_usage(
            marts.partition_charges_by_customer(raw.usage), raw.customers
        )
        return daily_df.sortWithinPartitions("customer_key", "usage_date")
    build_fact, date_column = {
        "fact_usage": (marts.usage_fact, "usage_date"),
        "fact_billing": (marts.billing_fact, "bill_month"),
    }[table]
    fact_df = build_fact(read_staged(raw, table), raw.customers, raw.plans, raw.dates)
    return fact_df.withColumn(MONTH_FOLDER, truncate_to_month(date_column))


def mart_lineage(raw: Inputs) -> Lineage:
    """Return the mart lineage for these inputs; it is the same for landed files and their raw copy."""
    return raw.lineage(*MART_INPUTS)


def write_marts(
    raw: Inputs, warehouse: Warehouse, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Overwrite the given marts and refresh the session's watch list view to pick up the new files."""
    if not tables:
        return {}
    enable_concurrent_writers(warehouse.spark)
    lineage = mart_lineage(raw)
    mart_dfs = {table: build_mart(raw, table) for table in tables}
    stored = warehouse.write_all(MARTS, mart_dfs, lineage)
    if warehouse.spark.catalog.tableExists(WATCH_LIST_VIEW):
        warehouse.spark.catalog.refreshTable(WATCH_LIST_VIEW)
    return stored


def find_stale_marts(
    raw: Inputs, warehouse: Warehouse, tables: Collection[str]
) -> list[str]:
    """Return the marts in `tables` that are missing or were built from different input files."""
    return [
        table
        for table in tables
        if warehouse.lineage(MARTS, table) != mart_lineage(raw)
    ]


def read_mart_facts(warehouse: Warehouse, since: date | None = None) -> list[DataFrame]:
    """Read the current usage and billing facts; `since` prunes the partitions of earlier months."""
    _, facts = warehouse.read_together(MARTS, ["fact_usage", "fact_billing"])
    if since is None:
        return facts
    return [df.where(F.col(MONTH_FOLDER) >= since.replace(day=1)) for df in facts]


def get_or_build_marts(
    raw: Inputs, warehouse: Warehouse, tables: Collection[str]
) -> list[DataFrame]:
    """Return the given marts for these inputs without feed changes, rebuilding stale ones first."""
    write_marts(raw, warehouse, find_stale_marts(raw, warehouse, tables))
    return [warehouse.read_as_built(MARTS, table) for table in tables]


def store_suspense(raw: Inputs, warehouse: Warehouse) -> None:
    """Write the rows rejected by the marts to the suspense tables, skipping any that are up to date."""
    lineage = mart_lineage(raw)
    dimensions = (raw.customers, raw.plans, raw.dates)

    def write_suspense_table(table: str) -> None:
        fact = SUSPENSE_TABLES[table]
        candidates = suspense.suspects(raw.read(fact.table), fact, *dimensions)
        rejects = suspense.suspense_rows(candidates, fact, *dimensions)
        warehouse.write(SUSPENSE, table, rejects.hint("rebalance"), lineage)

    stale = [
        table
        for table in SUSPENSE_TABLES
        if warehouse.lineage(SUSPENSE, table) != lineage
    ]
    run_concurrently(
        warehouse.spark, *[partial(write_suspense_table, table) for table in stale]
    )


def snapshot_ledger(raw: Inputs, warehouse: Warehouse) -> DataFrame:
    """Copy the fault ledger to the QA layer, isolated from reports built on the marts."""
    return warehouse.write(QA, "anomaly_ledger", raw.ledger)


def validate_load(
    raw: Inputs, warehouse: Warehouse, months: int = PERIOD_MONTHS
) -> DataFrame:
    """Validate the marts, without feed changes, against the raw layer and write the check results.

    Missing marts are built first. Stale marts are not rebuilt, as the checks should detect them.
    """
    tables = [*DIMENSIONS, "fact_usage", "fact_billing"]
    write_marts(
        raw, warehouse, [table for table in tables if not warehouse.has(MARTS, table)]
    )
    base_marts = (warehouse.read_as_built(MARTS, table) for table in tables)
    customers, plans, dates, usage, bills = base_marts
    checks = [
        quality.check_row_counts("usage_rows", raw.usage, usage),
        quality.check_row_counts("billing_rows", raw.billing, bills),
        quality.check_orphans(raw.usage, customers, plans),
        quality.check_unique_keys("customer_keys", customers, "customer_id"),
        quality.check_unique_keys("plan_keys", plans, "plan_id"),
        quality.check_date_grain(dates, months),
        quality.check_bill_dates(raw.billing, dates),
        quality.check_matched_months(usage, bills),
    ]
    return warehouse.write(QA, "load_validation", union_all(checks))


def trend_lineage(base_lineage: Lineage) -> Lineage:
    """Return the `TREND_REPORTS` lineage, whose distinct version gives them a separate change log."""
    return base_lineage.plus(
        rolling_days=trends.ROLLING_DAYS, drop_threshold=trends.DROP_THRESHOLD
    )


def trend_definition(warehouse: Warehouse, report: str) -> DataFrame:
    """Build one of the `TREND_REPORTS` from the marts without feed changes."""
    if report == ROLLING_REPORT:
        return trends.rolling_usage_rows(
            warehouse.read_as_built(MARTS, "fact_usage_daily")
        )
    bills = warehouse.read_as_built(MARTS, "fact_billing")
    return trends.revenue_drops(billing.monthly_revenue(bills))


def write_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the leakage and trend reports, using the marts without feed changes."""
    usage, bills, _ = (warehouse.read_as_built(MARTS, table) for table in FACTS)
    lineage = warehouse.common_lineage(MARTS, FACTS)
    leakage_reports = {LEAKAGE_REPORT: reconciliation.reconcile(usage, bills)}
    trend_reports = {
        report: trend_definition(warehouse, report) for report in TREND_REPORTS
    }
    leakage_reports, trend_reports = run_concurrently(
        warehouse.spark,
        partial(warehouse.write_all, REPORTS, leakage_reports, lineage),
        partial(warehouse.write_all, REPORTS, trend_reports, trend_lineage(lineage)),
    )
    return leakage_reports | trend_reports


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(table).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )
