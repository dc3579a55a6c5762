"""Jobs that run data quality checks before and after a load."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.money import total
from tollgauge.operators import billing, load_audits, quality, record_audits, scorecards
from tollgauge.operators.calendar import PERIOD_END, PERIOD_MONTHS
from tollgauge.operators.marts import BILLING_FACT, USAGE_FACT
from tollgauge.operators.rowsets import union_all
from tollgauge.plans import layers
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import checkpoint
from tollgauge.sources.warehouse import QA, Warehouse


def pre_load_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: int = PERIOD_MONTHS,
    enforce: bool = False,
) -> DataFrame:
    """Run pre-load checks: usage vs. clean bills, deviations vs. the ledger, and the billing period.

    Results are written to the QA layer with the row counts and a summary of faults by type. With
    `enforce`, a failed check then raises `FailedChecks` so that the load can be aborted.
    """
    landed = Inputs(spark, data_dir)
    usage, bills, ledger, customers, plans = map(
        landed.conformed,
        ["fact_usage", "fact_billing", "anomaly_ledger", "dim_customer", "dim_plan"],
    )
    # Every check also holds on subtotals, so pre-aggregate to scan each fact table only once.
    month = truncate_to_month("usage_date").alias("usage_date")
    usage = _subtotals(usage, "expected_charge", "customer_id", month)
    bills = _subtotals(bills, "billed_amount", "bill_month")
    clean_bills = billing.build_bill_lines(
        billing.monthly_usage(usage), customers, plans
    )
    clean_bills = _subtotals(clean_bills, "billed_amount", "charge_type")
    checks = [
        quality.check_usage_tie_out(usage, clean_bills),
        quality.check_ledger_tie_out(clean_bills, bills, ledger),
        quality.check_billing_period(bills, months, F.col("rows")),
    ]
    row_counts = [
        df.agg(
            F.lit(table).alias("table_name"), total("rows", "bigint").alias("row_count")
        )
        for table, df in (("fact_usage", usage), ("fact_billing", bills))
    ]
    qa_tables = {
        "gate_checks": union_all(checks),
        "gate_row_counts": union_all(
            [*row_counts, layers.row_counts({"anomaly_ledger": ledger})]
        ),
        "gate_faults": scorecards.ledger_summary(ledger),
    }
    report = Warehouse(spark, out_dir).write_all(QA, qa_tables)["gate_checks"]
    if enforce:
        quality.require_passed(report)
    quality.log_verdict(report, "the landed files")
    return report


def _subtotals(rows: DataFrame, amount: str, *by: Column | str) -> DataFrame:
    groups = rows.groupBy(*by)
    return checkpoint(
        groups.agg(F.sum(amount).alias(amount), F.count("*").alias("rows"))
    )


def validate_issued_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enforce: bool = False,
) -> DataFrame:
    """Build an audit trail per customer-month from usage through stored clean bills to final bills.

    The grand total checks and the number of failing months are written to the QA layer. With
    `enforce`, any failure then raises `FailedChecks` so that the load can be aborted.
    """
    landed = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables = ["fact_usage", "fact_billing_clean", "fact_billing", "anomaly_ledger"]
    audit_trail = load_audits.build_amount_audit_trail(*map(landed.conformed, tables))
    stored_trail = warehouse.write(QA, "issued_bills", audit_trail)
    report = warehouse.write(
        QA, "issued_bills_checks", quality.check_money_trail(stored_trail)
    )
    if enforce:
        quality.require_passed(report)
    quality.log_verdict(report, "the issued bills")
    return stored_trail


def load_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: int = PERIOD_MONTHS,
) -> DataFrame:
    """Validate marts against raw tables: row counts, orphans, unique keys, calendar and bill months.

    Existing marts in `out_dir` are checked without being rebuilt; missing ones are built first.
    """
    return layers.validate_load(
        Inputs(spark, data_dir), Warehouse(spark, out_dir), months
    )


def mart_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the events and bill lines that the marts silently drop, with all reject reasons."""
    inputs = Inputs(spark, data_dir)
    dimensions = inputs.customers, inputs.plans, inputs.dates
    rejects = union_all(
        load_audits.find_rejected_rows(inputs.read(fact.table), fact, *dimensions)
        for fact in (USAGE_FACT, BILLING_FACT)
    )
    return Warehouse(spark, out_dir).write(QA, "mart_rejects", rejects)


def orphan_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts for each orphan customer or plan id and suggest the likely intended id."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        load_audits.find_orphan_ids(df, fact, column, dimension)
        for df, fact in ((inputs.usage, USAGE_FACT), (inputs.billing, BILLING_FACT))
        for column, dimension in (
            ("customer_id", inputs.customers),
            ("plan_id", inputs.plans),
        )
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that each star-schema join drops or duplicates.

    Bills are also joined on `month_start`, a plausible but incorrect join key, to show its fan-out.
    """
    inputs = Inputs(spark, data_dir)
    joins = [
        (fact, fact_key, dimension, dim_key)
        for fact in (USAGE_FACT, BILLING_FACT)
        for fact_key, dimension, dim_key in (
            ("customer_id", inputs.customers, "customer_id"),
            ("plan_id", inputs.plans, "plan_id"),
            (fact.date, inputs.dates, "date"),
        )
    ]
    joins.append((BILLING_FACT, BILLING_FACT.date, inputs.dates, "month_start"))
    fact_dfs = {USAGE_FACT: inputs.usage, BILLING_FACT: inputs.billing}
    return union_all(
        load_audits.join_fanout(
            fact_dfs[fact].select(fact_key), dimension.select(dim_key)
        ).select(
            F.lit(fact.table).alias("fact_table"),
            F.lit(dim_key).alias("joined_on"),
            "*",
        )
        for fact, fact_key, dimension, dim_key in joins
    )


def fanned_out_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bill line that a star-schema join would duplicate, with the overstated amount."""
    inputs = Inputs(spark, data_dir)
    dimensions = inputs.customers, inputs.plans, inputs.dates
    return load_audits.find_fanout_lines(inputs.billing, *dimensions)


def monthly_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and mart row counts and amounts by month, to catch errors that net out overall."""
    inputs = Inputs(spark, data_dir)
    dimensions = inputs.customers, inputs.plans, inputs.dates
    return union_all(
        load_audits.reconcile_monthly_totals(inputs.read(fact.table), fact, *dimensions)
        for fact in (USAGE_FACT, BILLING_FACT)
    )


def customer_dimension_audit(
    spark: SparkSession, data_dir: str, *, period_end: date = PERIOD_END
) -> DataFrame:
    """List customer records with an invalid id, plan, date, churn flag or tenure, for correction."""
    inputs = Inputs(spark, data_dir)
    return record_audits.audit_customers(inputs.customers, inputs.plans, period_end)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger entries that are incomplete, are duplicated or reference the wrong bill line."""
    inputs = Inputs(spark, data_dir)
    return record_audits.audit_ledger(inputs.ledger, inputs.billing)
