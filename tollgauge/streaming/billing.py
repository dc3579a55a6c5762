"""Streaming jobs that monitor bill lines as they are issued."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.money import TOTAL
from tollgauge.operators import bill_audits, billing, marts, reconciliation
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.reconciliation import TOLERANCE
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import cached
from tollgauge.streaming.runner import StreamJob, running_totals

_DUPLICATE_ALERTS_SCHEMA = {
    "customer_id": "string",
    "bill_line_hash": "string",
    "line_count": "bigint",
    "original_bill_id": "bigint",
    "excess_amt": TOTAL,
}
_RECONCILIATION_SCHEMA = {
    "customer_id": "string",
    "m": "date",
    "expected_amt": TOTAL,
    "billed_amt": TOTAL,
    "gap": TOTAL,
    "dup_lines": "bigint",
    "leakage_category": "string",
}
_PER_REGISTRATION_MEASURES = ["event_count", "expected_amt", "line_count", "billed_amt"]
_RUNNING_COUNTS_SCHEMA = {
    "event_count": "bigint",
    "line_count": "bigint",
    "distinct_hashes": "bigint",
}


def stream_duplicate_charges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a duplicate bill line fingerprint arrives for a customer."""
    job = StreamJob(spark, data_dir, out_dir, "duplicate_charges")
    table = job.table(_DUPLICATE_ALERTS_SCHEMA, bill_audits.FINGERPRINT_KEYS)
    job.run(
        bill_audits.find_duplicate_fingerprints(job.source("fact_billing")),
        table.upsert,
    )
    return table.read()


def _union_usage_and_bills(usage: DataFrame, bills: DataFrame) -> DataFrame:
    """Union usage events and usage bill lines, filling missing columns with null."""
    common_cols = ["customer_id", "plan_id"]
    row_count = F.lit(1).cast("bigint")
    events = usage.select(
        *common_cols,
        "usage_date",
        F.col("expected_charge").alias("expected_amt"),
        row_count.alias("event_count"),
    )
    bill_lines = billing.usage_lines(bills).select(
        *common_cols,
        F.col("bill_month").alias("usage_date"),
        F.col("billed_amount").alias("billed_amt"),
        row_count.alias("line_count"),
        "bill_line_hash",
    )
    return union_all([events, bill_lines])


def _subtotals(batch_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Sum the batch rows that have a known plan and date by month, customer and fingerprint."""
    valid_df = marts.filter_known_plan_and_date(
        batch_df, marts.USAGE_FACT, inputs.plans, inputs.dates
    )
    grouped = valid_df.groupBy(
        truncate_to_month("usage_date").alias("m"), *bill_audits.FINGERPRINT_KEYS
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in _PER_REGISTRATION_MEASURES]
    )


def _increments(
    subtotals: DataFrame, new_hashes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute a batch's increments to the running totals of each customer-month."""
    combined_df = union_all(
        [subtotals, new_hashes.withColumn("distinct_hashes", F.lit(1))]
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in (*_PER_REGISTRATION_MEASURES, "distinct_hashes")
    ]
    monthly_totals = combined_df.groupBy(CUSTOMER_MONTH).agg(*agg_exprs)
    return marts.scale_by_registration_count(
        monthly_totals, customers, *_PER_REGISTRATION_MEASURES
    )


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconcile usage against billing, updating a customer-month whenever either changes.

    A bill that arrives before its usage is stored immediately and classified once usage arrives.
    """
    job = StreamJob(spark, data_dir, out_dir, "reconciliation")
    table = job.table(
        _RECONCILIATION_SCHEMA | _RUNNING_COUNTS_SCHEMA,
        CUSTOMER_MONTH,
        part="year(m) * 100 + month(m)",
    )
    leakage_category = F.when(
        F.col("event_count") > 0, reconciliation.leakage_category(tolerance)
    )

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_subtotals(batch_df, job.inputs)) as subtotals:
            hashes = subtotals.drop(*_PER_REGISTRATION_MEASURES).dropna()
            new_hashes = job.first_sightings(hashes, batch_id, hashes.columns)
            increments = _increments(subtotals, new_hashes, job.inputs.customers)
            with running_totals(table, increments, batch_id) as totals:
                gaps = reconciliation.with_billing_gap(
                    totals.fillna({"distinct_hashes": 0})
                )
                table.upsert(
                    gaps.withColumn("leakage_category", leakage_category), batch_id
                )

    job.run(
        _union_usage_and_bills(job.source("fact_usage"), job.source("fact_billing")),
        reconcile_batch,
    )
    return (
        table.read().dropna(subset="leakage_category").select(*_RECONCILIATION_SCHEMA)
    )
