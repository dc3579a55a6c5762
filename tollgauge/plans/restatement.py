"""Jobs that restate stored results: the marts after new feeds, and the bills after an audit."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import corrections, quality, reconciliation, suspense, trends
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.marts import BILLING_FACT, USAGE_FACT
from tollgauge.operators.reconciliation import TOLERANCE
from tollgauge.operators.rowsets import max_key
from tollgauge.plans.feeds import apply_feeds
from tollgauge.plans.layers import LEAKAGE_REPORT, SUSPENSE_TABLES
from tollgauge.plans.trend_feeds import refresh_trend_reports
from tollgauge.sources import schemas
from tollgauge.sources.conform import conform_schema
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import checkpoint
from tollgauge.sources.warehouse import MARTS, REPAIRED, REPORTS, SUSPENSE, Warehouse


def correction_bill_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Issue a back-bill or credit for each billing gap and verify that those months reconcile.

    The original and correction lines are written as one table under `repaired/corrections`. A
    second table holds the gaps that cannot be billed because of an unknown customer or month, or an
    amount that does not fit a bill line. The input is not modified, so the job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    reconciled = reconciliation.reconcile_both_ways(
        inputs.usage, inputs.billing, tolerance
    )
    gaps = checkpoint(
        corrections.find_open_gaps(reconciled, inputs.customers, inputs.dates)
    )
    correction_lines = corrections.build_correction_lines(
        gaps, max_key(inputs.billing, "bill_id")
    )
    tables = {
        "fact_billing": inputs.billing.unionByName(
            conform_schema(correction_lines, schemas.BILLING)
        ),
        "held_back": gaps.where(~F.col("billable")).select(reconciled.columns),
    }
    stored = warehouse.write_all(f"{REPAIRED}/corrections", tables)
    expected = gaps.where("billable").select(*CUSTOMER_MONTH, "expected_amt")
    corrected = expected.join(
        reconciliation.monthly_billed(stored["fact_billing"]), CUSTOMER_MONTH, "left"
    )
    mismatch_count = F.count_if(F.zeroifnull("billed_amt") != F.col("expected_amt"))
    quality.require_passed(
        quality.check("corrected_months", corrected, mismatch_count, 0)
    )
    return correction_lines


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Apply both feeds to the stored marts and leakage report, and return old and new categories.

    Only the affected events, days and months are written, separately from the base tables, and
    they are committed atomically. Rerunning or restarting never loses or duplicates rows.
    """
    warehouse = Warehouse(spark, out_dir)
    snapshots = apply_feeds(Inputs(spark, data_dir), warehouse, period_end)
    report = warehouse.read_as_built(REPORTS, LEAKAGE_REPORT)
    before, after = (snapshot.apply(LEAKAGE_REPORT, report) for snapshot in snapshots)
    previous = before.select(
        *CUSTOMER_MONTH, F.col("leakage_category").alias("previous_category")
    )
    return previous.join(after, CUSTOMER_MONTH, "full")


def trend_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Restate the stored rolling usage and revenue drop reports, and return the changed values.

    Pending feeds are applied first, as in `incremental_refresh`. The reports then process all
    feeds since their last refresh in one batch. An interrupted refresh changes nothing, and a
    repeated one returns no rows.
    """
    warehouse = Warehouse(spark, out_dir)
    _, marts = apply_feeds(Inputs(spark, data_dir), warehouse, period_end)
    return trends.moved_figures(*refresh_trend_reports(warehouse, marts))


def suspense_clearance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END,
) -> DataFrame:
    """Summarize the suspense records (excluded from the marts) that the feeds cleared or added.

    Pending feeds are applied first, as in `incremental_refresh`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _, feeds = apply_feeds(inputs, warehouse, period_end)
    customers = feeds.apply(
        "dim_customer", warehouse.read_as_built(MARTS, "dim_customer")
    )
    dimensions = customers, inputs.plans, inputs.dates
    events, lines = (warehouse.read(SUSPENSE, table) for table in SUSPENSE_TABLES)
    rated_events = feeds.apply("rated_events", events.drop("reason").limit(0))
    return suspense.clearance_summary(
        events, rated_events, USAGE_FACT, *dimensions
    ).union(
        suspense.clearance_summary(
            lines, lines.drop("reason").limit(0), BILLING_FACT, *dimensions
        )
    )
