"""Jobs that conform, rate and bill network usage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.money import total
from tollgauge.operators import billing, customers, quality, rating
from tollgauge.operators.rowsets import union_all
from tollgauge.sources import schemas
from tollgauge.sources.conform import try_conform_schema
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import PREPARED, QA, REPAIRED, Warehouse


def conform_usage_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast network records to the usage schema and quarantine those with cast errors."""
    inputs = Inputs(spark, data_dir)
    records = inputs.landed(
        "usage_feed", lambda df: try_conform_schema(df, schemas.USAGE)
    )
    has_error = F.col("cast_error").isNotNull()
    warehouse = Warehouse(spark, out_dir)
    valid_df = warehouse.write(PREPARED, "conformed_usage", records.where(~has_error))
    return valid_df.unionByName(
        warehouse.write(QA, "usage_cast_errors", records.where(has_error))
    )


def rate_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate the latest version of each network event and write the result as a usage table."""
    inputs = Inputs(spark, data_dir)
    records = inputs.landed("usage_feed", rating.typed_records)
    rated = rating.rate_feed(records, inputs.landed("dim_plan", rating.typed_plans))
    return Warehouse(spark, out_dir).write(
        PREPARED, "fact_usage", rated.drop("record_id")
    )


def bill_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    idle_months: bool = False,
) -> DataFrame:
    """Generate rental and usage bill lines from rated usage, each with an id and a hash.

    By default, only months with usage are billed. Set `idle_months` to charge rental in every
    active month.
    """
    inputs = Inputs(spark, data_dir)
    active_months = None
    if idle_months:
        contracts = customers.current_customers(
            inputs.customers, "signup_date", "churn_date"
        )
        active_months = customers.active_months(contracts, inputs.dates)
    monthly_usage = billing.monthly_usage(inputs.usage)
    bills = billing.bill_run(
        monthly_usage, inputs.customers, inputs.plans, active_months
    )
    return Warehouse(spark, out_dir).write(PREPARED, "fact_billing_clean", bills)


def repair_bill_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the bills and ledger with `bill_month` truncated to month start, and list the changes.

    The written copies are validated against the originals; a mismatch raises `FailedChecks`.
    """
    inputs = Inputs(spark, data_dir)
    columns_by_table = {
        "fact_billing": ("bill_id", "billed_amount"),
        "anomaly_ledger": ("ledger_id", "amount_impact"),
    }
    originals = {table: inputs.read(table) for table in columns_by_table}
    repaired_tables = Warehouse(spark, out_dir).write_all(
        REPAIRED,
        {table: billing.align_bill_months(df) for table, df in originals.items()},
    )
    checks, corrections = [], []
    for table, (id_col, amount_col) in columns_by_table.items():
        original = originals[table]
        repaired = repaired_tables[table]
        still_misaligned = billing.find_misaligned_bill_months(repaired, table, id_col)
        checks += [
            quality.check_unchanged(f"{table}_rows", original, repaired, F.count("*")),
            quality.check_unchanged(
                f"{table}_total", original, repaired, total(amount_col)
            ),
            quality.check(f"{table}_alignment", still_misaligned, F.count("*"), 0),
        ]
        corrections.append(billing.find_misaligned_bill_months(original, table, id_col))
    quality.require_passed(union_all(checks))
    return union_all(corrections)
