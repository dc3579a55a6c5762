"""Build the monthly bill run and the monthly aggregates used by downstream jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.labels import RENTAL, USAGE, has_charge_type
from tollgauge.functions.money import TOTAL
from tollgauge.operators.catalogue import with_base_plan
from tollgauge.operators.customers import current_customers
from tollgauge.operators.ordering import assign_surrogate_keys

CUSTOMER_MONTH = ["customer_id", "m"]


def usage_lines(billing: DataFrame) -> DataFrame:
    """Filter bill lines to usage charges."""
    return billing.where(has_charge_type(USAGE))


def rental_lines(billing: DataFrame) -> DataFrame:
    """Filter bill lines to plan rental charges."""
    return billing.where(has_charge_type(RENTAL))


def rental_history(billing: DataFrame) -> DataFrame:
    """Return rental lines with a non-null `customer_id` and `bill_month`."""
    return rental_lines(billing).dropna(subset=["customer_id", "bill_month"])


def latest_rental_lines(billing: DataFrame, max_lines: int) -> DataFrame:
    """Return each customer's latest `max_lines` rental lines, ranked from 1 in `recency`.

    A constant limit lets Spark keep only the top lines per customer in each task before the
    shuffle. For a limit that varies by customer, filter the result on `recency`.
    """
    recency_window = Window.partitionBy("customer_id").orderBy(
        F.desc("bill_month"), F.desc("bill_id")
    )
    ranked = rental_history(billing).withColumn(
        "recency", F.row_number().over(recency_window)
    )
    latest = ranked.where(F.col("recency") <= max_lines)
    return latest.withColumn("recency", F.col("recency").cast("bigint"))


def billed_months(lines: DataFrame) -> DataFrame:
    """Select `customer_id` and the calendar month `m` of each row's `bill_month`."""
    return lines.select("customer_id", truncate_to_month("bill_month").alias("m"))


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Sum expected usage charges into `expected_amt` by customer and calendar month `m`."""
    grouped = usage.groupBy("customer_id", truncate_to_month("usage_date").alias("m"))
    return grouped.agg(F.sum("expected_charge").cast(TOTAL).alias("expected_amt"))


def monthly_revenue(billing: DataFrame) -> DataFrame:
    """Sum billed amounts into `revenue` by customer and calendar month `m`."""
    grouped = billing.groupBy("customer_id", truncate_to_month("bill_month").alias("m"))
    return grouped.agg(F.sum("billed_amount").cast(TOTAL).alias("revenue"))


def attach_plan(
    monthly: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Add each customer's `base_plan_id` and its `monthly_rental`, null where unknown."""
    base_plans = with_base_plan(customers, plans, "monthly_rental")
    current_plans = current_customers(base_plans, "base_plan_id", "monthly_rental")
    return monthly.join(current_plans, "customer_id", "left")


def _bill_line_struct(charge_type: str, plan_id: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(charge_type).alias("charge_type"),
        plan_id.alias("plan_id"),
        amount.cast(TOTAL).alias("billed_amount"),
    )


def build_bill_lines(
    monthly: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    active_months: DataFrame | None = None,
) -> DataFrame:
    """Build a rental line per customer-month in `monthly`, plus a usage line if charges are due.

    Months without usage are billed only if listed in `active_months` by `customer_id` and `m`.
    """
    billable_months = monthly.dropna(subset=CUSTOMER_MONTH)
    if active_months is not None:
        billable_months = billable_months.join(
            active_months.select(CUSTOMER_MONTH), CUSTOMER_MONTH, "full"
        )
    base_plan = F.col("base_plan_id")
    rental = F.col("monthly_rental")
    lines = F.array(
        _bill_line_struct(RENTAL, F.when(rental.isNotNull(), base_plan), rental),
        _bill_line_struct(USAGE, base_plan, F.col("expected_amt")),
    )
    return (
        attach_plan(billable_months, customers, plans)
        .select("customer_id", F.col("m").alias("bill_month"), F.inline(lines))
        .where((F.col("charge_type") == RENTAL) | (F.col("billed_amount") > 0))
    )


def bill_run(
    monthly: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    active_months: DataFrame | None = None,
) -> DataFrame:
    """Build bill lines with fingerprints and ids, numbered rentals first, by customer and month."""
    lines = build_bill_lines(monthly, customers, plans, active_months)
    keyed = assign_surrogate_keys(
        lines, "bill_id", ["charge_type", "customer_id", "bill_month"]
    )
    return keyed.withColumn("bill_line_hash", bill_line_hash())


def align_bill_months(df: DataFrame) -> DataFrame:
    """Truncate `bill_month` to the first day of the month."""
    return df.withColumn("bill_month", truncate_to_month("bill_month"))


def find_misaligned_bill_months(
    df: DataFrame, table_name: str, id_column: str
) -> DataFrame:
    """Return the rows that `align_bill_months` would change, with their old and new dates."""
    return df.where(F.dayofmonth("bill_month") != 1).select(
        F.lit(table_name).alias("source_table"),
        F.col(id_column).alias("row_id"),
        F.col("bill_month").alias("old_bill_month"),
        truncate_to_month("bill_month").alias("bill_month"),
    )
