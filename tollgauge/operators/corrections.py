"""Build correction bill lines for gaps found during reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.labels import USAGE
from tollgauge.functions.money import fits_amount_type
from tollgauge.operators.calendar import calendar_months
from tollgauge.operators.customers import current_customers
from tollgauge.operators.joins import count_matches
from tollgauge.operators.leakage import is_flagged
from tollgauge.operators.ordering import assign_surrogate_keys


def find_open_gaps(
    reconciled: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return flagged customer-months with their `base_plan_id`.

    A gap is `billable` if its customer and month are known and it fits the bill amount type.
    """
    known_customers = current_customers(
        customers, "base_plan_id", F.lit(True).alias("known")
    )
    flagged = reconciled.where(is_flagged()).join(
        known_customers, "customer_id", "left"
    )
    is_billable = (
        F.col("known").isNotNull()
        & (F.col("months") > 0)
        & fits_amount_type(F.col("gap"))
    )
    with_month_matches = count_matches(flagged, "m", calendar_months(dates), "months")
    return with_month_matches.select(
        *reconciled.columns, "base_plan_id", is_billable.alias("billable")
    )


def build_correction_lines(gaps: DataFrame, last_bill_id: int) -> DataFrame:
    """Build a back-bill or credit line per billable gap, with an id, fingerprint and `reason`."""
    lines = gaps.where("billable").select(
        "customer_id",
        F.col("m").alias("bill_month"),
        F.lit(USAGE).alias("charge_type"),
        F.col("base_plan_id").alias("plan_id"),
        (-F.col("gap")).alias("billed_amount"),
        F.col("leakage_category").alias("reason"),
    )
    keyed = assign_surrogate_keys(
        lines, "bill_id", ["customer_id", "bill_month"], last_bill_id
    )
    fingerprint = bill_line_hash().alias("bill_line_hash")
    return keyed.select(*keyed.drop("reason").columns, fingerprint, "reason")
