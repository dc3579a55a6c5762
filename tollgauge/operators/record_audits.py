"""Data quality audits of the tables that supply model labels: customers and the anomaly ledger."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.labels import normalise_label
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.customers import with_customer_tenure
from tollgauge.operators.joins import count_matches, salted_join


def audit_customers(
    customers: DataFrame, plans: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Return one row per failed data quality check for each customer registration.

    A duplicate ID is the most serious finding: it doubles the customer's rows in the marts, so
    reconciliation classifies any small overcharge as duplicate billing.
    """
    df = with_customer_tenure(
        customers.withColumnRenamed("tenure_months", "stored"), period_end
    )
    df = count_matches(
        df, "customer_id", customers.select("customer_id"), "registrations"
    )
    df = count_matches(df, "base_plan_id", plans.select("plan_id"), "plans")
    signup = F.col("signup_date")
    churn = F.col("churn_date")
    checks = {
        "MISSING_ID": F.col("customer_id").isNull(),
        "REPEATED_ID": F.col("registrations") > 1,
        "UNKNOWN_PLAN": F.col("plans") == 0,
        "MISSING_SIGNUP": signup.isNull(),
        "CHURN_BEFORE_SIGNUP": churn < signup,
        "CHURN_FLAG_MISMATCH": ~F.col("churn_flag").eqNullSafe(churn.isNotNull()),
        "WRONG_TENURE": signup.isNotNull()
        & ~F.col("stored").eqNullSafe(F.col("tenure_months")),
    }
    findings = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return df.select(
        "customer_key", "customer_id", F.explode(findings).alias("finding")
    )


def audit_ledger(ledger: DataFrame, billing: DataFrame) -> DataFrame:
    """Return invalid ledger entries, each with the first check it fails.

    An entry is a duplicate if an earlier one has the same bill line, anomaly type and amount.
    Entries without a `bill_id` skip this check, since they could be separate, real anomalies.
    """
    entries = ledger.select(
        "ledger_id",
        "bill_id",
        "customer_id",
        truncate_to_month("bill_month").alias("m"),
        normalise_label("anomaly_type").alias("anomaly_type"),
        "amount_impact",
    )
    dedup_keys = ["bill_id", "anomaly_type", "amount_impact"]
    first_ids = entries.groupBy(dedup_keys).agg(F.min("ledger_id").alias("first_id"))
    customer_month = F.struct("customer_id", truncate_to_month("bill_month").alias("m"))
    lines = billing.select("bill_id", customer_month.alias("line"))
    null_flags = F.array(
        *map(F.isnull, ["customer_id", "m", "anomaly_type", "amount_impact"])
    )
    finding = (
        F.when(F.array_contains(null_flags, True), "INCOMPLETE")
        .when(F.col("bill_id").isNotNull() & F.col("line").isNull(), "UNKNOWN_LINE")
        .when(F.col("line") != F.struct("customer_id", "m"), "WRONG_LINE")
        .when(F.col("ledger_id") > F.col("first_id"), "REPEATED")
    )
    joined = salted_join(
        salted_join(entries, first_ids, dedup_keys, "left"), lines, "bill_id", "left"
    )
    return joined.select("ledger_id", *dedup_keys, finding.alias("finding")).dropna(
        subset="finding"
    )
