"""Customer dimension transformations: new signups, tenure and lookups for downstream joins."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month, calendar_months_between
from tollgauge.operators.calendar import PERIOD_END, expand_months
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.operators.rowsets import max_key, latest_per_key
from tollgauge.sources import schemas
from tollgauge.sources.conform import normalize_dates

CUSTOMER_ID_FORMAT = "CUST%08d"
CARE_RECORD_ORDER = ("updated_at", "record_id")


def current_customers(customers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of the latest registration for each non-null customer id."""
    valid_customers = customers.where(F.col("customer_id").isNotNull())
    projected = valid_customers.select("customer_id", "customer_key", *columns)
    return latest_per_key(projected, ["customer_id"], ["customer_key"]).drop(
        "customer_key"
    )


def registration_counts(customers: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count `registrations` per customer id, which is the id's fan-out factor in the marts."""
    valid_customers = customers.where(F.col("customer_id").isNotNull())
    return valid_customers.groupBy("customer_id", *group_by).agg(
        F.count("*").alias("registrations")
    )


def churner_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct ids of customers with any registration flagged as churned."""
    return customers.where("churn_flag").select("customer_id").dropna().distinct()


def with_customer_tenure(
    customers: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Compute `tenure_months` from signup to churn, or to `period_end` (exclusive) if active."""
    end_date = F.coalesce("churn_date", F.lit(period_end))
    return customers.withColumn(
        "tenure_months", calendar_months_between("signup_date", end_date)
    )


def with_customer_state(records: DataFrame, period_end: date = PERIOD_END) -> DataFrame:
    """Add the signup date, churn date, churn flag and tenure to customer-care records."""
    with_state = records.withColumns(
        {
            "signup_date": F.col("signup_at"),
            "churn_date": F.col("churn_at"),
            "churn_flag": F.col("churn_at").isNotNull(),
        }
    )
    return with_customer_tenure(
        normalize_dates(with_state, ["signup_date", "churn_date"]), period_end
    )


def latest_care_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each existing customer; a null `updated_at` sorts as oldest."""
    updates = feed.where(F.col("customer_id").isNotNull()).drop("agent_note")
    return latest_per_key(updates, ["customer_id"], CARE_RECORD_ORDER)


def new_customers(
    feed: DataFrame, customers: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Build dimension rows for records with no customer id, continuing from the highest key."""
    signups = feed.where(F.col("customer_id").isNull()).drop("agent_note")
    last_key = max_key(customers, "customer_key")
    keyed = assign_surrogate_keys(signups, "customer_key", ["record_id"], last_key)
    with_id = keyed.withColumn(
        "customer_id", F.format_string(CUSTOMER_ID_FORMAT, "customer_key")
    )
    return with_customer_state(with_id, period_end).select(*schemas.CUSTOMER)


def is_active_in(month: Column) -> Column:
    """Check whether `month` is between the customer's signup and churn months, inclusive."""
    not_churned = F.col("churn_date").isNull() | (month <= F.col("churn_date"))
    return (month >= truncate_to_month("signup_date")) & not_churned


def active_months(customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Explode each row into one row per calendar month `m` from signup to churn, inclusive."""
    return expand_months(
        customers,
        dates,
        truncate_to_month("signup_date"),
        truncate_to_month("churn_date"),
    )
