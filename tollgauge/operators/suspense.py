"""The suspense account: tracks fact rows excluded from the marts and how they are cleared.

Every loaded row is either in a mart or in suspense. Amounts in suspense are excluded from reports
until the customer is registered or the event is resent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.money import total
from tollgauge.operators.customers import registration_counts
from tollgauge.operators.joins import count_matches
from tollgauge.operators.load_audits import match_dimensions
from tollgauge.operators.marts import FactSpec
from tollgauge.operators.rowsets import union_all
from tollgauge.operators.screens import BloomFilter
from tollgauge.sources.storage import materialize

NO_PLAN = "NO_PLAN"
NO_DATE = "NO_DATE"
NO_CUSTOMER = "NO_CUSTOMER"

REPLACED = "REPLACED"
RELEASED = "RELEASED"
HELD = "HELD"
ADDED = "ADDED"


def suspects(
    df: DataFrame,
    fact: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Pre-filter to all `suspense_rows` plus a few false positives, shuffling only customer ids."""
    customer_ids = df.select("customer_id").distinct()
    # Avoid an anti join: Spark would push it below the deduplication and shuffle every row's id.
    id_counts = customer_ids.join(registration_counts(customers), "customer_id", "left")
    unknown_ids = materialize(
        id_counts.where(F.isnull("registrations")).select("customer_id")
    )
    matched = BloomFilter.of(unknown_ids).mark(df, "may_be_unknown")
    matched = count_matches(matched, "plan_id", plans.select("plan_id"), "plans")
    matched = count_matches(matched, fact.date, dates.select("date"), "dates")
    candidates = matched.where("may_be_unknown OR plans = 0 OR dates = 0")
    return materialize(candidates.select(df.columns))


def suspense_rows(
    df: DataFrame,
    fact: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return the full rows excluded from a fact's mart, including duplicates, with one `reason`.

    The customer is checked last, so a `NO_CUSTOMER` row only needs a registration to be released.
    """
    reason = (
        F.when(F.col("plans") == 0, NO_PLAN)
        .when(F.col("dates") == 0, NO_DATE)
        .when(F.col("customers") == 0, NO_CUSTOMER)
    )
    matched = match_dimensions(df, fact, customers, plans, dates)
    return matched.select(*df.columns, reason.alias("reason")).dropna(subset="reason")


def clearance_summary(
    suspense_df: DataFrame,
    incoming_df: DataFrame,
    fact: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return `row_count` and `amount` by month `m`, `reason` and `outcome` for current dimensions.

    A row in `suspense_df` (from `suspense_rows`) is `REPLACED` if its id is in `incoming_df`,
    otherwise `RELEASED` if it only lacked a customer that now exists, and otherwise `HELD`.
    Incoming rows excluded from the mart are `ADDED`. The first three outcomes sum to the opening
    balance, and the last two to the closing balance.
    """
    matched = count_matches(
        suspense_df, fact.id, incoming_df.select(fact.id), "versions"
    )
    matched = count_matches(
        matched, "customer_id", customers.select("customer_id"), "customers"
    )
    outcome = (
        F.when(F.col("versions") > 0, REPLACED)
        .when((F.col("reason") == NO_CUSTOMER) & (F.col("customers") > 0), RELEASED)
        .otherwise(HELD)
    )
    added = suspense_rows(incoming_df, fact, customers, plans, dates).withColumn(
        "outcome", F.lit(ADDED)
    )
    group_cols = [
        F.lit(fact.table).alias("source_table"),
        truncate_to_month(fact.date).alias("m"),
    ]
    return (
        union_all([matched.withColumn("outcome", outcome), added])
        .groupBy(*group_cols, "reason", "outcome")
        .agg(F.count("*").alias("row_count"), total(fact.amount).alias("amount"))
    )
