"""Change detection and upserts for applying a feed to an existing table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.money import TOTAL, total
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.customers import with_customer_state, latest_care_records
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.operators.rowsets import distinct_events, max_key, union_all
from tollgauge.sources import schemas

INSERTED = "INSERTED"
UPDATED = "UPDATED"
KEPT = "KEPT"


def filter_newer_records(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or sort after the existing row (nulls first)."""
    version = F.struct(*order_by)
    joined = incoming.join(existing.select(key, version.alias("_known")), key, "left")
    return joined.where(F.isnull("_known") | (version > F.col("_known"))).select(
        incoming.columns
    )


def usage_changes(existing: DataFrame, rated: DataFrame) -> DataFrame:
    """Tag each rated event as an insert or update in `origin`, reading only IDs from `existing`."""
    existing_ids = existing.select("usage_id", F.lit(UPDATED).alias("origin"))
    joined = rated.select(*schemas.USAGE).join(existing_ids, "usage_id", "left")
    return joined.fillna({"origin": INSERTED})


def customer_changes(
    existing: DataFrame, feed: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Return dimension updates and inserts from the latest care records, tagged with `origin`.

    Every registration of an existing ID keeps its surrogate key. New IDs get the next free keys.
    """
    latest = with_customer_state(latest_care_records(feed), period_end)
    updated = join_dimension(
        existing.select("customer_key", "customer_id"), latest, "customer_id"
    )
    unmatched = latest.join(
        existing.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    last_key = max_key(existing, "customer_key")
    inserted = assign_surrogate_keys(
        unmatched, "customer_key", ["customer_id"], last_key
    )
    return union_all(
        df.select(*schemas.CUSTOMER, F.lit(origin).alias("origin"))
        for origin, df in ((UPDATED, updated), (INSERTED, inserted))
    )


def merge_customers(
    existing: DataFrame, feed: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Upsert `customer_changes` into the customer dimension and return the full table."""
    changes = customer_changes(existing, feed, period_end).drop("origin")
    return changes.unionByName(existing.join(changes, "customer_key", "left_anti"))


def merge_usage(usage: DataFrame, rated: DataFrame) -> DataFrame:
    """Upsert rated events, replacing all rows with their IDs. Duplicates of other IDs remain."""
    events = rated.select(*schemas.USAGE)
    return events.unionByName(
        usage.join(events.select("usage_id"), "usage_id", "left_anti")
    )


def usage_adjustments(usage: DataFrame, rated: DataFrame) -> DataFrame:
    """Compute how merging `rated` would change the expected charge per customer-month.

    A correction that moves an event to another month adjusts both the old and the new month.
    """
    group_columns = ["customer_id", truncate_to_month("usage_date").alias("m")]
    charge = F.col("expected_charge")
    replaced_ids = rated.select("usage_id", F.lit(True).alias("replaced"))
    existing = (
        distinct_events(usage, *group_columns, charge.alias("before_amt"))
        .join(replaced_ids, "usage_id", "left")
        .withColumn(
            "after_amt", F.when(F.col("replaced").isNull(), F.col("before_amt"))
        )
    )
    incoming = rated.select(*group_columns, charge.alias("after_amt"))
    return (
        union_all([existing, incoming])
        .dropna(subset=CUSTOMER_MONTH)
        .groupBy(CUSTOMER_MONTH)
        .agg(
            total("before_amt").alias("before_amt"),
            total("after_amt").alias("after_amt"),
        )
        .withColumn(
            "adjustment_amt", (F.col("after_amt") - F.col("before_amt")).cast(TOTAL)
        )
        .where(F.col("adjustment_amt") != 0)
    )
