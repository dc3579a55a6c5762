"""Jobs that incrementally merge a feed into a stored table instead of reloading it."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import history, merges, rating
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.rowsets import deduplicate
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.keyed_table import VERSION, KeyedTable
from tollgauge.sources.warehouse import MARTS, MERGED, Warehouse


def _upsert(
    path: str,
    key: str,
    initial: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert changes into the table at `path`, seeding it from `initial` on the first merge.

    Returns the full table, with each row's `origin` relative to this merge.
    """
    initial = initial.withColumn("origin", F.lit(merges.KEPT))
    table = KeyedTable(initial.sparkSession, path, initial.schema, [key])
    if table.latest_version() is None:
        table.upsert(initial, version=0)
    version = table.latest_version() + 1
    table.upsert(compute_changes(table.read()), version)
    origin = F.when(F.col(VERSION) == version, F.col("origin")).otherwise(merges.KEPT)
    return table.read_versioned().withColumn("origin", origin).drop(VERSION)


def merge_usage_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly rated and corrected events into a stored copy of the usage table."""
    inputs = Inputs(spark, data_dir)
    rated = rating.rate_feed(inputs.read("usage_feed"), inputs.plans)
    return _upsert(
        Warehouse(spark, out_dir).folder(MERGED, "fact_usage"),
        "usage_id",
        deduplicate(inputs.usage, ["usage_id"]),
        lambda usage: merges.usage_changes(usage, rated),
    )


def merge_customer_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Upsert care updates into a stored copy of the customer dimension, preserving surrogate keys."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.read("customer_feed")
    return _upsert(
        Warehouse(spark, out_dir).folder(MERGED, "dim_customer"),
        "customer_key",
        inputs.customers,
        lambda customers: merges.customer_changes(customers, feed, period_end),
    )


def late_usage_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate monthly back-billing or credits for late-arriving and corrected events."""
    inputs = Inputs(spark, data_dir)
    rated = rating.rate_feed(inputs.read("usage_feed"), inputs.plans)
    return merges.usage_adjustments(inputs.usage, rated)


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer region, segment, plan and churn for as-of reporting."""
    inputs = Inputs(spark, data_dir)
    versions = history.build_customer_scd2(
        inputs.customers, inputs.read("customer_feed")
    )
    return Warehouse(spark, out_dir).write(MARTS, "customer_history", versions)
