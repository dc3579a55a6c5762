"""Streaming jobs for network records and rated usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.dates import millis_to_timestamp
from tollgauge.functions.money import TOTAL
from tollgauge.operators import marts, rating
from tollgauge.operators.joins import count_matches
from tollgauge.sources import schemas
from tollgauge.streaming.rolling import rolling_spend
from tollgauge.streaming.runner import StreamJob, running_totals

LATE_AFTER_HOURS = 24

_DAILY_USAGE_SCHEMA = {
    "customer_key": "bigint",
    "customer_id": "string",
    "usage_date": "date",
    "daily_charge": TOTAL,
}
_ROLLING_SPEND_SCHEMA = {
    "customer_id": "string",
    "last_usage_date": "date",
    "usage_days": "bigint",
    "rolling_90d_charge": TOTAL,
}
_SWITCH_DAY_SCHEMA = {"received_date": "date", "switch_name": "string"}
_FEED_COUNT_COLUMNS = [
    "record_count",
    "bad_time_count",
    "late_count",
    "early_count",
    "orphan_count",
]


def stream_rate_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate incoming network records and upsert the latest version of each event."""
    job = StreamJob(spark, data_dir, out_dir, "rated_usage")
    schema = {"record_id": "bigint", **schemas.USAGE}
    table = job.table(schema, ["usage_id"], newest_by=["record_id"])

    def upsert_rated_usage(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(rating.rate_feed(batch_df, job.inputs.plans), batch_id)

    job.run(job.source("usage_feed"), upsert_rated_usage)
    return table.read().drop("record_id")


def stream_daily_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily usage mart, with no cutoff for late-arriving events."""
    job = StreamJob(spark, data_dir, out_dir, "daily_usage")
    table = job.table(_DAILY_USAGE_SCHEMA, ["customer_key", "usage_date"])
    job.run(
        marts.daily_usage(job.source("fact_usage"), job.inputs.customers), table.upsert
    )
    return table.read()


def stream_rolling_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's spend over the 90-day window ending on their latest usage date."""
    job = StreamJob(spark, data_dir, out_dir, "rolling_spend")
    table = job.table(_ROLLING_SPEND_SCHEMA, ["customer_id"])
    job.run(
        rolling_spend(job.source("fact_usage")).toDF(*_ROLLING_SPEND_SCHEMA),
        table.upsert,
    )
    return table.read()


def _feed_quality_flags(
    feed_df: DataFrame, customers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return a 0/1 flag per record for each feed quality metric."""
    match_counts_df = count_matches(
        feed_df, "plan_id", plans.select("plan_id"), "plans"
    )
    match_counts_df = count_matches(
        match_counts_df, "customer_id", customers.select("customer_id"), "customers"
    )
    event_time = millis_to_timestamp(F.col("usage_date"))
    received_at = F.col("received_at")
    conditions = {
        "record_count": F.lit(True),
        "bad_time_count": event_time.isNull(),
        "late_count": received_at
        > event_time + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS)),
        "early_count": received_at < event_time,
        "orphan_count": F.least("customers", "plans") == 0,
    }
    return match_counts_df.select(
        received_at.cast("date").alias("received_date"),
        "switch_name",
        *[
            F.zeroifnull(conditions[col_name].cast("bigint")).alias(col_name)
            for col_name in _FEED_COUNT_COLUMNS
        ],
    )


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count late, invalid-timestamp and orphan records per switch and received date.

    The counts surface feed problems before they affect revenue.
    """
    job = StreamJob(spark, data_dir, out_dir, "feed_lateness")
    table = job.table(
        _SWITCH_DAY_SCHEMA | dict.fromkeys(_FEED_COUNT_COLUMNS, "bigint"),
        list(_SWITCH_DAY_SCHEMA),
    )

    def upsert_quality_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = job.first_sightings(batch_df, batch_id, ["record_id"])
        flags_df = _feed_quality_flags(
            new_records_df, job.inputs.customers, job.inputs.plans
        )
        with running_totals(table, flags_df, batch_id) as totals_df:
            table.upsert(totals_df, batch_id)

    job.run(
        job.source("usage_feed").drop("usage_id", "event_type", "units"),
        upsert_quality_counts,
    )
    return table.read()
