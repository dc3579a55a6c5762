"""Streaming job that updates the churn early-warning list between weekly runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.models import churn
from tollgauge.operators import customers, features, retention
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.joins import BucketedTable
from tollgauge.plans.churn_store import ChurnStore
from tollgauge.streaming.runner import StreamJob

_ALERTS_SCHEMA = {
    "customer_id": "string",
    "record_id": "bigint",
    "complaint_count": "bigint",
    "churn_probability": "double",
    "risk_tier": "string",
}


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Add, rescore and remove customers on the early-warning list as care records arrive.

    A customer who no longer qualifies keeps a tombstone row with a null score. It excludes them
    from the list and prevents an older, late-arriving record from adding them back.
    """
    job = StreamJob(spark, data_dir, out_dir, "churn_alerts")
    table = job.table(
        _ALERTS_SCHEMA | {"updated_at": "timestamp_ntz"},
        ["customer_id"],
        customers.CARE_RECORD_ORDER,
    )
    store = ChurnStore(spark, data_dir, job.warehouse.root)
    model = store.model
    current_keys = job.inputs.customers.groupBy("customer_id").agg(
        F.max("customer_key").alias("customer_key")
    )
    current_features = store.features.join(current_keys, "customer_key")
    activity_features = current_features.select(
        "customer_id", *features.ACTIVITY_FEATURES
    )
    activity_lookup = BucketedTable.of(activity_features, "customer_id")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = customers.with_customer_state(
            customers.latest_care_records(batch_df), period_end
        )
        activity_df = activity_lookup.rows_for(batch_df)
        features_df = features.with_features(
            states, job.inputs.plans, activity_df, by="customer_id"
        )
        should_alert = (
            retention.is_early_warning() & F.col("monthly_rental").isNotNull()
        )
        scored_df = churn.score_churn(model, features_df).withColumn(
            "churn_probability", F.when(should_alert, F.col("churn_probability"))
        )
        table.upsert(scored_df.withColumn("risk_tier", retention.risk_tier()), batch_id)

    job.run(job.source("customer_feed").drop("agent_note"), score_batch)
    return table.read().dropna(subset="churn_probability").select(*_ALERTS_SCHEMA)
