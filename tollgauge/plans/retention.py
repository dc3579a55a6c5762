"""Jobs that turn churn scores into a weekly watch list and a retention campaign."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tollgauge.models import churn, evaluation
from tollgauge.operators import features, merges, retention
from tollgauge.operators.joins import CheckpointedTable, join_dimension, filter_by_keys
from tollgauge.operators.retention import CAMPAIGN_SEGMENT, CAMPAIGN_TIER
from tollgauge.plans.churn_store import ChurnStore
from tollgauge.plans.layers import WATCH_LIST_VIEW
from tollgauge.plans.views import WatchListView, query_views
from tollgauge.sources.storage import (
    SUCCESS_MARKER,
    checkpoint,
    file_sizes,
    overwrite_partitions,
    write_table,
)
from tollgauge.sources.warehouse import EXPORTS, MARTS, REPORTS

_CAMPAIGN = "retention_campaign"
_EXPORT = "crm_contacts"


def _cohort_activity(store: ChurnStore) -> list[DataFrame]:
    """Return the early-warning cohort's daily usage and billing stats, reusable for any date."""
    customers, _, daily_usage, bills = store.marts
    keys = CheckpointedTable.of(
        retention.early_warning_cohort(customers).select("customer_key")
    )
    return [
        filter_by_keys(daily_usage, keys),
        features.billing_stats(filter_by_keys(bills, keys)),
    ]


def _build_watch_list(
    store: ChurnStore, daily_usage: DataFrame, billing_stats: DataFrame, day: date
) -> DataFrame:
    """Score the early-warning cohort on features as of `day`."""
    customers, plans, *_ = store.marts
    cohort = retention.early_warning_cohort(customers)
    return churn.score_watch_list(
        store.model, cohort, plans, daily_usage, billing_stats, day
    )


def _publish_watch_list(store: ChurnStore, day: date) -> DataFrame:
    customers, *other_marts = store.marts
    cohort = retention.early_warning_cohort(customers)
    watch_list = churn.live_watch_list(store.model, cohort, *other_marts, day)
    watch_list.createOrReplaceTempView(WATCH_LIST_VIEW)
    WatchListView(from_marts=store.from_marts).publish(store.warehouse, WATCH_LIST_VIEW)
    return watch_list


def weekly_churn_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: date | None = None,
) -> DataFrame:
    """Publish a view of new, active customers with complaints, each with a score and an action.

    `report_date` defaults to today. In this session, the view reflects any rebuild of the marts.
    Its definition is also persisted so that other sessions can read it with `read_watch_list`.
    """
    return _publish_watch_list(
        ChurnStore(spark, data_dir, out_dir), report_date or date.today()
    )


def read_watch_list(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = WATCH_LIST_VIEW,
    report_date: date | None = None,
) -> DataFrame:
    """Read a published view from the warehouse in `data_dir`, as of today by default."""
    return query_views(
        spark, data_dir, f"SELECT * FROM `{view.replace('`', '``')}`", report_date
    )


def monitor_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    report_date: date | None = None,
) -> DataFrame:
    """Summarize the weekly watch list by recommended action, as of today by default."""
    store = ChurnStore(spark, data_dir, out_dir)
    day = report_date or date.today()
    return retention.monitor_summary(
        _build_watch_list(store, *_cohort_activity(store), day)
    )


def weekly_alert_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_dates: Sequence[date] = (),
) -> DataFrame:
    """Log critical and high-risk counts per run date (today by default) and return the full log.

    Rerunning a date overwrites only that date's partition.
    """
    store = ChurnStore(spark, data_dir, out_dir)
    path = store.warehouse.path(MARTS, "churn_alert_log")
    daily_usage, billing_stats = map(checkpoint, _cohort_activity(store))
    for day in run_dates or [date.today()]:
        counts = retention.alert_counts(
            _build_watch_list(store, daily_usage, billing_stats, day), day
        )
        alert_log = overwrite_partitions(counts, path, "alert_date")
    return alert_log


def watch_list_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    apply_feed: bool = True,
) -> DataFrame:
    """Write the watch list and return who entered, left or became critical since the previous one.

    `run_date` defaults to today. With `apply_feed`, customer care updates are merged in first. The
    list and its new critical alerts are partitioned by date; a rerun overwrites only that date.
    """
    store = ChurnStore(spark, data_dir, out_dir)
    day = run_date or date.today()
    inputs = store.inputs
    customers = store.inputs.customers
    if apply_feed:
        customers = merges.merge_customers(customers, inputs.read("customer_feed"))
    cohort = store.warehouse.write(
        MARTS, "watch_cohort", retention.early_warning_cohort(customers)
    )
    usage, bills = (
        join_dimension(
            df, cohort.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        for df in (inputs.usage, inputs.billing)
    )
    features_df = features.churn_features_from_raw(
        usage, bills, cohort, inputs.plans, inputs.dates, day
    )
    scored = churn.score_churn(store.model, features_df.dropna(subset="monthly_rental"))
    watch_list = cohort.select("customer_key", "customer_id").join(
        scored.select("customer_key", "churn_probability"), "customer_key"
    )

    table_path = store.warehouse.path(MARTS, "watch_lists")
    partition = f"run_date={day}"
    current = write_table(watch_list, f"{table_path}/{partition}")
    partitions = [
        marker.split("/")[-2]
        for marker in file_sizes(spark, f"{table_path}/*/{SUCCESS_MARKER}")
    ]
    prev_partition = max(
        (name for name in partitions if name < partition), default=None
    )
    previous = (
        spark.read.parquet(f"{table_path}/{prev_partition}")
        if prev_partition
        else current.limit(0)
    )
    changes = retention.watch_list_changes(previous, current)
    alerts_path = store.warehouse.path(MARTS, "critical_alerts")
    write_table(changes.where("new_critical"), f"{alerts_path}/{partition}")
    return changes


def _build_campaign(store: ChurnStore, segment: str, tier: str) -> DataFrame:
    cohort = retention.campaign_cohort(store.features, segment, tier)
    scored = churn.score_churn(store.model, cohort)
    return retention.retention_campaign(scored, store.customers, datetime.now(UTC))


def _get_or_build_campaign(store: ChurnStore, segment: str, tier: str) -> DataFrame:
    lineage = store.scoring_lineage.plus(segment=segment, tier=tier)
    return store.warehouse.provide(
        MARTS, _CAMPAIGN, lineage, lambda: _build_campaign(store, segment, tier)
    )


def _get_or_refresh_last_campaign(store: ChurnStore) -> DataFrame:
    """Return the campaign for the last stored cohort, rescored if the marts or model changed."""
    lineage = store.warehouse.lineage(MARTS, _CAMPAIGN)
    if lineage:
        return _get_or_build_campaign(
            store, lineage.sources["segment"], lineage.sources["tier"]
        )
    return _get_or_build_campaign(store, CAMPAIGN_SEGMENT, CAMPAIGN_TIER)


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segment: str = CAMPAIGN_SEGMENT,
    tier: str = CAMPAIGN_TIER,
) -> DataFrame:
    """Write the at-risk customers in one segment and tier, with offer, priority and channel."""
    store = ChurnStore(spark, data_dir, out_dir)
    lineage = store.scoring_lineage.plus(segment=segment, tier=tier)
    return store.warehouse.write(
        MARTS, _CAMPAIGN, _build_campaign(store, segment, tier), lineage
    )


def campaign_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the stored campaign by tier, offer and channel, with the billed value at risk."""
    return retention.campaign_summary(
        _get_or_refresh_last_campaign(ChurnStore(spark, data_dir, out_dir))
    )


def crm_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored campaign's contact list for customer care, most urgent first."""
    store = ChurnStore(spark, data_dir, out_dir)
    contacts = retention.contact_list(_get_or_refresh_last_campaign(store))
    store.warehouse.write(
        EXPORTS, _EXPORT, contacts, store.warehouse.lineage(MARTS, _CAMPAIGN)
    )
    return contacts


def _active_scores(store: ChurnStore, segment: str, tier: str) -> DataFrame:
    eligible = retention.is_targeted(segment, tier).alias("campaign_eligible")
    active = store.scored().where("NOT churn_flag")
    ids = store.customers.select("customer_key", "customer_id")
    return active.select("customer_key", "churn_probability", eligible).join(
        ids, "customer_key"
    )


def retention_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    from_marts: str | None = None,
    segment: str = CAMPAIGN_SEGMENT,
    tier: str = CAMPAIGN_TIER,
) -> DataFrame:
    """Run the retention pipeline: marts, training, watch list, campaign and contact export.

    The marts come from the input tables, or from the `from_marts` warehouse with its feeds applied.
    Each output records its mart and model versions as lineage. A repeated or resumed run reuses
    the outputs for which both are current and rebuilds the stale ones. Returns the stored score
    and status of every active customer.
    """
    store = ChurnStore(spark, data_dir, out_dir, from_marts)
    day = run_date or date.today()
    store.bring_up_to_date()
    lineage = store.scoring_lineage
    get_or_build = store.warehouse.provide
    watch_list_lineage = lineage.plus(report_date=day)
    campaign_lineage = lineage.plus(segment=segment, tier=tier)

    def compute_metrics() -> DataFrame:
        return evaluation.evaluation_metrics(store.scored().where("held_out"))

    def compute_feature_importance() -> DataFrame:
        return churn.CHURN.importance(store.model, spark)

    get_or_build(REPORTS, "churn_model_metrics", lineage, compute_metrics)
    get_or_build(
        REPORTS, "churn_feature_importance", lineage, compute_feature_importance
    )
    scores = get_or_build(
        MARTS,
        "churn_scores",
        campaign_lineage,
        lambda: _active_scores(store, segment, tier),
    )
    watch_list = get_or_build(
        MARTS,
        WATCH_LIST_VIEW,
        watch_list_lineage,
        lambda: _publish_watch_list(store, day),
    )
    campaign = _get_or_build_campaign(store, segment, tier)
    contacts = get_or_build(
        MARTS, "contacts", campaign_lineage, lambda: retention.ranked_contacts(campaign)
    )
    get_or_build(
        EXPORTS,
        _EXPORT,
        campaign_lineage,
        lambda: contacts.sort("contact_order").drop("customer_key"),
    )
    return retention.retention_overview(scores, watch_list, contacts)
