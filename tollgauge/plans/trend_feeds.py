"""Incrementally refresh the two trend reports from the marts, on an independent schedule.

The reports have their own change log, whose commits record how many mart feeds were processed.
Feeds therefore never block on the reports, and one refresh catches up on any number of feeds. Only
the customers in those feeds are recomputed, and only changed rows are written.
"""

from functools import partial

from pyspark.sql import DataFrame

from tollgauge.operators import billing, trends
from tollgauge.operators.joins import null_safe_semi_join
from tollgauge.operators.marts import with_customer_keys
from tollgauge.operators.rowsets import changed_rows
from tollgauge.operators.screens import BloomFilter
from tollgauge.plans import layers
from tollgauge.plans.layers import DROPS_REPORT, ROLLING_REPORT, TREND_REPORTS
from tollgauge.sources.feed_log import CHANGE_KEYS, REMOVED, FeedLog
from tollgauge.sources.lineage import Lineage
from tollgauge.sources.storage import materialize, run_concurrently
from tollgauge.sources.warehouse import MARTS, REPORTS, Warehouse


def refresh_trend_reports(warehouse: Warehouse, marts: FeedLog) -> list[DataFrame]:
    """Update the `TREND_REPORTS` to a snapshot of the marts and return the `changed_rows` of each.

    Any report missing for these marts is built first. Both reports are committed atomically.
    """
    lineage = layers.trend_lineage(marts.built)
    snapshot = warehouse.feeds(lineage)
    next_snapshot = snapshot.begin()
    seen = int(snapshot.lineage.sources.get("feeds", 0))

    def get_or_build_report(report: str) -> DataFrame:
        build = partial(layers.trend_definition, warehouse, report)
        return snapshot.apply(
            report, warehouse.provide(REPORTS, report, lineage, build)
        )

    if seen >= marts.count:
        empty_reports = {
            report: get_or_build_report(report).limit(0) for report in TREND_REPORTS
        }
        return [
            changed_rows(df, df, CHANGE_KEYS[report])
            for report, df in empty_reports.items()
        ]

    bills = warehouse.read_as_built(MARTS, "fact_billing")
    customers = marts.apply(
        "dim_customer", warehouse.read_as_built(MARTS, "dim_customer")
    )
    restatements = {
        ROLLING_REPORT: partial(_restate_rolling_usage, customers),
        DROPS_REPORT: partial(_restate_revenue_drops, bills),
    }

    def restate(report: str) -> DataFrame:
        diff = materialize(
            restatements[report](get_or_build_report(report), marts, seen)
        )
        deletes = diff.where("later IS NULL").select("earlier.*")
        next_snapshot.write(
            report, diff.where("later IS NOT NULL").select("later.*"), touched=deletes
        )
        return diff

    changes = run_concurrently(
        warehouse.spark, *[partial(restate, name) for name in TREND_REPORTS]
    )
    next_snapshot.commit(Lineage.of(feeds=marts.count, marts=marts.lineage.version))
    return changes


def _restate_rolling_usage(
    customers: DataFrame, report: DataFrame, marts: FeedLog, seen: int
) -> DataFrame:
    """Compute rolling usage changes from the report's daily charges, avoiding a daily mart scan."""
    empty_df = report.select(
        "customer_key", "customer_id", "usage_date", "daily_charge"
    ).limit(0)
    changed_days = marts.changes("fact_usage_daily", empty_df.schema, seen)
    deletes = changed_days.where(REMOVED).select("customer_id", "usage_date")
    upserts = marts.apply("fact_usage_daily", empty_df, seen)
    previous = BloomFilter.of(_distinct_customer_ids(changed_days)).candidates(report)
    return trends.rolling_changes(
        previous, with_customer_keys(deletes, customers), upserts
    )


def _restate_revenue_drops(
    bills: DataFrame, report: DataFrame, marts: FeedLog, seen: int
) -> DataFrame:
    """Compute revenue drop changes. Feeds only append bill lines, so each carries its customer."""
    customers = _distinct_customer_ids(
        marts.changes("fact_billing", bills.schema, seen)
    )
    bloom_filter = BloomFilter.of(customers)
    lines = null_safe_semi_join(
        marts.apply("fact_billing", bloom_filter.candidates(bills)), customers
    )
    previous = null_safe_semi_join(bloom_filter.candidates(report), customers)
    recomputed = trends.revenue_drops(billing.monthly_revenue(lines))
    return changed_rows(previous, recomputed, CHANGE_KEYS[DROPS_REPORT])


def _distinct_customer_ids(changes: DataFrame) -> DataFrame:
    return materialize(changes.select("customer_id").distinct())
