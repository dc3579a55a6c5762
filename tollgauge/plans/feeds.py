"""Incrementally update the marts and the leakage report from the usage and customer feeds.

Only the customers, events, customer-days and customer-months affected by a feed are recomputed and
written. The update never reads the raw facts: a new customer's rows come from the suspense tables,
and other events are looked up in the usage mart by id range or month.

The marts are scanned but not shuffled. A `BloomFilter` selects candidate rows, which are aggregated
before the exact join with the affected days and months.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.operators import marts, merges, rating
from tollgauge.operators.customers import CARE_RECORD_ORDER, latest_care_records
from tollgauge.operators.joins import CheckpointedTable, null_safe_semi_join
from tollgauge.operators.reconciliation import reconcile
from tollgauge.operators.screens import BloomFilter
from tollgauge.operators.staging import stage_table
from tollgauge.plans import layers
from tollgauge.plans.layers import LEAKAGE_REPORT
from tollgauge.sources.feed_log import REMOVED, FeedLog
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.storage import materialize, run_concurrently
from tollgauge.sources.warehouse import (
    MARTS,
    MONTH_FOLDER,
    REPORTS,
    SUSPENSE,
    Warehouse,
)

_CUSTOMER_DAY = ["customer_id", "usage_date"]
_CHARGE_COLUMNS = ["usage_id", *_CUSTOMER_DAY, "expected_charge"]


def apply_feeds(
    raw: Inputs, warehouse: Warehouse, period_end: date
) -> tuple[FeedLog, FeedLog]:
    """Apply new records from both feeds and return the feed log states before and after.

    Any marts, suspense tables or leakage report missing for these inputs are built first. Feed
    files may accumulate or be replaced by the next delivery; the last applied files are not reread.
    """
    mart_lineage = layers.mart_lineage(raw)
    usage, bills, *_ = layers.get_or_build_marts(
        raw, warehouse, (*layers.FACTS, *layers.DIMENSIONS)
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.provide,
            REPORTS,
            LEAKAGE_REPORT,
            mart_lineage,
            lambda: reconcile(usage, bills),
        ),
        partial(layers.store_suspense, raw, warehouse),
    )

    before = warehouse.feeds(mart_lineage)
    feed_lineage = raw.lineage("usage_feed", "customer_feed").plus(
        period_end=period_end
    )
    if before.lineage.includes(feed_lineage):
        return before, before
    transition = _FeedTransition(raw, warehouse, before, before.begin())
    new_customer_ids = transition.restate_customers(period_end)
    transition.restate_bills(new_customer_ids)
    affected_days, event_id_filter = transition.restate_events(new_customer_ids)
    scope = transition.months_of(affected_days, event_id_filter)
    run_concurrently(
        warehouse.spark,
        partial(transition.restate_days, affected_days, scope),
        partial(transition.restate_verdicts, scope),
    )
    transition.after.commit(feed_lineage)
    return before, transition.after


@dataclass(frozen=True)
class _CustomerMonthScope:
    """Affected customer-months and the base usage and billing rows that pass their Bloom filter.

    `settled` events are unaffected by any feed; `revisable` events may have been replaced by one.
    """

    keys: DataFrame
    screen: BloomFilter
    settled: DataFrame
    revisable: DataFrame
    bills: DataFrame


@dataclass(frozen=True)
class _FeedTransition:
    """A transition between feed log states. Restate a table before reading it from `after`."""

    raw: Inputs
    warehouse: Warehouse
    before: FeedLog
    after: FeedLog

    def restate_customers(self, period_end: date) -> DataFrame:
        """Upsert care records into the customer dimension and return the inserted ids."""
        incoming = latest_care_records(self.raw.read("customer_feed"))
        care_records = self._take_newer(
            "care_records", incoming, "customer_id", *CARE_RECORD_ORDER
        )
        customers = self._mart(self.before, "dim_customer")
        changes = merges.customer_changes(customers, care_records, period_end)
        self.after.write(
            "dim_customer", stage_table("dim_customer", changes.drop("origin"))
        )
        return materialize(
            changes.where(F.col("origin") == merges.INSERTED).select("customer_id")
        )

    def restate_bills(self, new_customer_ids: DataFrame) -> None:
        """Load new customers' bill lines from suspense into the billing fact."""
        lines = stage_table(
            "fact_billing",
            null_safe_semi_join(self._suspense("bill_lines"), new_customer_ids),
        )
        fact_df = marts.billing_fact(lines, *self._dimensions())
        self.after.write(
            "fact_billing",
            fact_df.withColumn(MONTH_FOLDER, truncate_to_month("bill_month")),
        )

    def restate_events(
        self, new_customer_ids: DataFrame
    ) -> tuple[DataFrame, BloomFilter]:
        """Apply the usage feed and return the customer-days that gain or lose an event.

        Also returns a Bloom filter of all event ids affected by this or an earlier feed.
        """
        incoming = rating.rate_feed(self.raw.read("usage_feed"), self.raw.plans)
        rated = self._take_newer("rated_events", incoming, "usage_id", "record_id")
        suspense_events = self._usage(
            self.before, self._suspense("events"), new_customer_ids
        )
        events = materialize(merges.merge_usage(suspense_events, rated))
        fact_df = marts.usage_fact(
            stage_table("fact_usage", events), *self._dimensions()
        )
        fact_df = fact_df.withColumn(MONTH_FOLDER, truncate_to_month("usage_date"))
        self.after.write(
            "fact_usage", fact_df, touched=events.select("usage_id").distinct()
        )
        tombstones = self.after.changes("fact_usage", fact_df.schema).where(REMOVED)
        event_id_filter = BloomFilter.of(tombstones.select("usage_id"))
        min_id, max_id = rated.agg(F.min("usage_id"), F.max("usage_id")).first()
        events_in_range = self._built("fact_usage").where(
            F.col("usage_id").between(min_id, max_id)
        )
        candidates = materialize(
            event_id_filter.candidates(self._with_suspense(events_in_range))
        )
        replaced = self._usage(self.before, candidates, rated.select("usage_id"))
        affected_days = events.select(_CUSTOMER_DAY).union(
            replaced.select(_CUSTOMER_DAY)
        )
        return (
            materialize(affected_days.dropna(subset="customer_id").distinct()),
            event_id_filter,
        )

    def months_of(
        self, affected_days: DataFrame, event_id_filter: BloomFilter
    ) -> _CustomerMonthScope:
        """Build the customer-month scope of the affected days in one scan of just their partitions."""
        calendar = self.raw.dates.select(F.col("date").alias("usage_date"))
        month = truncate_to_month("usage_date").alias(MONTH_FOLDER)
        keys = materialize(
            null_safe_semi_join(affected_days, calendar)
            .select("customer_id", month)
            .distinct()
        )
        partitions = [row[0] for row in keys.select(MONTH_FOLDER).distinct().collect()]
        key_filter = BloomFilter.of(keys)
        usage, bills = (
            key_filter.candidates(
                self._built(table).where(F.col(MONTH_FOLDER).isin(partitions))
            )
            for table in ("fact_usage", "fact_billing")
        )
        charges = usage.select("customer_key", MONTH_FOLDER, *_CHARGE_COLUMNS)
        flagged = materialize(event_id_filter.mark(charges, "revisable"))
        settled, revisable = (
            flagged.where(predicate).select(charges.columns)
            for predicate in ("NOT revisable", "revisable")
        )
        return _CustomerMonthScope(keys, key_filter, settled, revisable, bills)

    def restate_days(
        self, affected_days: DataFrame, scope: _CustomerMonthScope
    ) -> None:
        """Recompute daily usage totals for the affected customer-days."""
        customers, *_ = self._dimensions()
        duplicates = CheckpointedTable.of(
            marts.duplicate_registrations(self._built("dim_customer"))
        )
        settled, revisable = (
            df.join(duplicates.join_side, "customer_key", "left_anti").select(
                _CHARGE_COLUMNS
            )
            for df in (scope.settled, scope.revisable)
        )
        usage = settled.union(
            self.after.apply("rated_events", self._with_suspense(revisable))
        )
        daily_df = marts.daily_usage(
            BloomFilter.of(affected_days).candidates(usage), customers
        )
        self.after.write(
            "fact_usage_daily",
            null_safe_semi_join(materialize(daily_df), affected_days),
            touched=affected_days,
        )

    def restate_verdicts(self, scope: _CustomerMonthScope) -> None:
        """Recompute the leakage report for the affected customer-months."""
        revised = scope.screen.candidates(
            self.after.apply("fact_usage", scope.revisable)
        )
        bills = scope.screen.candidates(self.after.apply("fact_billing", scope.bills))
        reconciled = reconcile(scope.settled.union(revised), bills)
        affected_keys = scope.keys.toDF("customer_id", "m")
        updates = reconciled.join(affected_keys, affected_keys.columns)
        self.after.write(LEAKAGE_REPORT, updates, affected_keys)

    def _take_newer(
        self, table: str, incoming: DataFrame, key: str, *order_by: str
    ) -> DataFrame:
        """Write and return the records that no earlier feed has delivered or superseded."""
        existing = self.before.apply(table, incoming.limit(0))
        return self.after.write(
            table, merges.filter_newer_records(incoming, existing, key, order_by)
        )

    def _usage(
        self, state: FeedLog, base_events: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Return events matching `keys` as of `state`; `base_events` must include all base matches."""
        matched = null_safe_semi_join(base_events, keys)
        return (
            null_safe_semi_join(state.apply("rated_events", matched), keys)
            if state.count
            else matched
        )

    def _with_suspense(self, mart_events: DataFrame) -> DataFrame:
        """Union the charge columns of the given mart events and all events in suspense."""
        return mart_events.select(_CHARGE_COLUMNS).union(
            self._suspense("events").select(_CHARGE_COLUMNS)
        )

    def _suspense(self, table: str) -> DataFrame:
        return self.warehouse.read_as_built(SUSPENSE, table).drop("reason")

    def _built(self, table: str) -> DataFrame:
        return self.warehouse.read_as_built(MARTS, table)

    def _mart(self, state: FeedLog, table: str) -> DataFrame:
        return state.apply(table, self._built(table))

    def _dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self._mart(self.after, "dim_customer"), self.raw.plans, self.raw.dates
