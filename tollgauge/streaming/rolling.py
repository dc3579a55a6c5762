"""Per-customer spend over a rolling window of days, maintained in Spark's keyed state store.

Each micro-batch looks up state only for the event IDs and customer groups it contains. Spark does
no partial aggregation before these two stateful operators, so each Arrow batch is pre-aggregated to
prevent task skew from high-volume accounts or heavily duplicated events.

Serializing state to Python costs far more than updating a window, so customers are hashed by ID
into shared state groups, and amounts are passed as integer cents.

Functions that run on executors are nested, so executors do not need this package installed.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tollgauge.functions.money import AMOUNT, TOTAL
from tollgauge.operators.trends import ROLLING_DAYS
from tollgauge.sources.schemas import to_ddl

STATE_GROUPS = 65_536

# JSON object mapping each hex-encoded customer ID to its (day, cents) pairs.
_STATE_SCHEMA = "windows string"
# Cap the rows per aggregation so that a 64-bit sum of cents cannot overflow.
_ROWS_PER_AGGREGATION = 1_000_000
_SPEND_SCHEMA = {
    "customer": "binary",
    "last_day": "int",
    "usage_days": "bigint",
    "charge": TOTAL,
}


def rolling_spend(
    events: DataFrame, window_days: int = ROLLING_DAYS, groups: int = STATE_GROUPS
) -> DataFrame:
    """Return an update-mode stream of `customer_id`, `last_usage_date`, `usage_days` and `charge`.

    A customer's window covers the `window_days` days ending on their latest usage date. It only
    moves forward, so their state holds at most that many daily totals. Events are deduplicated by
    `usage_id`, however late a duplicate arrives. Events with a null customer or date are dropped,
    and a null charge is treated as 0.

    Customers are hashed into at most `groups` state groups. This value must not change across
    restarts of a stream.
    """
    if window_days < 1:
        raise ValueError("a window needs at least one day")

    def update_windows(
        _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        cents_by_customer = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            columns = (batch[name].tolist() for name in ("customer", "day", "cents"))
            for customer, day, cents in zip(*columns):
                cents_by_customer[customer][day] += cents
        windows = json.loads(*state.get) if state.exists else {}
        totals = []
        for customer, daily_cents in cents_by_customer.items():
            for day, cents in windows.get(customer.hex(), ()):
                daily_cents[day] += cents
            last_day = max(daily_cents)
            window = {
                day: cents
                for day, cents in daily_cents.items()
                if last_day - day < window_days
            }
            windows[customer.hex()] = list(window.items())
            charge = Decimal(sum(window.values())).scaleb(-2)
            totals.append((customer, last_day, len(window), charge))
        state.update((json.dumps(windows, separators=(",", ":")),))
        yield pd.DataFrame(totals, columns=list(_SPEND_SCHEMA))

    # Cast IDs to binary, since Python cannot decode an ID that is not valid UTF-8.
    encoded_events = events.dropna(subset=["customer_id", "usage_date"]).select(
        "usage_id",
        F.col("customer_id").cast("binary").alias("customer"),
        F.unix_date("usage_date").alias("day"),
        (F.zeroifnull("expected_charge").cast(AMOUNT) * 100)
        .cast("bigint")
        .alias("cents"),
    )
    deduped_events = (
        _preaggregate_batches(encoded_events)
        .dropDuplicates(["usage_id"])
        .drop("usage_id")
    )
    group_key = F.pmod(F.hash("customer"), F.lit(groups))
    grouped_events = (
        _preaggregate_batches(deduped_events, "cents")
        .withColumn("group", group_key)
        .groupBy("group")
    )
    spend = grouped_events.applyInPandasWithState(
        update_windows,
        to_ddl(_SPEND_SCHEMA),
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return spend.select(
        F.col("customer").cast("string").alias("customer_id"),
        F.date_from_unix_date("last_day").alias("last_usage_date"),
        "usage_days",
        "charge",
    )


def _preaggregate_batches(df: DataFrame, *sum_cols: str) -> DataFrame:
    """Sum `sum_cols` by all other columns within each Arrow batch; deduplicate if none are given."""
    keys = [column for column in df.columns if column not in sum_cols]
    output_cols = [
        f"{column}_sum" if column in sum_cols else column for column in df.columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            pa.table(batch).to_batches(_ROWS_PER_AGGREGATION) for batch in batches
        )
        for batch in chain.from_iterable(chunks):
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            sums = grouped.aggregate([(column, "sum") for column in sum_cols]).select(
                output_cols
            )
            yield from sums.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
