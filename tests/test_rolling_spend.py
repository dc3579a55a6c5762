"""Tests that rolling spend updates state only for the customers in each micro-batch."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tollgauge.sources import schemas
from tollgauge.streaming.rolling import rolling_spend


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a batch runner that returns changed rows and update counts per stateful operator."""

    def run_batch(events_df, **options):
        landing_dir = str(tmp_path / "landing")
        changed_rows = []
        events_df.coalesce(1).write.parquet(landing_dir, mode="append")
        spend_df = rolling_spend(
            spark.readStream.schema(events_df.schema).parquet(landing_dir), 3, **options
        )
        spend_df = spend_df.withColumn(
            "customer_id", spend_df["customer_id"].cast("binary")
        )
        writer = spend_df.writeStream.foreachBatch(
            lambda batch_df, _: changed_rows.extend(batch_df.collect())
        )
        query = writer.trigger(availableNow=True).start(
            outputMode="update", checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()
        update_counts = sorted(
            operator.numRowsUpdated for operator in query.lastProgress.stateOperators
        )
        return {
            bytes(customer_id): tuple(values) for customer_id, *values in changed_rows
        }, update_counts

    return run_batch


def make_usage_df(spark, *rows):
    columns = ("usage_id", "customer_id", "usage_date", "expected_charge")
    return make_df(spark, schemas.USAGE, [dict(zip(columns, row)) for row in rows])


def date_in_may(day):
    return date(2023, 5, day)


def test_micro_batch_updates_state_only_for_its_keys(spark, deliver):
    other_events = [(100 + i, f"C{i}", date_in_may(1), 1) for i in range(200)]
    first_batch = [
        (1, "A", date_in_may(1), 1),
        (2, "A", date_in_may(2), 2),
        (3, "A", date_in_may(3), None),
        *other_events,
    ]
    changes, update_counts = deliver(
        make_usage_df(
            spark, *first_batch, (4, None, date_in_may(1), 5), (5, "A", None, 5)
        )
    )
    assert changes[b"A"] == (date_in_may(3), 3, 3) and update_counts == [201, 203]

    duplicate_event = (2, "A", date_in_may(2), 2)
    expired_event = (6, "A", date_in_may(1), 50)
    latest_event = (7, "A", date_in_may(4), 8)
    changes, update_counts = deliver(
        make_usage_df(
            spark, duplicate_event, expired_event, latest_event, other_events[0]
        )
    )
    assert changes == {b"A": (date_in_may(4), 3, 10)} and update_counts == [1, 2]


def test_customers_in_same_state_group_have_independent_windows(spark, deliver):
    first_batch = [(i, f"C{i}", date_in_may(1), i) for i in range(50)]
    changes, update_counts = deliver(make_usage_df(spark, *first_batch), groups=2)
    assert changes == {b"C%d" % i: (date_in_may(1), 1, i) for i in range(50)}
    assert update_counts == [2, 50]

    changes, _ = deliver(make_usage_df(spark, (50, "C0", date_in_may(9), 7)), groups=2)
    assert changes == {b"C0": (date_in_may(9), 1, 7)}
    last_batch = [(100 + i, f"C{i}", date_in_may(3), 1) for i in range(50)]
    changes, _ = deliver(make_usage_df(spark, *last_batch), groups=2)
    assert changes.pop(b"C0") == (date_in_may(9), 1, 7)
    assert changes == {b"C%d" % i: (date_in_may(3), 2, i + 1) for i in range(1, 50)}


def test_totals_are_exact_with_hot_keys_duplicates_and_edge_cases(spark, deliver):
    max_charge = Decimal("9999999999.99")
    hot_key_events = [
        (i, "fleet", date_in_may(1 + i % 3), max_charge) for i in range(25_000)
    ]
    edge_cases = [
        (-2, "early", date(1, 1, 1), Decimal("-0.01")),
        (-3, "", date(9999, 12, 31), None),
    ]
    usage_df = make_usage_df(
        spark,
        *hot_key_events,
        *[(-1, "copied", date_in_may(1), 7)] * 25_000,
        *edge_cases,
    )
    # A synthetic single-byte customer ID that is not valid UTF-8.
    invalid_utf8_id = {"customer_id": F.lit(b"\xff").cast("string")}
    changes, _ = deliver(
        usage_df.union(
            make_usage_df(spark, (-4, "", date_in_may(1), 0)).withColumns(
                invalid_utf8_id
            )
        )
    )
    assert changes == {
        b"fleet": (date_in_may(3), 3, 25_000 * max_charge),
        b"copied": (date_in_may(1), 1, 7),
        b"early": (date(1, 1, 1), 1, Decimal("-0.01")),
        b"": (date(9999, 12, 31), 1, 0),
        b"\xff": (date_in_may(1), 1, 0),
    }


def test_rejects_zero_day_window(spark):
    with pytest.raises(ValueError, match="at least one day"):
        rolling_spend(make_usage_df(spark), 0)
