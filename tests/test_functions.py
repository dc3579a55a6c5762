"""Tests for column expressions, using hand-computed cases and exact arithmetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts
from tollgauge.functions import dates, labels, money
from tollgauge.functions.draws import uniform_int
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.sources import schemas


def evaluate(spark, expression, schema, *rows):
    df = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    return [row["value"] for row in collect_dicts(df.select(expression.alias("value")))]


def test_format_label_trims_and_splits_words_on_spaces_only(spark):
    cases = {
        " SME ": "Sme",
        "éLDRA  vale": "Éldra  Vale",
        "a-B": "A-b",
        "\tAB": "\tab",
        None: None,
    }
    formatted = evaluate(
        spark, labels.format_label("label"), {"label": "string"}, *zip(cases)
    )
    assert formatted == list(cases.values())


def test_bill_line_hash_matches_known_value(spark):
    line = (1, "CUST00000001", "2022-01-01", " rental", "POSTPAID_S", "199.00")
    hashes = evaluate(spark, bill_line_hash(), schemas.BILLING, line)
    assert hashes == ["d3868e586bad7842f9b20dfe82377c336c4608c6"]


def test_round_to_cents_rounds_half_even_and_returns_null_on_overflow(spark):
    amounts = ["0.125", "0.135", "-0.125", "1.015", "9999999999.995"]
    rounded_col = money.round_to_cents(F.col("amount"), money.AMOUNT)
    assert evaluate(spark, rounded_col, {"amount": "decimal(20,3)"}, *zip(amounts)) == [
        *map(Decimal, ["0.12", "0.14", "-0.12", "1.02"]),
        None,
    ]


def test_rescale_matches_exact_fractions(spark):
    rng = random.Random(1)
    near_ties = [("0.01", "10000", "19999.9999"), ("0.03", "9999.9999", "19999.9999")]
    ties = [
        ("0.01", "1", "2"),
        ("0.03", "1", "2"),
        ("-100.05", "1", "2"),
        ("3.03", "0.5", "1"),
    ]
    random_cases = [
        [
            Decimal(rng.randrange(low, high)).scaleb(-scale)
            for low, high, scale in ranges
        ]
        for ranges in [
            [(-(10**12), 10**12, 2), (0, 3 * 10**8, 4), (10**3, 3 * 10**8, 4)]
        ]
        * 500
    ]
    cases = near_ties + ties + random_cases
    schema = {"amount": money.TOTAL, "above": "decimal(10,4)", "below": "decimal(10,4)"}
    rescaled = evaluate(spark, money.rescale(*map(F.col, schema)), schema, *cases)
    assert [Fraction(value) for value in rescaled] == [
        round(Fraction(amount) * Fraction(numerator) / Fraction(denominator), 2)
        for amount, numerator, denominator in cases
    ]


def test_epoch_millis_are_converted_in_utc(spark, as_if_huge):
    dst_gap_millis = 1_678_588_200_123
    millis = list(zip([0, 86_399_999, dst_gap_millis, -1, 253_402_300_800_000]))
    schema = {"millis": "bigint"}
    parsed_dates = evaluate(
        spark, dates.millis_to_date(F.col("millis")), schema, *millis
    )
    parsed_timestamps = evaluate(
        spark, dates.millis_to_timestamp(F.col("millis")), schema, *millis
    )
    assert parsed_dates == [
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(2023, 3, 12),
        None,
        None,
    ]
    assert parsed_timestamps[2:] == [
        datetime(2023, 3, 12, 2, 30, 0, 123_000),
        None,
        None,
    ]


def test_calendar_months_between_ignores_day_of_month(spark):
    pairs = [
        (earlier, "2022-01-31")
        for earlier in ("2021-10-31", "2022-01-01", "2022-02-01")
    ]
    schema = {"earlier": "date", "later": "date"}
    assert evaluate(spark, dates.calendar_months_between(*schema), schema, *pairs) == [
        3,
        0,
        -1,
    ]


def test_uniform_int_is_uniform_and_independent_across_salts(spark):
    random_cols = [uniform_int(3, "id", 1, salt) for salt in ("one", "other")]
    buckets = collect_dicts(
        spark.range(18_000).groupBy(*random_cols).count().select("count")
    )
    assert len(buckets) == 9
    assert all(abs(bucket["count"] - 2_000) < 200 for bucket in buckets)
