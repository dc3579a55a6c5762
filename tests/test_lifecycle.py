"""Tests for customer value forecasts and dormant periods, using hand-computed cases."""

from datetime import date

import pytest

from tests.support import collect_by_key, make_df
from tollgauge.operators.calendar import date_dimension
from tollgauge.operators.lifecycle import find_dormant_periods, forecast_customer_value
from tollgauge.sources import schemas


def make_registrations_df(spark, *registrations):
    columns = ("customer_id", "signup_date", "churn_date", "segment")
    rows = [
        {"customer_key": key, **dict(zip(columns, row))}
        for key, row in enumerate(registrations)
    ]
    return make_df(spark, schemas.CUSTOMER, rows)


def test_expected_months_use_hazard_rates_of_future_tenures(spark):
    customers_df = make_registrations_df(
        spark,
        ("old", "2023-01-31", None),
        ("gone", "2023-01-01", "2023-02-10"),
        ("new", "2023-03-01", "2023-04-01"),
        ("firm", "2020-01-01", None, " sme"),
        ("undated", None, None),
    )
    lines = [
        ("2022-12-01", 500),
        ("2023-01-15", 10),
        ("2023-03-01", 20),
        ("2023-04-01", 500),
    ]
    bills = [
        {"customer_id": "old", "bill_month": month, "billed_amount": amount}
        for month, amount in lines
    ]
    dates_df = date_dimension(spark, date(2023, 1, 1), 3)
    forecast_df = forecast_customer_value(
        customers_df, make_df(spark, schemas.BILLING, bills), dates_df, horizon=3
    )
    rows = {
        key: tuple(row.values())[1:]
        for key, row in collect_by_key(forecast_df, "customer_id").items()
    }
    # For the null segment, the churn hazard is 1/2 at tenure 1, 0 at tenure 2 and 1/6 overall.
    extrapolated_months = 5 / 6 + (5 / 6) ** 2 + (5 / 6) ** 3
    assert rows == {
        "old": (
            None,
            2,
            pytest.approx(extrapolated_months),
            10,
            pytest.approx(10 * extrapolated_months),
        ),
        "new": (None, 0, pytest.approx(1 / 2 + 1 / 2 + 5 / 12), 0, 0),
        "firm": ("Sme", 38, 3, 0, 0),
    }


def test_dormant_periods_end_on_usage_or_churn_or_remain_open(spark):
    customers_df = make_registrations_df(
        spark,
        ("back", "2023-01-10", "2023-01-11"),
        ("back", "2022-01-01", None),
        ("left", "2023-01-05", "2023-01-31"),
        ("later", "2023-01-22", "2023-02-01"),
        ("reversed", "2023-01-30", "2023-01-01"),
        ("undated", None, None),
    )
    usage_days = [
        ("back", "2023-01-10"),
        ("back", "2023-01-21"),
        ("back", None),
        ("left", "2023-01-02"),
    ]
    usage = [
        {"customer_id": customer_id, "usage_date": day}
        for customer_id, day in usage_days * 2
    ]
    dates_df = date_dimension(spark, date(2023, 1, 1), 1)
    periods = find_dormant_periods(
        make_df(spark, schemas.USAGE, usage), customers_df, dates_df, 10
    ).collect()
    assert sorted(
        (customer_id, start.day, end.day, *rest)
        for customer_id, start, end, *rest in periods
    ) == [
        ("back", 11, 20, 10, "USAGE"),
        ("back", 22, 31, 10, "OPEN"),
        ("later", 22, 31, 10, "OPEN"),
        ("left", 5, 31, 27, "CHURN"),
    ]
