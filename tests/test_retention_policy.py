"""Tests for retention rules and model evaluation reports, using synthetic scores."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_by_key, make_df, collect_dicts
from tollgauge.models import evaluation
from tollgauge.operators import retention
from tollgauge.sources import schemas

SCORED_CUSTOMER_SCHEMA = {
    **schemas.CUSTOMER,
    "plan_tier": "string",
    "plan_name": "string",
    "monthly_rental": "decimal(12,2)",
    "avg_daily_charge": "double",
    "total_billed": "decimal(22,2)",
    "churn_probability": "double",
    "predicted_churn": "boolean",
}


def scored(spark, columns, *rows):
    defaults = {"churn_flag": False, "monthly_rental": 100, "total_billed": "10.25"}
    records = [dict(zip(columns.split(), row)) for row in rows]
    return make_df(
        spark,
        SCORED_CUSTOMER_SCHEMA,
        [defaults | {"customer_key": key} | row for key, row in enumerate(records)],
    )


def keys(df):
    return [row["customer_key"] for row in collect_dicts(df)]


def test_early_warning_cohort_has_inclusive_bounds_and_excludes_nulls(spark):
    rows = [(False, 6, 2), (False, 7, 2), (False, 6, 1), (True, 1, 9)]
    rows += [(None, 1, 9), (False, None, 9), (False, 1, None)]
    customers_df = scored(spark, "churn_flag tenure_months complaint_count", *rows)
    assert keys(retention.early_warning_cohort(customers_df)) == [0]


def test_campaign_cohort(spark):
    rows = [
        (False, "Consumer", "S"),
        (False, "Sme", "S"),
        (False, "Consumer", "Xs"),
        (None,) * 3,
    ]
    customers_df = scored(spark, "churn_flag segment plan_tier", *rows)
    assert keys(retention.campaign_cohort(customers_df)) == [0]


def test_watch_list_risk_bands_summary_and_alerts(spark):
    rows = [
        (0.0, 2, 1),
        (0.3, 2, 1),
        (0.5, 2, 1),
        (0.799, 3, 1),
        (0.8, 2, 1),
        (0.9, 2, None),
    ]
    customers_df = scored(
        spark, "churn_probability complaint_count monthly_rental", *rows
    )
    watch_list_df = retention.watch_list(customers_df, date(2023, 7, 3))
    assert [
        (row["customer_key"], row["recommended_action"])
        for row in collect_dicts(watch_list_df)
    ] == [
        (4, "CRITICAL - Immediate intervention"),
        (3, "HIGH - Escalate to retention team"),
        (2, "HIGH - Escalate to retention team"),
        (1, "MEDIUM - Proactive outreach"),
        (0, "WATCH - Monitor next week"),
    ]
    summary = [
        tuple(row.values())[1:]
        for row in collect_dicts(retention.monitor_summary(watch_list_df))
    ]
    assert summary == [(1, 0.8, 2.0), (2, 0.65, 2.5), (1, 0.3, 2.0), (1, 0.0, 2.0)]
    for df, expected_counts in (
        (watch_list_df, (1, 2)),
        (watch_list_df.limit(0), (0, 0)),
    ):
        (alert,) = collect_dicts(retention.alert_counts(df, date(2023, 7, 3)))
        assert tuple(alert.values()) == (date(2023, 7, 3), *expected_counts)


@pytest.fixture
def campaign(spark):
    rows = [
        (p, complaints) for p in (0.29, 0.3, 0.5, 0.8) for complaints in (None, 1, 2, 3)
    ]
    customers_df = scored(spark, "churn_probability complaint_count", *rows)
    return retention.retention_campaign(
        customers_df.drop("customer_id"), customers_df, datetime.now(UTC)
    )


def test_offers_escalate_with_probability_and_complaints(campaign):
    offer_indexes = {offer.text: index for index, offer in enumerate(retention.OFFERS)}
    rows = collect_dicts(campaign.orderBy("customer_key"))
    assert [offer_indexes[row["retention_offer"]] for row in rows] == [
        5,
        5,
        4,
        4,
        3,
        3,
        3,
        2,
        1,
        1,
        0,
        0,
    ]
    assert [row["intervention_priority"] for row in rows] == [
        4,
        4,
        4,
        4,
        3,
        3,
        3,
        2,
        1,
        1,
        1,
        1,
    ]
    assert [(row["risk_tier"], row["channel"]) for row in rows[::4]] == [
        ("MEDIUM", "Automated + follow-up if no response"),
        ("HIGH", "Senior CSR (phone/chat)"),
        ("CRITICAL", "Retention specialist (phone)"),
    ]


def test_campaign_summary_ignores_null_complaints_and_rounds_half_up(campaign):
    summary = collect_by_key(retention.campaign_summary(campaign), "retention_offer")
    assert tuple(summary[retention.OFFERS[1].text].values())[3:] == (2, 0.8, 1.0, 21)
    assert [row["avg_churn_prob"] for row in summary.values()] == [
        0.8,
        0.8,
        0.5,
        0.5,
        0.3,
        0.3,
    ]


def test_contacts_are_ordered_by_priority(as_if_huge, campaign):
    contacts = collect_dicts(retention.contact_list(campaign))
    assert [row["contact_order"] for row in contacts] == list(range(1, 13))
    assert [row["complaint_count"] for row in contacts[:8]] == [
        None,
        1,
        2,
        3,
        3,
        None,
        1,
        2,
    ]


def test_top_risks_ranks_active_customers_and_breaks_ties_by_lowest_key(spark):
    rows = [
        (False, 0.2),
        (True, 0.9),
        (None, 0.9),
        (False, 0.7),
        (False, 0.2),
        (False, 0.7),
    ]
    top_risks = collect_dicts(
        retention.top_risks(scored(spark, "churn_flag churn_probability", *rows), k=3)
    )
    assert [(row["risk_rank"], row["customer_key"]) for row in top_risks] == [
        (1, 3),
        (2, 5),
        (3, 0),
    ]


def test_metrics_when_model_never_predicts_churn(spark):
    scored_df = scored(
        spark, "churn_flag predicted_churn", (True, False), *[(False, False)] * 3
    )
    metrics = [
        tuple(row.values())
        for row in collect_dicts(evaluation.evaluation_metrics(scored_df))
    ]
    assert metrics == [
        (True, 1, 0, 0, None, 0.0, 0.0),
        (False, 3, 4, 3, 0.75, 1.0, 6 / 7),
    ]


@pytest.mark.parametrize("size", [0, 4, 37])
def test_lift_deciles_match_ntile(spark, as_if_huge, size):
    outcomes = [(i % 3 == 0, i % 5 / 4) for i in range(size)]
    scored_df = scored(spark, "churn_flag churn_probability", *outcomes)
    decile_col = F.ntile(10).over(Window.orderBy(retention.risk_sort_order()))
    ntile_rows = collect_dicts(scored_df.withColumn("decile", decile_col))
    deciles = collect_by_key(evaluation.lift_deciles(scored_df), "decile")
    assert set(deciles) == {row["decile"] for row in ntile_rows}
    churner_deciles = [row["decile"] for row in ntile_rows if row["churn_flag"]]
    for decile, metrics in deciles.items():
        scores = [
            row["churn_probability"] for row in ntile_rows if row["decile"] == decile
        ]
        churn_rate = churner_deciles.count(decile) / len(scores)
        assert metrics == pytest.approx(
            {
                "decile": decile,
                "customers": len(scores),
                "churners": churner_deciles.count(decile),
                "avg_probability": sum(scores) / len(scores),
                "churn_rate": churn_rate,
                "lift": churn_rate * size / len(churner_deciles),
                "cumulative_capture": sum(d <= decile for d in churner_deciles)
                / len(churner_deciles),
            }
        )
