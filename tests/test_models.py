"""Tests for model holdout accuracy, reproducibility, and the jobs that consume model scores."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    compute_roc_auc,
    assert_matches_definition,
    collect_by_key,
    collect_dicts,
    run_sql,
)
from tollgauge.definitions import load_sql_definition
from tollgauge.models import backtest, drift, selection
from tollgauge.models.churn import CHURN, held_out, score_churn, train_churn_model
from tollgauge.operators import features
from tollgauge.plans import churn, leakage, period_close, retention
from tollgauge.plans.churn_store import ChurnStore
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import EXPORTS, MODELS
from tollgauge.streaming.churn import stream_churn_alerts


@pytest.fixture(scope="module")
def trained(spark, large_dir, tmp_path_factory):
    """Return job arguments with a shared warehouse, so all jobs use the same model."""
    return spark, large_dir, str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def scores(trained):
    return collect_by_key(churn.churn_classifier(*trained), "customer_key")


def probabilities(rows):
    return {row["customer_key"]: row["churn_probability"] for row in rows}


def get_active_probabilities(scores):
    return probabilities(row for row in scores.values() if row["churn_flag"] is False)


def get_input_tables(inputs):
    return inputs.usage, inputs.billing, inputs.customers, inputs.plans, inputs.dates


def test_churn_model_has_high_holdout_auc(large_dir, scores):
    holdout_rows = [row for row in scores.values() if row["held_out"]]
    assert len(scores) == len(run_sql(large_dir, "FROM dim_customer"))
    assert 0.18 < len(holdout_rows) / len(scores) < 0.22
    assert all(row["churn_flag"] is not None for row in holdout_rows)
    assert all(
        r["predicted_churn"] == (r["churn_probability"] > 0.5) for r in scores.values()
    )
    assert compute_roc_auc(holdout_rows, "churn_flag", "churn_probability") > 0.9


def test_training_is_independent_of_row_order_and_holdout_labels(trained, scores):
    features_df = ChurnStore(*trained).features
    flipped_label = F.when(held_out(), ~F.col("churn_flag")).otherwise(
        F.col("churn_flag")
    )
    perturbed_df = features_df.withColumn("churn_flag", flipped_label).repartition(7)
    rescored_rows = collect_dicts(
        score_churn(train_churn_model(perturbed_df), features_df)
    )
    assert probabilities(rescored_rows) == probabilities(scores.values())


def test_scoring_handles_nulls_and_unseen_categories(trained, scores):
    store = ChurnStore(*trained)
    null_features = {name: F.nullif(name, name) for name in CHURN.features}
    edge_case_df = store.features.limit(1).withColumns(
        null_features | {"region": F.lit("Nowhere")}
    )
    (row,) = collect_dicts(score_churn(store.model, edge_case_df))
    assert 0 <= row["churn_probability"] <= 1


@pytest.mark.parametrize("label", [False, True])
def test_training_handles_small_single_class_dataset(trained, scores, label):
    df = ChurnStore(*trained).features.where("customer_key < 6")
    df = df.withColumn("churn_flag", F.lit(label).cast("boolean"))
    model = train_churn_model(df)
    (probability,) = {
        row["churn_probability"] for row in collect_dicts(score_churn(model, df))
    }
    assert probability == pytest.approx(float(label), abs=0.1)
    assert {
        row["importance"]
        for row in collect_dicts(CHURN.importance(model, df.sparkSession))
    } == {0}


def test_retraining_without_labels_raises_and_preserves_stored_model(trained, scores):
    store = ChurnStore(*trained)
    original_uid = store.model.uid
    store.features = store.features.withColumn(
        "churn_flag", F.lit(None).cast("boolean")
    )
    with pytest.raises(ValueError, match="no row has a churn_flag"):
        store.retrain()
    assert ChurnStore(*trained).model.uid == original_uid


@pytest.mark.parametrize("size", [50, 5_000])
def test_regions_get_distinct_encodings_regardless_of_dataset_size(spark, size):
    constants = dict.fromkeys(CHURN.features, F.lit(0)) | {"churn_flag": F.lit(True)}
    df = spark.range(size).toDF("customer_key").withColumns(constants)
    _, examples_df = CHURN.examples(df.withColumn("region", F.col("customer_key") % 40))
    assert len({row.features for row in examples_df.collect()}) == 40


def test_feature_drift_approximates_exact_distances(trained, scores):
    baseline_df = ChurnStore(*trained).features
    current_df = baseline_df.where("complaint_count > 1").withColumn(
        "region", F.lit(None).cast("string")
    )
    drift_by_feature = collect_by_key(
        drift.feature_drift(CHURN, baseline_df, current_df), "feature"
    )
    pandas_dfs = [df.toArrow().to_pandas() for df in (baseline_df, current_df)]
    assert (
        drift_by_feature.pop("region")["distance"] is None
        and len(drift_by_feature) == 19
    )
    for name, row in drift_by_feature.items():
        baseline, current = (pdf[name].dropna() for pdf in pandas_dfs)
        if name in CHURN.text_features:
            frequencies = baseline.value_counts(normalize=True), current.value_counts(
                normalize=True
            )
            exact_distance = (
                frequencies[0].sub(frequencies[1], fill_value=0).abs().sum() / 2
            )
        else:
            ecdfs = [
                np.sort(values).searchsorted(baseline, "right") / len(values)
                for values in (baseline, current)
            ]
            exact_distance = np.abs(ecdfs[0] - ecdfs[1]).max()
        assert (row["baseline_values"], row["current_values"]) == (
            len(baseline),
            len(current),
        )
        assert row["distance"] == pytest.approx(exact_distance, abs=0.003)


def test_watch_list_changes_compare_two_weekly_lists(trained, scores):
    changes = collect_by_key(
        period_close.closing_watch_list_changes(*trained), "customer_key"
    )
    previous_df = retention.weekly_churn_monitor(
        *trained, report_date=date(2023, 6, 26)
    )
    previously_listed = {
        key: row for key, row in changes.items() if row["movement"] != "ENTERED"
    }
    previous_scores = {
        key: row["previous_probability"] for key, row in previously_listed.items()
    }
    assert previous_scores == probabilities(collect_dicts(previous_df))
    expected_current_rows = run_sql(
        trained[1],
        f"""SELECT customer_key FROM ({load_sql_definition("merge_customer_updates")})
        JOIN dim_plan ON plan_id = base_plan_id
        WHERE NOT churn_flag AND tenure_months <= 6 AND complaint_count >= 2""",
    )
    current_keys = {key for key, row in changes.items() if row["movement"] != "LEFT"}
    assert current_keys == {row["customer_key"] for row in expected_current_rows}
    new_critical_keys = {
        k
        for k in current_keys
        if changes[k]["churn_probability"] >= 0.8 > previous_scores.get(k, 0)
    }
    alerts = pq.read_table(
        f"{trained[2]}/marts/critical_alerts.parquet/run_date=2023-07-03"
    )
    assert set(alerts["customer_key"].to_pylist()) == new_critical_keys
    assert {
        key for key, row in changes.items() if row["new_critical"]
    } == new_critical_keys


def test_reports_match_stored_model_scores(trained, scores):
    holdout_rows = [row for row in scores.values() if row["held_out"]]
    metrics = collect_by_key(churn.churn_model_metrics(*trained), "churn_class")
    assert metrics[True]["correct"] == sum(
        r["churn_flag"] and r["predicted_churn"] for r in holdout_rows
    )
    assert metrics[True]["support"] + metrics[False]["support"] == len(holdout_rows)

    deciles = collect_by_key(churn.churn_lift_deciles(*trained), "decile")
    assert sum(row["customers"] for row in deciles.values()) == len(holdout_rows)
    assert deciles[1]["lift"] > 3 and deciles[10]["cumulative_capture"] == 1

    sort_keys = [
        (-probability, key)
        for key, probability in get_active_probabilities(scores).items()
    ]
    top_risks = collect_dicts(churn.top_churn_risks(*trained))
    assert [
        (-row["churn_probability"], row["customer_key"]) for row in top_risks
    ] == sorted(sort_keys)[:10]


def test_importance_covers_each_feature_once(trained, scores):
    ranking = collect_dicts(churn.churn_feature_importance(*trained))
    feature_names = set(features.FEATURE_TABLE_COLUMNS) - {"customer_key", "churn_flag"}
    assert sorted(row["feature"] for row in ranking) == sorted(feature_names)
    assert [row["importance_rank"] for row in ranking] == list(range(1, 21))
    assert ranking == sorted(
        ranking, key=lambda row: (-row["importance"], row["feature"])
    )
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)


def test_setting_feature_to_typical_value_lowers_score_by_its_contribution(
    trained, scores
):
    reasons = collect_dicts(churn.churn_reasons(*trained))
    at_risk_keys = {
        key for key, risk in get_active_probabilities(scores).items() if risk >= 0.3
    }
    assert {row["customer_key"] for row in reasons} == at_risk_keys
    top_reason = max(reasons, key=lambda row: row["contribution"])
    store = ChurnStore(*trained)
    feature = top_reason["feature"]
    typical_value = F.lit(top_reason["typical_value"]).cast(
        store.features.schema[feature].dataType
    )
    customer_df = store.features.where(
        F.col("customer_key") == top_reason["customer_key"]
    )
    (rescored_row,) = collect_dicts(
        score_churn(store.model, customer_df.withColumn(feature, typical_value))
    )
    assert top_reason["reason_rank"] == 1
    assert rescored_row["churn_probability"] == pytest.approx(
        top_reason["churn_probability"] - top_reason["contribution"]
    )


def test_watch_list_scores_features_as_of_report_date(trained, scores):
    spark, report_date = trained[0], date(2023, 5, 15)
    retention.weekly_churn_monitor(*trained, report_date=report_date)
    watch_list = collect_by_key(
        spark.sql("SELECT * FROM weekly_churn_monitor"), "customer_key"
    )
    assert list(watch_list) == sorted(
        watch_list, key=lambda k: (-watch_list[k]["churn_probability"], k)
    )
    store = ChurnStore(*trained)
    as_of_features_df = features.churn_features_from_raw(
        *get_input_tables(store.inputs), report_date
    ).where(
        "NOT churn_flag AND tenure_months <= 6 AND complaint_count >= 2 AND monthly_rental >= 0"
    )
    expected = collect_dicts(score_churn(store.model, as_of_features_df))
    assert probabilities(watch_list.values()) == probabilities(expected)
    summary = collect_dicts(
        retention.monitor_summary(*trained, report_date=report_date)
    )
    assert sum(row["customers"] for row in summary) == len(watch_list)


def test_model_trained_on_marts_produces_same_scores(spark, large_dir, scores):
    store = ChurnStore(spark, large_dir)
    assert len(store.marts) == 4
    assert probabilities(collect_dicts(store.scored())) == probabilities(
        scores.values()
    )


def test_weekly_rerun_overwrites_only_its_own_alert(trained, scores):
    initial_log = collect_by_key(period_close.closing_alert_log(*trained), "alert_date")
    rerun_df = retention.weekly_alert_log(*trained, run_dates=[date(2023, 7, 3)])
    assert collect_by_key(rerun_df, "alert_date") == initial_log
    assert set(initial_log) == {date(2023, 6, 26), date(2023, 7, 3)}
    risks = probabilities(
        collect_dicts(period_close.closing_watch_list(*trained))
    ).values()
    latest_alert = initial_log[date(2023, 7, 3)]
    assert latest_alert["critical_count"] == sum(risk >= 0.8 for risk in risks)
    assert latest_alert["high_count"] == sum(0.5 <= risk < 0.8 for risk in risks)


def test_campaign_is_exported_in_contact_order(trained, scores):
    campaign = collect_by_key(retention.retention_campaign(*trained), "customer_key")
    assert set(campaign) == {
        row["customer_key"]
        for row in collect_dicts(ChurnStore(*trained).features)
        if (row["churn_flag"], row["segment"], row["plan_tier"])
        == (False, "Consumer", "S")
        and scores[row["customer_key"]]["churn_probability"] >= 0.3
    }
    assert len({row["scored_at"] for row in campaign.values()}) == 1
    summary = collect_dicts(retention.campaign_summary(*trained))
    assert sum(row["customers"] for row in summary) == len(campaign)

    retention.crm_export(*trained)
    files = sorted(Path(trained[2], EXPORTS, "crm_contacts.parquet").glob("*.parquet"))
    contact_order = [
        row["contact_order"]
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert contact_order == list(range(1, len(campaign) + 1))


def test_selected_model_is_saved_and_has_high_holdout_auc(spark, medium_dir, tmp_path):
    ranking = collect_dicts(
        churn.churn_model_selection(spark, medium_dir, str(tmp_path), folds=2)
    )
    assert len({row["model_kind"] for row in ranking}) == 3
    assert [row["selected"] for row in ranking] == [True, False, False, False]
    assert ranking[0]["mean_auc"] == max(row["mean_auc"] for row in ranking)
    best_model = PipelineModel.load(str(tmp_path / MODELS / "churn_challenger"))
    holdout_df = ChurnStore(spark, medium_dir, str(tmp_path)).features.where(held_out())
    scored_rows = collect_dicts(score_churn(best_model, holdout_df))
    assert compute_roc_auc(scored_rows, CHURN.label, CHURN.probability) > 0.85


def test_selected_linear_model_can_be_saved_and_loaded(trained, scores):
    store = ChurnStore(*trained)
    linear_candidates = selection.default_candidates()[:1]
    best_model, _ = selection.select_model(
        CHURN, store.features.where(~held_out()), linear_candidates, folds=2
    )
    loaded_model = PipelineModel.load(store.save(best_model, "linear"))
    scored_rows = collect_dicts(
        score_churn(loaded_model, store.features.where(held_out()))
    )
    assert compute_roc_auc(scored_rows, CHURN.label, CHURN.probability) > 0.8


def test_backtest_auc_exceeds_random_baseline(spark, large_dir):
    rows = collect_dicts(churn.churn_forward_backtest(spark, large_dir))
    assert compute_roc_auc(rows, "churned_next", "churn_probability") > 0.58


def test_backtest_does_not_leak_post_cutoff_data(spark, medium_dir):
    usage_df, billing_df, customers_df, plans_df, _ = get_input_tables(
        Inputs(spark, medium_dir)
    )
    cutoff = churn.BACKTEST_CUTOFF
    truncated_backtest_df = backtest.forward_backtest(
        usage_df.where(F.col("usage_date") < cutoff),
        billing_df.where(F.col("bill_month") < cutoff),
        customers_df.drop("tenure_months", "complaint_count", "churn_flag").repartition(
            3
        ),
        plans_df,
        cutoff,
    )
    full_backtest_df = churn.churn_forward_backtest(spark, medium_dir)
    assert collect_by_key(truncated_backtest_df, "customer_key") == collect_by_key(
        full_backtest_df, "customer_key"
    )


def test_backtest_scores_all_at_risk_customers(spark, as_if_huge, awkward_dir):
    scored_rows = collect_dicts(churn.churn_forward_backtest(spark, awkward_dir))
    assert_matches_definition(scored_rows, awkward_dir, "backtest_outcomes")
    assert all(0 <= row["churn_probability"] <= 1 for row in scored_rows)


def test_fault_model_handles_null_gaps(spark, awkward_dir):
    scored_rows = collect_dicts(leakage.fault_classifier(spark, awkward_dir))
    assert scored_rows and all(
        0 <= row["fault_probability"] <= 1 for row in scored_rows
    )
