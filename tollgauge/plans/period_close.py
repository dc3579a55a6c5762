"""Run the weekly churn jobs for period close, as of the first Monday on or after the period end."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.merges import merge_customers
from tollgauge.operators.retention import risk_sort_order
from tollgauge.plans import churn, layers, retention
from tollgauge.plans.churn_store import SOURCE_MARTS, ChurnStore
from tollgauge.plans.views import WatchListView
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import PREPARED, RESULTS, Warehouse

_WEEK = timedelta(weeks=1)


def _first_monday(period_end: date) -> date:
    return period_end + timedelta(days=-period_end.weekday() % 7)


def closing_watch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Publish the watch list as of period close."""
    monday = _first_monday(period_end)
    return retention.weekly_churn_monitor(spark, data_dir, out_dir, report_date=monday)


def closing_monitor_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Summarize the watch list as of period close."""
    monday = _first_monday(period_end)
    return retention.monitor_summary(spark, data_dir, out_dir, report_date=monday)


def closing_alert_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Log alerts for the two Mondays around period close, rerunning the second to simulate a restart."""
    monday = _first_monday(period_end)
    run_dates = [monday - _WEEK, monday, monday]
    return retention.weekly_alert_log(spark, data_dir, out_dir, run_dates=run_dates)


def closing_watch_list_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Compare the period's last watch list with the next one, which includes the care updates."""
    monday = _first_monday(period_end)
    root = Warehouse(spark, out_dir).root
    retention.watch_list_changes(
        spark, data_dir, root, run_date=monday - _WEEK, apply_feed=False
    )
    return retention.watch_list_changes(spark, data_dir, root, run_date=monday)


def closing_feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Measure churn feature drift as of period close."""
    monday = _first_monday(period_end)
    return churn.churn_feature_drift(spark, data_dir, out_dir, run_date=monday)


def closing_retention_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Refresh the model and every retention output as of period close."""
    return retention.retention_refresh(
        spark, data_dir, out_dir, run_date=_first_monday(period_end)
    )


def closing_shared_watch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_end: date = PERIOD_END
) -> DataFrame:
    """Publish the watch list at period close and read it from another session as of a week later.

    In between, the marts are rebuilt with the care updates, while the model and the view remain
    unchanged. The job uses a separate warehouse in the `shared` directory.
    """
    store = ChurnStore(spark, data_dir, Warehouse(spark, out_dir).folder("shared"))
    warehouse, inputs = store.warehouse, store.inputs
    store.bring_up_to_date()
    WatchListView().publish(warehouse, layers.WATCH_LIST_VIEW)

    customers = merge_customers(
        inputs.customers, inputs.read("customer_feed"), period_end
    )
    warehouse.write(PREPARED, "dim_customer", customers)
    updated_inputs = Inputs(
        spark, data_dir, {"dim_customer": warehouse.path(PREPARED, "dim_customer")}
    )
    layers.write_marts(updated_inputs, warehouse, SOURCE_MARTS)
    next_monday = _first_monday(period_end) + _WEEK
    watch_list = retention.read_watch_list(
        spark.newSession(), warehouse.root, report_date=next_monday
    )
    warehouse.write(RESULTS, "watch_list", watch_list)
    return spark.read.parquet(warehouse.path(RESULTS, "watch_list")).orderBy(
        risk_sort_order()
    )
