"""Customer lifecycle analysis: expected remaining lifetime, customer value and dormant periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month, calendar_months_between
from tollgauge.functions.labels import format_label
from tollgauge.functions.money import ratio, total, total_if
from tollgauge.operators.billing import monthly_revenue
from tollgauge.operators.calendar import calendar_months
from tollgauge.operators.customers import active_months, current_customers
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.rowsets import scalar_aggregate
from tollgauge.sources.storage import materialize

VALUE_HORIZON_MONTHS = 24
DORMANT_DAYS = 90

_COHORT_KEYS = ["group", "signup_date"]


def forecast_customer_value(
    customers: DataFrame,
    billing: DataFrame,
    dates: DataFrame,
    horizon: int = VALUE_HORIZON_MONTHS,
) -> DataFrame:
    """Forecast active months and revenue over `horizon` for each customer retained at period end.

    The hazard rate for a month of tenure is the segment's observed churn rate at that tenure.
    Unobserved tenures fall back to the segment's overall rate. Customers with the same segment
    and signup month share a survival curve, so each curve is computed only once per cohort.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    # Wrap the segment in a struct to make the join key null-safe.
    segment_key = F.struct(format_label("segment")).alias("group")
    month_cols = [
        truncate_to_month(column).alias(column)
        for column in ("signup_date", "churn_date")
    ]
    contracts = materialize(current_customers(customers, segment_key, *month_cols))
    with_last_month = contracts.withColumn(
        "last_month", scalar_aggregate(dates, F.max("month_start"))
    )
    retained = with_last_month.where(
        "signup_date <= last_month AND (churn_date > last_month) IS NOT FALSE"
    )
    last_tenure = calendar_months_between("signup_date", "last_month").alias(
        "last_tenure"
    )
    cohorts = active_months(
        retained.select(
            *_COHORT_KEYS, last_tenure, F.lit(None).alias("churn_date")
        ).distinct(),
        dates,
    )
    cohorts = cohorts.groupBy(*_COHORT_KEYS, "last_tenure").agg(
        F.count("*").alias("active_months")
    )
    cohort_forecasts = materialize(
        _with_expected_months(cohorts, _exposure(contracts, dates), horizon)
    )

    revenue = join_dimension(
        monthly_revenue(billing), calendar_months(dates), "m", "left_semi"
    )
    total_revenue = total(
        F.when(F.col("m") >= F.col("signup_date"), F.col("revenue"))
    ).alias("paid")
    by_customer = retained.join(revenue, "customer_id", "left").groupBy(
        "customer_id", *_COHORT_KEYS
    )
    avg_monthly_revenue = ratio(F.col("paid"), F.col("active_months"))
    return join_dimension(
        by_customer.agg(total_revenue), cohort_forecasts, _COHORT_KEYS
    ).select(
        "customer_id",
        "group.segment",
        "last_tenure",
        "expected_months",
        avg_monthly_revenue.alias("monthly_revenue"),
        (avg_monthly_revenue * F.col("expected_months")).alias("expected_value"),
    )


def _exposure(contracts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count customer-months (`at_risk`) and churn events (`left`) per group and `tenure`."""
    cohort_months = active_months(
        contracts.groupBy(*_COHORT_KEYS, "churn_date").count(), dates
    )
    churn_count = total_if(F.col("churn_date") == F.col("m"), F.col("count"), "bigint")
    by_tenure = cohort_months.groupBy(
        "group", calendar_months_between("signup_date", "m").alias("tenure")
    )
    return by_tenure.agg(F.sum("count").alias("at_risk"), churn_count.alias("left"))


def _with_expected_months(
    cohorts: DataFrame, exposure: DataFrame, horizon: int
) -> DataFrame:
    overall_rates = exposure.groupBy("group").agg(
        ratio(F.sum("left"), F.sum("at_risk")).alias("usual")
    )
    future_tenures = F.sequence(
        F.col("last_tenure") + 1, F.col("last_tenure") + horizon
    )
    cohort_tenures = cohorts.join(overall_rates, "group").withColumn(
        "tenure", F.explode(future_tenures)
    )
    hazard = F.coalesce(ratio(F.col("left"), F.col("at_risk")), "usual")
    survival = F.product(1 - hazard).over(
        Window.partitionBy(_COHORT_KEYS).orderBy("tenure")
    )
    curves = cohort_tenures.join(exposure, ["group", "tenure"], "left").withColumn(
        "lasting", survival
    )
    return curves.groupBy(cohorts.columns).agg(
        F.sum("lasting").alias("expected_months")
    )


def find_dormant_periods(
    usage: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    min_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Find periods of at least `min_days` in which a registered customer had no usage events.

    `ended_by` is USAGE, CHURN, or OPEN if the period is ongoing at the end of the calendar. Events
    are first deduplicated by customer and day, so the calendar length bounds the row count of even
    a high-volume account.
    """
    if min_days < 1:
        raise ValueError(f"a spell lasts at least one day, not {min_days}")
    min_date = scalar_aggregate(dates, F.min("date"))
    max_date = scalar_aggregate(dates, F.max("date"))
    contracts = current_customers(customers, "signup_date", "churn_date")
    contract_periods = contracts.where(F.col("signup_date") <= max_date).withColumns(
        {
            "since": F.greatest("signup_date", min_date),
            "until": F.least("churn_date", max_date),
        }
    )
    usage_date = F.col("usage_date")
    usage_days = (
        usage.select("customer_id", usage_date)
        .distinct()
        .join(contract_periods, "customer_id")
    )
    end_sentinels = contract_periods.withColumn("usage_date", F.date_add("until", 1))
    boundaries = usage_days.where(
        usage_date.between(F.col("since"), F.col("until"))
    ).unionByName(end_sentinels)

    previous_date = F.lag(usage_date).over(
        Window.partitionBy("customer_id").orderBy(usage_date)
    )
    first_day = F.coalesce(F.date_add(previous_date, 1), "since")
    ended_by = (
        F.when(usage_date <= F.col("until"), "USAGE")
        .when(F.col("churn_date") == F.col("until"), "CHURN")
        .otherwise("OPEN")
    )
    inactive_periods = boundaries.select(
        "customer_id",
        first_day.alias("first_day"),
        F.date_sub(usage_date, 1).alias("last_day"),
        F.datediff(usage_date, first_day).cast("bigint").alias("silent_days"),
        ended_by.alias("ended_by"),
    )
    return inactive_periods.where(F.col("silent_days") >= min_days)
