"""Revenue leakage reports and adjustments built on reconciliation results.

A reconciliation has at most one row per customer and calendar month, which bounds the size of
every per-customer window and array in this module.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.dates import calendar_months_between
from tollgauge.functions.fingerprint import bill_line_hash
from tollgauge.functions.labels import format_label
from tollgauge.functions.money import TOTAL, Number, decimal_lit, ratio, total, total_if
from tollgauge.operators.billing import CUSTOMER_MONTH, billed_months, usage_lines
from tollgauge.operators.calendar import PERIOD_END
from tollgauge.operators.customers import current_customers
from tollgauge.operators.reconciliation import CLEAN, TOLERANCE, UNBILLED


def is_flagged() -> Column:
    """Return a predicate for customer-months with any reconciliation discrepancy."""
    return F.col("leakage_category") != CLEAN


def misbilled_totals() -> list[Column]:
    """Return the `under_billed` and `over_billed` aggregates: absolute flagged gaps, by sign."""
    gap = F.col("gap")
    return [
        total_if(is_flagged() & (gap < 0), -gap).alias("under_billed"),
        total_if(is_flagged() & (gap > 0), gap).alias("over_billed"),
    ]


def leakage_rollup(reconciled: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up leakage by month, region and segment. `grain` identifies the aggregation level."""
    profiles = current_customers(
        customers, format_label("region"), format_label("segment")
    )
    grains = F.lit(["SEGMENT", "REGION", "MONTH", "TOTAL"])
    grouped = reconciled.join(profiles, "customer_id", "left").rollup(
        "m", "region", "segment"
    )
    totals = grouped.agg(
        grains[F.bit_count(F.grouping_id())].alias("grain"),
        F.count("*").alias("customer_months"),
        F.count_if(is_flagged()).alias("flagged"),
        total("expected_amt").alias("expected_amt"),
        *misbilled_totals(),
    )
    expected_amt = F.col("expected_amt")
    leakage_rate = F.when(
        expected_amt > 0, ratio(F.col("under_billed"), expected_amt)
    ).alias("leakage_rate")
    return totals.select("grain", *totals.drop("grain").columns, leakage_rate)


def find_leaks(reconciled: DataFrame) -> DataFrame:
    """Return the customer-months with unbilled usage and the leaked amount for each."""
    unbilled = reconciled.where(F.col("leakage_category") == UNBILLED)
    return unbilled.select("m", "customer_id", F.abs("gap").alias("leaked_amt"))


def top_leaks(monthly_leaks: DataFrame, top_n: int) -> DataFrame:
    """Return each month's `top_n` rows of `find_leaks`, with their cumulative share of its leakage.

    The rank filter is applied first, so that each task emits only its local top N rows.
    """
    rank_window = Window.partitionBy("m").orderBy(F.desc("leaked_amt"), "customer_id")
    ranked = monthly_leaks.withColumn("leak_rank", F.row_number().over(rank_window))
    month_totals = monthly_leaks.groupBy("m").agg(
        F.sum("leaked_amt").alias("month_total")
    )
    running_total = F.sum("leaked_amt").over(
        Window.partitionBy("m").orderBy("leak_rank")
    )
    return (
        ranked.where(F.col("leak_rank") <= top_n)
        .join(month_totals, "m")
        .withColumn("cumulative_share", ratio(running_total, F.col("month_total")))
        .withColumn("leak_rank", F.col("leak_rank").cast("bigint"))
        .select("m", "leak_rank", "customer_id", "leaked_amt", "cumulative_share")
    )


def leakage_streaks(reconciled: DataFrame, min_months: int = 2) -> DataFrame:
    """Find each customer's streaks of at least `min_months` consecutive flagged months."""
    row_num = F.row_number().over(Window.partitionBy("customer_id").orderBy("m"))
    # Gaps and islands: a flagged month minus its row number is constant within a streak.
    flagged = reconciled.where(is_flagged()).withColumn(
        "run", F.add_months("m", -row_num)
    )
    streaks = flagged.groupBy("customer_id", "run").agg(
        F.min("m").alias("first_month"),
        F.max("m").alias("last_month"),
        F.count("*").alias("streak_months"),
        total("gap").alias("net_gap"),
    )
    return streaks.where(F.col("streak_months") >= min_months).drop("run")


def leakage_recovery(
    reconciled: DataFrame, billing: DataFrame, period_end: date = PERIOD_END
) -> DataFrame:
    """Split each leak into the amount recovered by later bills and the amount still outstanding.

    A leak is a shortfall beyond the tolerance. A recovery is overbilling of any size that is not
    explained by a duplicate, a `logged_fault` or a usage line modified after it was issued.
    Recoveries are applied to the customer's earlier leaks in FIFO order, never to later ones. The
    outstanding total is therefore the maximum cumulative shortfall from any month to the last,
    and it is allocated to the most recent leaks.
    """
    altered_lines = usage_lines(billing).where(
        F.col("bill_line_hash") != bill_line_hash()
    )
    altered_months = (
        billed_months(altered_lines).distinct().withColumn("altered", F.lit(True))
    )
    is_explained = (
        (F.col("dup_lines") > 0) | F.col("logged_fault") | F.col("altered").isNotNull()
    )
    is_leak_or_recovery = F.when(F.col("gap") < 0, is_flagged()).otherwise(
        ~is_explained
    )
    latest_first_window = Window.partitionBy("customer_id").orderBy(F.desc("m"))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leaked = F.col("leaked_amt")
    outstanding = F.col("outstanding_amt")
    total_outstanding = F.max("shortfall").over(unbounded_window)
    later_leakage = F.sum(leaked).over(latest_first_window) - leaked
    allocated_outstanding = F.least(
        leaked, F.greatest(total_outstanding - later_leakage, F.lit(0))
    )
    return (
        reconciled.join(altered_months, CUSTOMER_MONTH, "left")
        .where(is_leak_or_recovery)
        .withColumn("leaked_amt", F.greatest(-F.col("gap"), F.lit(0)).cast(TOTAL))
        .withColumn("shortfall", F.sum(-F.col("gap")).over(latest_first_window))
        .withColumn("outstanding_amt", allocated_outstanding.cast(TOTAL))
        .where(leaked > 0)
        .select(
            "customer_id",
            "m",
            calendar_months_between("m", F.lit(period_end)).alias("age_months"),
            leaked,
            (leaked - outstanding).cast(TOTAL).alias("recovered_amt"),
            outstanding,
        )
    )


def carry_gaps_forward(
    reconciled: DataFrame, tolerance: Number = TOLERANCE
) -> DataFrame:
    """Carry each customer's unflagged gaps forward, settling the balance when it exceeds `tolerance`.

    A settlement resets the balance, so this needs a fold over the months rather than a running sum.
    """
    zero = F.lit(0).cast(TOTAL)

    def append_closing_balance(balances: Column, month: Column) -> Column:
        balance = (F.element_at(balances, -1) + month.gap).cast(TOTAL)
        closing_balance = F.when(
            F.abs(balance) > decimal_lit(tolerance), zero
        ).otherwise(balance)
        return F.array_append(balances, closing_balance)

    histories = (
        reconciled.where(~is_flagged())
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("m", "gap"))).alias("months"))
        .withColumn(
            "carried", F.aggregate("months", F.array(zero), append_closing_balance)
        )
    )
    customer_months = histories.select(
        "customer_id", "carried", F.posexplode("months").alias("i", "month")
    )
    carried_in = F.get("carried", F.col("i"))
    carried_out = F.get("carried", F.col("i") + 1)
    return customer_months.select(
        "customer_id",
        "month.m",
        "month.gap",
        carried_in.alias("carried_in"),
        (carried_out - carried_in - F.col("month.gap"))
        .cast(TOTAL)
        .alias("adjustment_amt"),
        carried_out.alias("carried_out"),
    )
