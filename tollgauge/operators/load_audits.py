"""Audit the mart joins for dropped and duplicated rows, which can cancel out in grand totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.dates import truncate_to_month
from tollgauge.functions.labels import USAGE, has_charge_type, normalise_label
from tollgauge.functions.money import TOTAL, total, total_if
from tollgauge.operators.customers import registration_counts
from tollgauge.operators.joins import count_matches
from tollgauge.operators.marts import FactSpec
from tollgauge.operators.quality import TIE_OUT_MARGIN
from tollgauge.operators.rowsets import union_all


def _match_plan_and_date(
    facts: DataFrame, spec: FactSpec, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    with_counts = count_matches(facts, "plan_id", plans.select("plan_id"), "plans")
    return count_matches(with_counts, spec.date, dates.select("date"), "dates")


def match_dimensions(
    facts: DataFrame,
    spec: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Add each fact row's match count per dimension as `customers`, `plans` and `dates`."""
    with_counts = _match_plan_and_date(facts, spec, plans, dates)
    return count_matches(
        with_counts, "customer_id", customers.select("customer_id"), "customers"
    )


def find_rejected_rows(
    facts: DataFrame,
    spec: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Return each fact id dropped from the mart, with its rejection reasons and row count."""
    projected = facts.select(spec.id, "customer_id", "plan_id", spec.date, spec.amount)
    with_counts = match_dimensions(projected, spec, customers, plans, dates)
    rejected = with_counts.where(F.least("customers", "plans", "dates") == 0)
    return rejected.groupBy(
        F.lit(spec.table).alias("source_table"),
        F.col(spec.id).alias("row_id"),
        (F.col("customers") == 0).alias("no_customer"),
        (F.col("plans") == 0).alias("no_plan"),
        (F.col("dates") == 0).alias("no_date"),
    ).agg(F.count("*").alias("copies"), F.max(spec.amount).alias("amount"))


def find_orphan_ids(
    facts: DataFrame, spec: FactSpec, key_col: str, dimension: DataFrame
) -> DataFrame:
    """Return each id in `key_col` missing from the dimension, with its row count and total amount.

    `suggested_id` is set when exactly one dimension id matches after ignoring case and surrounding
    spaces. It is for manual review only: no job matches facts to dimensions on normalised ids.
    """
    known_ids = dimension.select(F.col(key_col).alias("orphan_id")).distinct()
    normalised_id = normalise_label("orphan_id").alias("loose_id")
    suggested_id = F.when(F.count("*") == 1, F.min("orphan_id")).alias("suggested_id")
    by_id = facts.dropna(subset=key_col).groupBy(F.col(key_col).alias("orphan_id"))
    return (
        by_id.agg(F.count("*").alias("row_count"), total(spec.amount).alias("amount"))
        .join(known_ids, "orphan_id", "left_anti")
        .select("*", normalised_id)
        .join(known_ids.groupBy(normalised_id).agg(suggested_id), "loose_id", "left")
        .select(
            F.lit(spec.table).alias("source_table"),
            F.lit(key_col).alias("id_column"),
            "orphan_id",
            "row_count",
            "amount",
            "suggested_id",
        )
    )


def join_fanout(fact_keys: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Count the fact rows with zero, one or multiple dimension matches.

    Both inputs must contain only the join key. They are aggregated per key first, so the audited
    join itself is never executed.
    """
    fact_counts = (
        fact_keys.toDF("key").groupBy("key").agg(F.count("*").alias("fact_rows"))
    )
    dimension_counts = (
        dimension_keys.toDF("key").groupBy("key").agg(F.count("*").alias("partners"))
    )
    row_count = F.col("fact_rows")
    match_count = F.zeroifnull("partners")
    summary = fact_counts.join(dimension_counts, "key", "left").agg(
        total_if(match_count == 0, row_count, "bigint").alias("unmatched"),
        total_if(match_count == 1, row_count, "bigint").alias("matched_once"),
        total_if(match_count > 1, row_count, "bigint").alias("matched_many"),
        total(row_count * match_count, "bigint").alias("joined_rows"),
    )
    return summary.withColumn("passed", F.col("unmatched") + F.col("matched_many") == 0)


def reconcile_monthly_totals(
    facts: DataFrame,
    spec: FactSpec,
    customers: DataFrame,
    plans: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Compare raw and mart row counts and amounts per month, reporting dropped and extra rows."""
    projected = facts.select("customer_id", "plan_id", spec.date, spec.amount)
    has_known_plan_and_date = (F.least("plans", "dates") > 0).alias("admitted")
    customer_totals = (
        _match_plan_and_date(projected, spec, plans, dates)
        .groupBy(
            "customer_id",
            truncate_to_month(spec.date).alias("m"),
            has_known_plan_and_date,
        )
        .agg(F.count("*").alias("size"), F.sum(spec.amount).alias("amount"))
        .join(registration_counts(customers), "customer_id", "left")
    )
    row_count, amount = F.col("size"), F.col("amount")
    fanout = F.zeroifnull(F.when(F.col("admitted"), F.col("registrations")))
    monthly_totals = customer_totals.groupBy(
        F.lit(spec.table).alias("fact_table"), "m"
    ).agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(row_count * fanout).alias("mart_rows"),
        total_if(fanout == 0, row_count, "bigint").alias("dropped_rows"),
        total_if(fanout > 1, row_count * (fanout - 1), "bigint").alias("extra_rows"),
        total(amount).alias("raw_amt"),
        total(amount * fanout).alias("mart_amt"),
    )
    return monthly_totals.withColumn(
        "passed", F.col("dropped_rows") + F.col("extra_rows") == 0
    )


def find_fanout_lines(
    billing: DataFrame, customers: DataFrame, plans: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return one row per bill line and join key with multiple matches, in a single pass."""
    joins = {
        "plan_id": ("plan_id", plans),
        "date": ("bill_month", dates),
        "month_start": ("bill_month", dates),
        "customer_id": ("customer_id", customers),
    }
    bill_lines = billing.drop("charge_type", "bill_line_hash")
    match_structs = []
    for key, (fact_col, dimension) in joins.items():
        bill_lines = count_matches(
            bill_lines, fact_col, dimension.select(key), f"{key}_matches"
        )
        match_count = F.col(f"{key}_matches").alias("match_count")
        match_structs.append(F.struct(F.lit(key).alias("joined_on"), match_count))
    excess_amt = (F.col("billed_amount") * (F.col("match_count") - 1)).cast(TOTAL)
    return (
        bill_lines.select("*", F.inline(F.array(*match_structs)))
        .where(F.col("match_count") > 1)
        .select(
            "bill_id",
            "joined_on",
            "customer_id",
            "bill_month",
            "billed_amount",
            "match_count",
        )
        .withColumn("excess_amt", excess_amt)
    )


def build_amount_audit_trail(
    usage: DataFrame,
    clean_billing: DataFrame,
    final_billing: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Sum the amounts in all four tables per customer-month and check that they reconcile.

    Null ids and months form their own groups. The tables are unioned and aggregated, not joined.
    """

    def select_amounts(
        df: DataFrame, date_col: str, **amount_cols: Column
    ) -> DataFrame:
        aliased_cols = [amount.alias(name) for name, amount in amount_cols.items()]
        return df.select(
            "customer_id", truncate_to_month(date_col).alias("m"), *aliased_cols
        )

    billed_amt = F.col("billed_amount")
    billed_usage_amt = F.when(has_charge_type(USAGE), billed_amt)
    unioned = union_all(
        [
            select_amounts(usage, "usage_date", usage_amt=F.col("expected_charge")),
            select_amounts(
                clean_billing,
                "bill_month",
                clean_usage_amt=billed_usage_amt,
                clean_amt=billed_amt,
            ),
            select_amounts(final_billing, "bill_month", final_amt=billed_amt),
            select_amounts(ledger, "bill_month", ledger_amt=F.col("amount_impact")),
        ]
    )
    sums = [total(name).alias(name) for name in unioned.columns[2:]]
    differences = {
        "billing_gap": F.col("clean_usage_amt") - F.col("usage_amt"),
        "unexplained_amt": F.col("final_amt")
        - F.col("clean_amt")
        - F.col("ledger_amt"),
    }
    return (
        unioned.groupBy("customer_id", "m")
        .agg(*sums)
        .withColumns({name: amount.cast(TOTAL) for name, amount in differences.items()})
        .withColumn("passed", F.greatest(*map(F.abs, differences)) < TIE_OUT_MARGIN)
    )
