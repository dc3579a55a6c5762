"""Inject labelled faults into any billing table to measure what the controls detect.

Modified lines are not flagged and keep their original fingerprints. Ground truth is recorded only
in the ledger, where `amount_impact` is always the new amount minus the old amount.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED, uniform_int
from tollgauge.functions.labels import USAGE, has_charge_type, normalise_label
from tollgauge.functions.money import (
    TOTAL,
    Number,
    decimal_lit,
    fits_amount_type,
    rescale,
    round_to_cents,
    total,
    total_if,
)
from tollgauge.operators.billing import latest_rental_lines, rental_history, usage_lines
from tollgauge.operators.catalogue import PlanRing, with_next_cheaper_plan, rate_factor
from tollgauge.operators.customers import churner_ids
from tollgauge.operators.joins import CheckpointedTable, join_dimension
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.operators.reconciliation import DUPLICATE, UNBILLED
from tollgauge.operators.rowsets import max_key, summary_rows, union_all
from tollgauge.operators.sampling import Sample, draw_sample
from tollgauge.sources import schemas
from tollgauge.sources.storage import checkpoint

RATING_ERROR = "RATING_ERROR"
DOWNGRADE = "PRE_CHURN_DOWNGRADE"

# Fraction of usage lines sampled for each fault type; for downgrades, the fraction of churners.
DUPLICATE_RATE = Decimal("0.015")
UNBILLED_RATE = Decimal("0.02")
RATING_ERROR_RATE = Decimal("0.01")
DOWNGRADE_RATE = Decimal("0.60")

_MAX_DOWNGRADED_LINES = 2


@dataclass(frozen=True)
class FaultInjection:
    """The result of injecting one fault type.

    `billing` is the full table after injection, `entries` holds the ledger rows before ids are
    assigned, and `outcomes` records the result for every candidate line.
    """

    anomaly_type: str
    sample: Sample
    billing: DataFrame
    entries: DataFrame
    outcomes: DataFrame


@dataclass(frozen=True)
class FaultRun:
    """The result of injecting all fault types sequentially into the `affected` lines of a table.

    `billing` is the full table after injection, and `clean_total` is the billed total before it.
    """

    affected: DataFrame
    plantings: Sequence[FaultInjection]
    billing: DataFrame
    clean_total: Decimal


def _build_ledger_entries(
    affected_lines: DataFrame, anomaly_type: str, detail: Column
) -> DataFrame:
    return affected_lines.select(
        "customer_id",
        "bill_month",
        normalise_label("charge_type").alias("charge_type"),
        F.lit(anomaly_type).alias("anomaly_type"),
        "amount_impact",
        detail.alias("detail"),
        "bill_id",
    )


def _sample_usage_lines(
    billing: DataFrame, rate: Number | Sample, seed: int, anomaly_type: str
) -> tuple[Sample, DataFrame]:
    """Sample usage lines, unless `rate` is already a `Sample`, and flag them as `picked`."""
    sample = rate
    if not isinstance(rate, Sample):
        sample = draw_sample(usage_lines(billing), "bill_id", rate, seed, anomaly_type)
    return sample, billing.withColumn(
        "picked", has_charge_type(USAGE).eqNullSafe(True) & sample.picked
    )


def _with_new_amount(lines: DataFrame, changed_amount: Column) -> DataFrame:
    """Add the old and new amounts and their difference; a null `changed_amount` means no change."""
    old = F.col("billed_amount")
    new = F.coalesce(changed_amount, old).cast(TOTAL)
    impact = (F.zeroifnull(new) - F.zeroifnull(old)).cast(TOTAL)
    return lines.withColumns(
        {"old_amount": old, "new_amount": new, "amount_impact": impact}
    )


def _apply_new_amount(lines: DataFrame, billing: DataFrame) -> DataFrame:
    return lines.withColumn("billed_amount", F.col("new_amount")).select(
        billing.columns
    )


def plant_duplicates(
    billing: DataFrame,
    rate: Number | Sample = DUPLICATE_RATE,
    seed: int = DEFAULT_SEED,
    last_bill_id: int | None = None,
) -> FaultInjection:
    """Duplicate sampled usage lines, assigning new ids but keeping the same fingerprints."""
    sample, lines = _sample_usage_lines(billing, rate, seed, DUPLICATE)
    impact = F.zeroifnull(F.when(F.col("picked"), F.col("billed_amount"))).cast(TOTAL)
    lines = lines.withColumn("amount_impact", impact)
    if last_bill_id is None:
        last_bill_id = max_key(billing, "bill_id")
    originals = assign_surrogate_keys(
        lines.where("picked"), "copy_bill_id", ["bill_id"], last_bill_id
    )
    duplicates = originals.withColumn("bill_id", F.col("copy_bill_id")).select(
        billing.columns
    )
    outcomes = union_all(
        [usage_lines(lines).where(~F.col("picked")), originals]
    ).select(
        "bill_id",
        "customer_id",
        "bill_month",
        "billed_amount",
        "picked",
        "copy_bill_id",
        "amount_impact",
    )
    entries = _build_ledger_entries(
        originals, DUPLICATE, F.format_string("Repeated as line %d", "copy_bill_id")
    )
    return FaultInjection(
        DUPLICATE, sample, billing.unionByName(duplicates), entries, outcomes
    )


def plant_unbilled(
    billing: DataFrame,
    rate: Number | Sample = UNBILLED_RATE,
    seed: int = DEFAULT_SEED,
    fraction: Number = 1,
) -> FaultInjection:
    """Reduce the billed amount of sampled usage lines by `fraction` without dropping any lines."""
    if not 0 < Decimal(str(fraction)) <= 1:
        raise ValueError(
            f"the unbilled fraction must be above 0 and at most 1, not {fraction}"
        )
    sample, lines = _sample_usage_lines(billing, rate, seed, UNBILLED)
    reduced_amount = round_to_cents(
        F.zeroifnull("billed_amount") * (1 - decimal_lit(fraction))
    )
    lines = _with_new_amount(lines, F.when(F.col("picked"), reduced_amount))
    outcomes = usage_lines(lines).select(
        "bill_id",
        "customer_id",
        "bill_month",
        "old_amount",
        "picked",
        "new_amount",
        "amount_impact",
    )
    detail = F.format_string("Billed %s of %s", "new_amount", "old_amount")
    entries = _build_ledger_entries(lines.where("picked"), UNBILLED, detail)
    return FaultInjection(
        UNBILLED, sample, _apply_new_amount(lines, billing), entries, outcomes
    )


def plant_rating_errors(
    billing: DataFrame,
    plans: DataFrame,
    rate: Number | Sample = RATING_ERROR_RATE,
    seed: int = DEFAULT_SEED,
) -> FaultInjection:
    """Rescale sampled usage lines to another plan's rates, leaving `plan_id` unchanged.

    Lines whose new amount would overflow the amount type are left unchanged.
    """
    sample, lines = _sample_usage_lines(billing, rate, seed, RATING_ERROR)
    ring = PlanRing(plans)
    can_misrate = (
        F.col("picked") & F.col("billed_amount").isNotNull() & F.lit(ring.size > 1)
    )
    offset = F.when(
        can_misrate, 1 + uniform_int(ring.size - 1, "bill_id", seed, "wrong plan")
    )
    lines = ring.with_other_plan(lines, offset).withColumnRenamed(
        "other_plan_id", "rated_plan_id"
    )
    misrated_amount = rescale(
        F.col("billed_amount"), F.col("other_rate_sum"), F.nullifzero("rate_sum")
    )
    is_in_range = fits_amount_type(F.col("misrated"))
    lines = lines.withColumn("misrated", misrated_amount).withColumns(
        {
            name: F.when(is_in_range, F.col(name))
            for name in ("misrated", "rated_plan_id")
        }
    )
    lines = _with_new_amount(lines, F.col("misrated"))
    outcomes = usage_lines(lines).select(
        "bill_id",
        "plan_id",
        "old_amount",
        "picked",
        "rated_plan_id",
        "new_amount",
        "amount_impact",
    )
    detail = F.format_string(
        "Rates of %s applied to %s, factor %.6f",
        "rated_plan_id",
        "plan_id",
        rate_factor(),
    )
    entries = _build_ledger_entries(
        lines.where("picked").dropna(subset="rated_plan_id"), RATING_ERROR, detail
    )
    return FaultInjection(
        RATING_ERROR, sample, _apply_new_amount(lines, billing), entries, outcomes
    )


def plant_downgrades(
    billing: DataFrame,
    customers: DataFrame,
    plans: DataFrame,
    rate: Number | Sample = DOWNGRADE_RATE,
    seed: int = DEFAULT_SEED,
) -> FaultInjection:
    """Downgrade the last one or two rental lines of sampled churners to the next cheaper plan."""
    churners = churner_ids(customers)
    sample = rate
    if not isinstance(rate, Sample):
        sample = draw_sample(churners, "customer_id", rate, seed, DOWNGRADE)
    num_lines = 1 + uniform_int(
        _MAX_DOWNGRADED_LINES, "customer_id", seed, "downgraded lines"
    )
    rentals = join_dimension(
        rental_history(billing), churners, "customer_id", "left_semi"
    ).withColumn("lines_drawn", F.when(sample.picked, num_lines).otherwise(0))
    latest = latest_rental_lines(rentals.where(sample.picked), _MAX_DOWNGRADED_LINES)
    eligible = latest.where(F.col("recency") <= F.col("lines_drawn")).drop(
        "bill_line_hash"
    )
    downgrades = checkpoint(
        with_next_cheaper_plan(eligible, plans).dropna(subset="cheaper_plan_id")
    )

    def apply_downgrades(lines: DataFrame) -> DataFrame:
        updates = downgrades.select("bill_id", "cheaper_plan_id", "cheaper_rental")
        lines = _with_new_amount(
            lines.join(updates, "bill_id", "left"), F.col("cheaper_rental")
        )
        return lines.withColumns(
            {
                "old_plan_id": F.col("plan_id"),
                "plan_id": F.coalesce("cheaper_plan_id", "plan_id"),
            }
        )

    outcomes = apply_downgrades(rentals).select(
        "bill_id",
        "customer_id",
        "bill_month",
        "old_plan_id",
        "old_amount",
        "lines_drawn",
        F.col("plan_id").alias("new_plan_id"),
        "new_amount",
        "amount_impact",
    )
    detail = F.format_string("Moved from %s down to %s", "plan_id", "cheaper_plan_id")
    entries = _build_ledger_entries(downgrades, DOWNGRADE, detail)
    return FaultInjection(
        DOWNGRADE,
        sample,
        _apply_new_amount(apply_downgrades(billing), billing),
        entries,
        outcomes,
    )


def plant_faults(
    billing: DataFrame, customers: DataFrame, plans: DataFrame, seed: int = DEFAULT_SEED
) -> FaultRun:
    """Inject all four fault types sequentially, so that a line can have multiple faults.

    The duplicates' ids are known in advance, so all line samples are drawn from one narrow,
    checkpointed projection. The injection steps then process only the sampled lines.
    """
    projected = checkpoint(
        billing.select("bill_id", has_charge_type(USAGE).alias("used"), "billed_amount")
    )
    stats = projected.agg(F.zeroifnull(F.max("bill_id")), total("billed_amount"))
    last_bill_id, clean_total = stats.first()
    ids = projected.where("used").select("bill_id")
    duplicate_sample = draw_sample(ids, "bill_id", DUPLICATE_RATE, seed, DUPLICATE)
    ids = ids.union(
        billing.sparkSession.range(
            last_bill_id + 1, last_bill_id + 1 + duplicate_sample.size
        )
    )
    unbilled_sample = draw_sample(ids, "bill_id", UNBILLED_RATE, seed, UNBILLED)
    misrating_sample = draw_sample(
        ids, "bill_id", RATING_ERROR_RATE, seed, RATING_ERROR
    )
    churners = churner_ids(customers)
    downgrade_sample = draw_sample(
        churners, "customer_id", DOWNGRADE_RATE, seed, DOWNGRADE
    )

    is_sampled = (
        duplicate_sample.picked | unbilled_sample.picked | misrating_sample.picked
    )
    is_sampled_usage = (has_charge_type(USAGE) & is_sampled).eqNullSafe(True)
    churner_lines = billing.where(downgrade_sample.picked).join(
        churners, "customer_id", "left_semi"
    )
    downgrade_candidates = checkpoint(
        latest_rental_lines(churner_lines, _MAX_DOWNGRADED_LINES).drop("recency")
    )
    affected = checkpoint(billing.where(is_sampled_usage)).unionByName(
        downgrade_candidates
    )

    duplicated = plant_duplicates(affected, duplicate_sample, seed, last_bill_id)
    unbilled = plant_unbilled(duplicated.billing, unbilled_sample, seed)
    misrated = plant_rating_errors(unbilled.billing, plans, misrating_sample, seed)
    downgraded = plant_downgrades(
        checkpoint(misrated.billing), customers, plans, downgrade_sample, seed
    )
    candidate_ids = CheckpointedTable.of(
        downgrade_candidates.select("bill_id")
    ).join_side
    unaffected = billing.where(~is_sampled_usage).join(
        candidate_ids, "bill_id", "left_anti"
    )
    injections = [duplicated, unbilled, misrated, downgraded]
    return FaultRun(
        affected, injections, downgraded.billing.unionByName(unaffected), clean_total
    )


def build_fault_ledger(injections: Sequence[FaultInjection]) -> DataFrame:
    """Union all entries into one ledger, assigning consecutive ids in injection order."""
    entries = union_all(
        injection.entries.withColumn("step", F.lit(step))
        for step, injection in enumerate(injections)
    )
    # Checkpoint these few rows: key assignment reads its input twice and would rescan the bills.
    keyed = assign_surrogate_keys(checkpoint(entries), "ledger_id", ["step", "bill_id"])
    return keyed.select(*schemas.LEDGER)


def summarise_injections(
    run: FaultRun, faulty_billing: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report the measured billed total before and after each injection, with its ledger totals.

    `faulty_billing` and `ledger` are the persisted outputs, so the summary verifies stored data.
    """
    snapshots = [
        run.affected,
        *[injection.billing for injection in run.plantings[:-1]],
        faulty_billing,
    ]
    amounts = [
        snapshot.select(
            F.lit(num_steps).alias("steps"), F.col("billed_amount").alias("amount")
        )
        for num_steps, snapshot in enumerate(snapshots)
    ]
    impacts = ledger.select("anomaly_type", F.col("amount_impact").alias("amount"))
    totals = (
        union_all([*amounts, impacts])
        .groupBy("steps", "anomaly_type")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )

    def compute_total_after(num_steps: int) -> Column:
        baseline, current = (
            total_if(F.col("steps") == n, F.col("amount")) for n in (0, num_steps)
        )
        return (
            current
            if num_steps == len(run.plantings)
            else (current - baseline + run.clean_total).cast(TOTAL)
        )

    def build_summary_row(step: int, injection: FaultInjection) -> dict[str, Column]:
        amount = F.col("amount")
        matches_type = F.col("anomaly_type") == injection.anomaly_type
        return {
            "anomaly_type": F.lit(injection.anomaly_type),
            "candidates": F.lit(injection.sample.candidates).cast("bigint"),
            "picked": F.lit(injection.sample.size).cast("bigint"),
            "ledger_rows": total_if(matches_type, F.col("rows"), "bigint"),
            "total_before": compute_total_after(step),
            "total_after": compute_total_after(step + 1),
            "amount_impact": total_if(matches_type, amount),
        }

    return summary_rows(totals, starmap(build_summary_row, enumerate(run.plantings)))
