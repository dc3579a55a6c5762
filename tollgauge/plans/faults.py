"""Jobs that test the billing controls by injecting faults into a copy of the bills.

Each job writes the faulty `fact_billing` and its `anomaly_ledger` under `control_tests/<name>`.
The input is never modified, and the output is deterministic for a given seed.
"""

import operator
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.operators import billing, faults, quality, reconciliation, scorecards
from tollgauge.operators.billing import CUSTOMER_MONTH
from tollgauge.sources import schemas
from tollgauge.sources.conform import conform_schema
from tollgauge.sources.inputs import Inputs
from tollgauge.sources.warehouse import CONTROL_TESTS, Warehouse


def _write_bills_and_ledger(
    warehouse: Warehouse,
    name: str,
    bills: DataFrame,
    injections: Sequence[faults.FaultInjection],
) -> tuple[DataFrame, DataFrame]:
    """Write the faulty bills and their ledger using the input table schemas, and return both."""
    tables = {
        "fact_billing": conform_schema(bills, schemas.BILLING),
        "anomaly_ledger": conform_schema(
            faults.build_fault_ledger(injections), schemas.LEDGER
        ),
    }
    written = warehouse.write_all(f"{CONTROL_TESTS}/{name}", tables)
    return written["fact_billing"], written["anomaly_ledger"]


def plant_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: Decimal = faults.DUPLICATE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject duplicate usage charges and report whether each usage line was duplicated."""
    injection = faults.plant_duplicates(Inputs(spark, data_dir).billing, rate, seed)
    _write_bills_and_ledger(
        Warehouse(spark, out_dir), "duplicates", injection.billing, [injection]
    )
    return injection.outcomes


def plant_unbilled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: Decimal = faults.UNBILLED_RATE,
    fraction: Decimal = Decimal(1),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject unbilled usage faults and report each usage line's old and new amount."""
    injection = faults.plant_unbilled(
        Inputs(spark, data_dir).billing, rate, seed, fraction
    )
    _write_bills_and_ledger(
        Warehouse(spark, out_dir), "unbilled", injection.billing, [injection]
    )
    return injection.outcomes


def plant_rating_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: Decimal = faults.RATING_ERROR_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject charges rated on the wrong plan and report each usage line's old and new amount."""
    inputs = Inputs(spark, data_dir)
    injection = faults.plant_rating_errors(inputs.billing, inputs.plans, rate, seed)
    _write_bills_and_ledger(
        Warehouse(spark, out_dir), "rating_errors", injection.billing, [injection]
    )
    return injection.outcomes


def plant_downgrades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: Decimal = faults.DOWNGRADE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject downgrades just before churn and report outcomes for each churner's rental lines."""
    inputs = Inputs(spark, data_dir)
    injection = faults.plant_downgrades(
        inputs.billing, inputs.customers, inputs.plans, rate, seed
    )
    _write_bills_and_ledger(
        Warehouse(spark, out_dir), "downgrades", injection.billing, [injection]
    )
    return injection.outcomes


def plant_faults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all four fault types and summarise the exact billing impact of each step."""
    inputs = Inputs(spark, data_dir)
    run = faults.plant_faults(inputs.billing, inputs.customers, inputs.plans, seed)
    faulty_bills, ledger = _write_bills_and_ledger(
        Warehouse(spark, out_dir), "all_faults", run.billing, run.plantings
    )
    return faults.summarise_injections(run, faulty_bills, ledger)


def control_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate clean bills, inject faults, reconcile without the ledger, and score the detections.

    Raises `FailedChecks` unless the ledger ties out exactly to the difference between the clean
    and faulty bills.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    bills = billing.bill_run(
        billing.monthly_usage(inputs.usage), inputs.customers, inputs.plans
    )
    clean_bills = warehouse.write(
        f"{CONTROL_TESTS}/end_to_end", "fact_billing_clean", bills
    )
    run = faults.plant_faults(clean_bills, inputs.customers, inputs.plans, seed)
    faulty_bills, ledger = _write_bills_and_ledger(
        warehouse, "end_to_end", run.billing, run.plantings
    )
    quality.require_passed(
        quality.check_ledger_tie_out(clean_bills, faulty_bills, ledger, operator.eq)
    )

    billed_months = billing.billed_months(billing.usage_lines(clean_bills))
    reconciled = reconciliation.reconcile(inputs.usage, faulty_bills)
    return scorecards.confusion_matrix(
        reconciled.join(billed_months, CUSTOMER_MONTH, "left_semi"), ledger
    )
