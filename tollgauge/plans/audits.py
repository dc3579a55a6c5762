"""Jobs that audit individual bill lines and usage events."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.operators import bill_audits, billing, sampling
from tollgauge.operators.bill_audits import RERATING_MARGIN
from tollgauge.sources.inputs import Inputs

AUDIT_RATE = Decimal("0.015")


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: Decimal = AUDIT_RATE,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible, exact-size random sample of the usage lines."""
    usage_lines = billing.usage_lines(Inputs(spark, data_dir).billing)
    return sampling.sample_exact(usage_lines, "bill_id", rate, seed)


def bill_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each bill line's hash to find lines modified after they were issued."""
    return bill_audits.find_altered_lines(Inputs(spark, data_dir).billing)


def duplicate_line_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate line to be refunded, along with its original line."""
    return bill_audits.duplicate_refunds(Inputs(spark, data_dir).billing)


def rental_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rental lines charged outside the contract period or at a price other than the plan's."""
    inputs = Inputs(spark, data_dir)
    return bill_audits.audit_rental_lines(
        inputs.billing, inputs.customers, inputs.plans
    )


def unbilled_rental_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which an active customer has no rental charge."""
    inputs = Inputs(spark, data_dir)
    return bill_audits.find_unbilled_rentals(
        inputs.usage, inputs.billing, inputs.customers, inputs.plans, inputs.dates
    )


def rerating_audit(
    spark: SparkSession, data_dir: str, *, margin: Decimal = RERATING_MARGIN
) -> DataFrame:
    """Re-rate stored usage against the tariff to find incorrectly charged events."""
    inputs = Inputs(spark, data_dir)
    return bill_audits.find_misrated_events(inputs.usage, inputs.plans, margin)
