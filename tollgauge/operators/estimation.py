"""Estimate misbilling across the customer base from a stratified sample."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED, uniform_double
from tollgauge.functions.labels import normalise_label
from tollgauge.operators.catalogue import with_base_plan
from tollgauge.operators.customers import current_customers
from tollgauge.operators.joins import join_dimension
from tollgauge.operators.leakage import misbilled_totals


def sample_customers_by_stratum(
    customers: DataFrame,
    plans: DataFrame,
    rate: float,
    min_per_stratum: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample customer ids, stratified by segment and monthly rental as a proxy for bill size.

    Small strata are oversampled relative to `rate`, up to 100%. They contain the
    few very large accounts that would otherwise dominate the sampling error.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must be above 0 and at most 1, not {rate}")
    stratum = F.to_json(
        F.struct(normalise_label("segment").alias("segment"), "monthly_rental")
    )
    population = current_customers(
        with_base_plan(customers, plans, "monthly_rental"), stratum.alias("stratum")
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    inclusion_probability = F.greatest(
        F.lit(rate), min_per_stratum / F.col("stratum_size")
    )
    is_sampled = (
        uniform_double("customer_id", seed, "leakage sample") < inclusion_probability
    )
    return join_dimension(population, stratum_sizes, "stratum").where(is_sampled)


def estimate_misbilling(
    reconciled: DataFrame, sample: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Estimate population totals from the reconciled sample, with normal confidence intervals.

    Each stratum contributes its size times its sample mean. The variance includes the finite
    population correction, so a fully sampled stratum adds no uncertainty.
    """
    per_customer = reconciled.groupBy("customer_id").agg(*misbilled_totals())
    amounts = sample.join(per_customer, "customer_id", "left").unpivot(
        ["stratum", "stratum_size"],
        ["under_billed", "over_billed"],
        "measure",
        "amount",
    )
    amount = F.zeroifnull("amount").cast("double")
    stratum_stats = amounts.groupBy("measure", "stratum", "stratum_size").agg(
        F.count("*").alias("drawn"),
        F.avg(amount).alias("mean"),
        F.zeroifnull(F.var_samp(amount)).alias("variance"),
    )
    size = F.col("stratum_size").cast("double")
    sample_size = F.col("drawn")
    estimates = stratum_stats.groupBy("measure").agg(
        F.sum("stratum_size").alias("customers"),
        F.sum(sample_size).alias("sampled_customers"),
        F.sum(sample_size * F.col("mean")).alias("sampled_amt"),
        F.sum(size * F.col("mean")).alias("estimated_amt"),
        F.sqrt(
            F.sum(size * (size - sample_size) * F.col("variance") / sample_size)
        ).alias("standard_error"),
    )
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * F.col(
        "standard_error"
    )
    return estimates.withColumns(
        {
            "ci_low": F.greatest(
                F.col("estimated_amt") - margin_of_error, "sampled_amt"
            ),
            "ci_high": F.col("estimated_amt") + margin_of_error,
            "confidence": F.lit(confidence),
        }
    )
