"""Customer retention rules for watch lists, campaign targeting and offers.

Scored inputs must already have a `churn_probability` column, which can come from any model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.labels import matches_label
from tollgauge.operators.ordering import assign_surrogate_keys


@dataclass(frozen=True)
class RiskBand:
    """A churn probability range from `floor` up to the next band, with its action and channel."""

    name: str
    floor: float
    action: str
    channel: str | None = None


@dataclass(frozen=True)
class Offer:
    """A retention offer for a risk band, optionally requiring at least `min_complaints`."""

    band: RiskBand
    min_complaints: int | None
    priority: int
    text: str


# Customer care systems depend on the exact action and channel strings in these risk bands.
CRITICAL = RiskBand(
    "CRITICAL", 0.8, "CRITICAL - Immediate intervention", "Retention specialist (phone)"
)
HIGH = RiskBand(
    "HIGH", 0.5, "HIGH - Escalate to retention team", "Senior CSR (phone/chat)"
)
MEDIUM = RiskBand(
    "MEDIUM", 0.3, "MEDIUM - Proactive outreach", "Automated + follow-up if no response"
)
WATCH = RiskBand("WATCH", 0.0, "WATCH - Monitor next week")
RISK_BANDS = (CRITICAL, HIGH, MEDIUM, WATCH)

# A customer gets the first offer that they qualify for.
OFFERS = (
    Offer(CRITICAL, 2, 1, "Call today and upgrade to tier M free for two months"),
    Offer(CRITICAL, None, 1, "Call with priority and credit one month"),
    Offer(HIGH, 3, 2, "Review the open cases and take 20% off for three months"),
    Offer(HIGH, None, 3, "Reach out with plan advice"),
    Offer(MEDIUM, 2, 4, "Send an apology with a small credit and ask for feedback"),
    Offer(MEDIUM, None, 4, "Send an email with loyalty points"),
)

MAX_NEW_TENURE = 6
MIN_COMPLAINTS = 2
CAMPAIGN_SEGMENT = "Consumer"
CAMPAIGN_TIER = "S"

CONTACT_COLUMNS = [
    "customer_id",
    "risk_tier",
    "retention_offer",
    "channel",
    "intervention_priority",
    "churn_probability",
    "complaint_count",
    "lifetime_value_to_date",
]


def risk_sort_order() -> list[Column]:
    """Return the sort order for scored customers: highest churn probability first, then by key."""
    return [F.desc("churn_probability"), F.asc("customer_key")]


def _meets_band_floor(band: RiskBand) -> Column:
    return F.col("churn_probability") >= band.floor


def risk_tier() -> Column:
    """Return the name of the risk band that contains `churn_probability`."""
    return F.coalesce(
        *[F.when(_meets_band_floor(band), band.name) for band in RISK_BANDS]
    )


def top_risks(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` active customers most likely to churn, ranked from 1."""
    top_k = scored.where(~F.col("churn_flag")).orderBy(risk_sort_order()).limit(k)
    output_columns = ["customer_key", "predicted_churn", "churn_probability"]
    entry = F.struct((-F.col("churn_probability")).alias("order"), *output_columns)
    ranking = top_k.agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    return ranking.select(F.posexplode("ranking").alias("index", "entry")).select(
        (F.col("index") + 1).cast("bigint").alias("risk_rank"),
        *[F.col("entry")[column].alias(column) for column in output_columns],
    )


def is_early_warning(
    max_tenure: int = MAX_NEW_TENURE, min_complaints: int = MIN_COMPLAINTS
) -> Column:
    """Match active customers with at most `max_tenure` months and at least `min_complaints`."""
    is_new = F.col("tenure_months") <= max_tenure
    return ~F.col("churn_flag") & is_new & (F.col("complaint_count") >= min_complaints)


def early_warning_cohort(
    customers: DataFrame,
    max_tenure: int = MAX_NEW_TENURE,
    min_complaints: int = MIN_COMPLAINTS,
) -> DataFrame:
    """Return the customers that match `is_early_warning`."""
    return customers.where(is_early_warning(max_tenure, min_complaints))


def watch_list(scored: DataFrame, report_date: date) -> DataFrame:
    """Recommend an action for every scored customer with a known plan, including low-risk ones."""
    actions = [F.when(_meets_band_floor(band), band.action) for band in RISK_BANDS]
    watch_list_df = scored.dropna(subset="monthly_rental").select(
        "customer_key",
        "customer_id",
        "region",
        "segment",
        "signup_date",
        "tenure_months",
        "complaint_count",
        "plan_tier",
        "plan_name",
        "monthly_rental",
        "churn_probability",
        F.coalesce(*actions).alias("recommended_action"),
        F.lit(report_date).alias("report_date"),
    )
    return watch_list_df.orderBy(risk_sort_order())


def watch_list_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two watch lists to show who entered, left or stayed, and who is newly critical."""
    old_score = F.col("previous_probability")
    new_score = F.col("churn_probability")
    previous_scores = previous.select(
        "customer_key", "customer_id", "churn_probability"
    ).toDF("customer_key", "previous_id", "previous_probability")
    movement = (
        F.when(old_score.isNull(), "ENTERED")
        .when(new_score.isNull(), "LEFT")
        .otherwise("STAYED")
    )
    is_newly_critical = _meets_band_floor(CRITICAL) & (
        F.zeroifnull(old_score) < CRITICAL.floor
    )
    return previous_scores.join(current, "customer_key", "full").select(
        "customer_key",
        F.coalesce("customer_id", "previous_id").alias("customer_id"),
        movement.alias("movement"),
        old_score,
        new_score,
        is_newly_critical.eqNullSafe(True).alias("new_critical"),
    )


def _summary_aggregates(probability_alias: str) -> list[Column]:
    return [
        F.count("*").alias("customers"),
        F.round(F.avg("churn_probability"), 3).alias(probability_alias),
        F.round(F.avg("complaint_count"), 1).alias("avg_complaints"),
    ]


def monitor_summary(watch_list_df: DataFrame) -> DataFrame:
    """Summarise the watch list by recommended action, highest risk first."""
    summary = watch_list_df.groupBy("recommended_action").agg(
        *_summary_aggregates("avg_prob")
    )
    return summary.orderBy(F.desc("avg_prob"), "recommended_action")


def alert_counts(watch_list_df: DataFrame, alert_date: date) -> DataFrame:
    """Return one dated row counting the critical and high-risk customers on the watch list."""
    return watch_list_df.agg(
        F.lit(alert_date).alias("alert_date"),
        F.count_if(risk_tier() == CRITICAL.name).alias("critical_count"),
        F.count_if(risk_tier() == HIGH.name).alias("high_count"),
    )


def is_targeted(segment: str = CAMPAIGN_SEGMENT, tier: str = CAMPAIGN_TIER) -> Column:
    """Match feature rows of active customers in the given segment and plan tier."""
    return (
        ~F.col("churn_flag")
        & matches_label("segment", segment)
        & matches_label("plan_tier", tier)
    )


def campaign_cohort(
    features: DataFrame, segment: str = CAMPAIGN_SEGMENT, tier: str = CAMPAIGN_TIER
) -> DataFrame:
    """Return the customers that match `is_targeted`."""
    return features.where(is_targeted(segment, tier))


def _offer_terms_if_eligible(offer: Offer) -> Column:
    is_eligible = _meets_band_floor(offer.band)
    if offer.min_complaints is not None:
        is_eligible &= F.col("complaint_count") >= offer.min_complaints
    terms = F.struct(
        F.lit(offer.band.name).alias("risk_tier"),
        F.lit(offer.text).alias("retention_offer"),
        F.lit(offer.priority).cast("bigint").alias("intervention_priority"),
        F.lit(offer.band.channel).alias("channel"),
    )
    return F.when(is_eligible, terms)


def retention_campaign(
    scored: DataFrame,
    customers: DataFrame,
    scored_at: datetime,
    offers: Sequence[Offer] = OFFERS,
) -> DataFrame:
    """Return scored customers who qualify for an offer, with its tier, priority and channel."""
    with_offers = scored.withColumn(
        "treatment", F.coalesce(*map(_offer_terms_if_eligible, offers))
    )
    eligible = with_offers.where(F.col("treatment").isNotNull())
    return eligible.join(
        customers.select("customer_key", "customer_id"), "customer_key"
    ).select(
        "customer_key",
        "customer_id",
        "region",
        "tenure_months",
        "complaint_count",
        "churn_probability",
        "avg_daily_charge",
        F.col("total_billed").alias("lifetime_value_to_date"),
        F.col("monthly_rental").alias("current_monthly_rental"),
        "treatment.*",
        F.lit(scored_at).alias("scored_at"),
    )


def campaign_summary(campaign: DataFrame) -> DataFrame:
    """Summarise customers and billed value at risk by tier, offer and channel, riskiest first."""
    ltv_at_risk = F.round(F.sum("lifetime_value_to_date")).cast("decimal(22,0)")
    summary = campaign.groupBy("risk_tier", "retention_offer", "channel").agg(
        *_summary_aggregates("avg_churn_prob"), ltv_at_risk.alias("total_ltv_at_risk")
    )
    return summary.orderBy(F.desc("avg_churn_prob"), "retention_offer")


def ranked_contacts(campaign: DataFrame) -> DataFrame:
    """Return customer keys and contact columns, numbered and sorted from most to least urgent."""
    contacts = campaign.select("customer_key", *CONTACT_COLUMNS)
    return assign_surrogate_keys(
        contacts, "contact_order", ["intervention_priority", *risk_sort_order()]
    )


def contact_list(campaign: DataFrame) -> DataFrame:
    """Return `ranked_contacts` for export to customer care, without warehouse surrogate keys."""
    return ranked_contacts(campaign).drop("customer_key")


def retention_overview(
    scores: DataFrame, watch_list_df: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each scored customer with their watch list membership and contact rank."""
    watch_flags = watch_list_df.select(
        "customer_key", F.lit(True).alias("on_watch_list")
    )
    ranks = contacts.select("customer_key", "risk_tier", "contact_order")
    joined = scores.join(watch_flags, "customer_key", "left").join(
        ranks, "customer_key", "left"
    )
    return joined.fillna(False).select(
        "customer_key",
        "customer_id",
        "churn_probability",
        "on_watch_list",
        "campaign_eligible",
        "risk_tier",
        "contact_order",
    )
