"""Evaluate churn scores against actual outcomes. Pass only rows the model was not trained on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.money import ratio
from tollgauge.operators.ordering import assign_surrogate_keys
from tollgauge.operators.retention import risk_sort_order
from tollgauge.operators.rowsets import summary_rows

_DECILES = 10


def evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for the churned and retained classes."""

    def class_metrics(churn_class: bool) -> dict[str, Column]:
        is_actual = F.col("churn_flag") == churn_class
        is_predicted = F.col("predicted_churn") == churn_class
        support, predicted, correct = map(
            F.count_if, (is_actual, is_predicted, is_actual & is_predicted)
        )
        return {
            "churn_class": F.lit(churn_class),
            "support": support,
            "predicted": predicted,
            "correct": correct,
            "precision_score": ratio(correct, predicted),
            "recall_score": ratio(correct, support),
            "f1_score": ratio(2 * correct, support + predicted),
        }

    return summary_rows(scored, [class_metrics(True), class_metrics(False)])


def _bounded_mean(value: Column) -> Column:
    """Clamp the mean to [min, max], so floating-point error cannot make it rise across deciles."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def lift_deciles(scored: DataFrame) -> DataFrame:
    """Compute churn rate and lift per decile, highest risk first; earlier deciles get extra rows.

    Equivalent to `ntile` without its single-partition window: rows are numbered in parallel, and
    each decile is a range of row numbers.
    """
    df = scored.select("customer_key", "churn_flag", "churn_probability")
    ranked = assign_surrogate_keys(df, "place", risk_sort_order())
    base_size, remainder = divmod(ranked.count(), _DECILES)
    bounds = [
        decile * base_size + min(decile, remainder) for decile in range(_DECILES + 1)
    ]
    rank = F.col("place")
    churned = F.col("churn_flag")
    total_churners = F.count_if(churned)

    def decile_metrics(decile: int) -> dict[str, Column]:
        up_to_decile = rank <= bounds[decile]
        in_decile = up_to_decile & (rank > bounds[decile - 1])
        customers = F.count_if(in_decile)
        churners = F.count_if(in_decile & churned)
        churn_rate = ratio(churners, customers)
        return {
            "decile": F.lit(decile).cast("bigint"),
            "customers": customers,
            "churners": churners,
            "avg_probability": _bounded_mean(
                F.when(in_decile, F.col("churn_probability"))
            ),
            "churn_rate": churn_rate,
            "lift": ratio(churn_rate, ratio(total_churners, F.count("*"))),
            "cumulative_capture": ratio(
                F.count_if(up_to_decile & churned), total_churners
            ),
        }

    deciles = summary_rows(ranked, map(decile_metrics, range(1, _DECILES + 1)))
    return deciles.where(F.col("customers") > 0)
