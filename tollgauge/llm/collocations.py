"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

Scores are computed from a single table of stripes. Stripe extensions provide the candidates,
stripe totals provide the subphrase and overall word counts, and stripe maxima determine whether
a longer phrase subsumes a shorter one.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.stripes import explode_stripes, build_frequent_stripes
from tollgauge.operators.joins import join_dimension
from tollgauge.sources.storage import materialize

UNKNOWN_LANGUAGE = "und"

_SCALE = 1_000
_MERGE_FAN_IN = 256


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_at: float = 1.0,
    top: int = 2_000,
) -> DataFrame:
    """Return the `top` highest-scoring phrases per language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Text is split on spaces and tabs, and ASCII letters are lowercased. Phrases never span a line
    break or any of `.,;:!?`. A candidate has 2 to `max_words` words and occurs `a` >= `min_count`
    times, including overlaps, among its language's `n` words. Each split into two subphrases with
    counts `l` and `r` scores floor(1000 * a * n / (l * r)), computed exactly. The lowest-scoring
    split is used, with ties going to the earliest. A candidate is dropped if a longer candidate
    contains it and occurs at least `subsumed_at` times as often. Ranking ties are broken by
    descending frequency, then by byte order.

    Null text contributes no words, and a null `lang` becomes `und`. Long texts are not truncated
    and rows are not deduplicated. Columns other than `text` and `lang` are ignored. Empty input
    produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    stripes = build_frequent_stripes(docs.select(lang, "text"), min_count, max_words)
    by_prefix = stripes.groupBy("lang", F.col("prefix").alias("phrase"))
    prefixes = materialize(
        by_prefix.agg(F.sum("total").alias("total"), F.max("top").alias("top"))
    )
    candidates = explode_stripes(stripes.where("prefix <> ''")).withColumnRenamed(
        "count", "a"
    )
    unsubsumed = _drop_subsumed_phrases(
        candidates, prefixes, Fraction(subsumed_at).limit_denominator()
    )
    ranked = _top_k_per_language(_score_phrases(materialize(unsubsumed), prefixes), top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19,0)")


def _drop_subsumed_phrases(
    candidates: DataFrame, prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop phrases contained in a longer candidate that is at least `threshold` times as frequent.

    A phrase is never more frequent than its subphrases, so checking one-word extensions is enough.
    """
    suffix = F.substring(
        "phrase", F.instr("phrase", " ") + 1, F.length("phrase")
    ).alias("phrase")
    left_extensions = candidates.groupBy("lang", suffix).agg(
        F.max("a").alias("top_before")
    )
    join_keys = ["lang", "phrase"]
    joined = candidates.join(prefixes, join_keys, "left").join(
        left_extensions, join_keys, "left"
    )
    joined = joined.withColumn("longer", F.greatest("top", "top_before", F.lit(0)))
    is_below_threshold = (
        _to_decimal("longer") * threshold.denominator
        < _to_decimal("a") * threshold.numerator
    )
    return joined.where(is_below_threshold | (F.col("longer") == 0)).select(
        candidates.columns
    )


def _score_phrases(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    num_words = F.size(F.split("phrase", " "))
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    ).withColumns(
        {
            "first": F.call_function("substring_index", "phrase", F.lit(" "), "cut"),
            "rest": F.call_function(
                "substring_index", "phrase", F.lit(" "), F.col("cut") - num_words
            ),
        }
    )
    totals = prefixes.drop("top")
    splits = join_dimension(
        splits, totals.toDF("lang", "first", "l"), ["lang", "first"]
    )
    splits = join_dimension(splits, totals.toDF("lang", "rest", "r"), ["lang", "rest"])
    word_totals = materialize(
        totals.where("phrase = ''").selectExpr("lang", "total AS n")
    )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * _SCALE,
        _to_decimal("l") * _to_decimal("r"),
    )
    min_score_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "lowest"
    )
    by_phrase = join_dimension(splits, word_totals, "lang").groupBy(
        "lang", "phrase", "a", "n"
    )
    return by_phrase.agg(min_score_split).select("*", "lowest.*")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Rank over progressively fewer hash buckets so no task sorts all of a language's phrases."""
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        window = Window.partitionBy("lang", bucket).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top
        )
        if num_buckets == 1:
            return scored.withColumn("rank", F.col("rank").cast("long"))
        num_buckets = -(-num_buckets // _MERGE_FAN_IN)
