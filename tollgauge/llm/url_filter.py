"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to hosts similar to the labelled ones. Inference needs no Python UDFs, and no shuffle
when the rules are a short list.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.operators.joins import join_dimension
from tollgauge.sources.storage import cached, materialize

ALLOW = "allow"
BLOCK = "block"

_GRAM_LENGTHS = (3, 4, 5)
_FEATURES = 1 << 16
_EXAMPLES_PER_TASK = 50_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Holds the fitted regression, or a constant probability if trained on at most one class."""

    regression: LogisticRegressionModel | float


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or ''."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def extract_path(url: Column | str) -> Column:
    """Return the URL path without its query string or fragment, or '' if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def fit_url_model(examples: DataFrame, penalty: float = 1e-3) -> UrlModel:
    """Fit a classifier on all rows of `examples`, using the `url` and boolean `blocked` columns.

    Rows with a null in either column are ignored, and duplicates are kept. With a single class
    the model always predicts that class, and with no examples it allows every URL.
    """
    label = F.col("blocked").cast("double").alias("label")
    train_df = examples.select("url", label).dropna()
    with cached(train_df.select(*_parse_url("url"), "label")) as train_df:
        count, block_rate = train_df.agg(F.count("*"), F.avg("label")).first()
        if block_rate in (None, 0, 1):
            return UrlModel(block_rate or 0.0)
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, maxIter=30, tol=1e-3
        )
        return UrlModel(
            estimator.fit(
                _with_hashed_features(
                    train_df.coalesce(count // _EXAMPLES_PER_TASK + 1)
                )
            )
        )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] | DataFrame = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each `url`.

    `rules` is a short list, or a DataFrame of any size with `verdict`, `host` and `path` columns,
    in which rows containing a null are ignored.

    The longest matching rule takes precedence; ties prefer the longer host, then block over allow.
    If no rule matches, the URL is blocked when its probability is at least 0.5. A URL that is null
    or has no `://` gets an empty host and path, and falls back to the model. Long URLs are not
    truncated. Duplicate rows and null ids are classified normally, columns other than `page_id` and
    `url` are ignored, and empty input gives empty output.
    """
    urls_df = pages.select("page_id", *_parse_url("url"))
    if isinstance(rules, DataFrame):
        urls_df = join_dimension(
            urls_df, _match_table_rules(urls_df, rules), ["host", "path"], "left"
        )
    else:
        urls_df = urls_df.withColumn("ruling", _match_inline_rules(rules))
    if isinstance(model.regression, float):
        probability = F.lit(model.regression)
    else:
        urls_df = model.regression.transform(_with_hashed_features(urls_df))
        probability = vector_to_array(F.col("probability"))[1]
    rule_match = F.col("ruling")
    model_verdict = F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return urls_df.withColumn("block_probability", probability).select(
        "page_id",
        "host",
        "path",
        rule_match["rule"].alias("rule"),
        F.coalesce(rule_match["verdict"], model_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_url(url: str) -> list[Column]:
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]


def _match_inline_rules(rules: Sequence[Rule]) -> Column:
    """Return a struct of the highest-precedence matching `rule` and its `verdict`, or null."""
    host, path = F.col("host"), F.col("path")

    def get_precedence(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        return F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))

    rule_matches = map(match_rule, sorted(rules, key=get_precedence, reverse=True))
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _match_table_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching rule as `ruling` per matched host and path, using only equi-joins.

    Each URL is exploded into join keys: one per host suffix and rule path length for that suffix.
    """
    rules = (
        rules.select("verdict", "host", "path")
        .dropna()
        .toDF("verdict", "suffix", "prefix")
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefix_lengths = materialize(prefix_lengths)
    max_labels = prefix_lengths.agg(
        F.zeroifnull(F.max(_count_host_labels("suffix")))
    ).first()[0]
    label_counts = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    keys_df = urls_df.select("host", "path", F.explode(suffixes).alias("suffix"))
    keys_df = join_dimension(keys_df, prefix_lengths, "suffix").withColumn(
        "length", F.explode("lengths")
    )
    keys_df = keys_df.withColumn("prefix", F.left("path", "length"))
    matched_df = join_dimension(keys_df, rules, ["suffix", "prefix"])
    rule = F.concat("suffix", "prefix")
    precedence = F.struct(F.length(rule), F.length("suffix"), F.col("verdict") == BLOCK)
    best_match = F.max_by(F.struct(rule.alias("rule"), "verdict"), precedence).alias(
        "ruling"
    )
    return materialize(matched_df.groupBy("host", "path").agg(best_match))


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _with_hashed_features(urls_df: DataFrame) -> DataFrame:
    """Add a binary `features` vector of character n-grams, hashed separately for host and path."""

    def hash_ngrams(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        # Use a zero-width lookahead to extract overlapping matches.
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _GRAM_LENGTHS
        ]
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.hash(F.lit(col_name), ngram)
        )

    hashing_tf = HashingTF(
        numFeatures=_FEATURES, binary=True, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(
        urls_df.withColumn("grams", F.concat(hash_ngrams("host"), hash_ngrams("path")))
    )
