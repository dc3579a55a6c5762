"""Tests for rule-based and model-based URL classification. All hosts are fictitious."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import VOCABULARY, table
from tests.support import get_physical_plan, collect_dicts
from tollgauge.llm import jobs
from tollgauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
)

RULES = [
    Rule(BLOCK, "test", "/"),
    Rule(ALLOW, "site.test", "/en/"),
    Rule(ALLOW, "tie.example", "/"),
    Rule(BLOCK, "tie.example", "/"),
]
CASES = {
    "HTTP://A.Site.TEST/en/Page?x=/y#z": (
        "a.site.test",
        "/en/Page",
        "site.test/en/",
        ALLOW,
    ),
    "http://site.test/EN/": ("site.test", "/EN/", "test/", BLOCK),
    "http://website.test/en/": ("website.test", "/en/", "test/", BLOCK),
    "http://site.test?next=http://b.test/": ("site.test", "", None, ALLOW),
    "http://É.test:80/a\nb": ("É.test:80", "/a\nb", None, ALLOW),
    "://tie.example/#": ("tie.example", "/", "tie.example/", BLOCK),
    "site.test/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    rows = [(None, url, None, None) for url in urls]
    return table(
        spark,
        rows,
        page_id=pa.int64(),
        url=pa.string(),
        host=pa.int8(),
        grams=pa.int8(),
    )


def examples(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def make_rules_df(spark, rules):
    return table(spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string())


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_urls_and_applies_longest_matching_rule(spark, as_table):
    rules = (
        make_rules_df(spark, [*RULES, RULES[0], (BLOCK, None, "/")])
        if as_table
        else RULES
    )
    classified_rows = collect_dicts(
        classify_urls(make_pages_df(spark, CASES), UrlModel(0.0), rules)
    )
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in classified_rows
    ]
    assert actual == list(CASES.values())


def test_model_blocks_unseen_urls_by_host_or_path(spark):
    templates = {
        "https://{}-casino.example/news": True,
        "https://{}.example/tracker/pixel": True,
        "https://{}.example/history/casino": False,
        "https://{}.example/news": False,
    }
    rows = [
        (template.format(word), blocked)
        for word in VOCABULARY
        for template, blocked in templates.items()
    ]
    model = fit_url_model(
        examples(spark, [*rows[:400], (None, True), ("https://a.example", None)])
    )
    edge_case_urls = [*CASES, "https://long.example/" + "a" * 100_000]
    classified_df = classify_urls(
        make_pages_df(spark, [url for url, _ in rows[400:]] + edge_case_urls), model
    )
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)
    verdicts = [row["verdict"] for row in collect_dicts(classified_df)]
    assert [verdict == BLOCK for verdict in verdicts[: -len(edge_case_urls)]] == [
        row[1] for row in rows[400:]
    ]
    assert set(verdicts) == {ALLOW, BLOCK}
    assert collect_dicts(classify_urls(make_pages_df(spark, []), model)) == []


def test_job_with_large_rule_table_matches_brute_force(spark, as_if_huge, tmp_path):
    rules = [Rule(BLOCK, f"{word}.example", "/") for word in VOCABULARY[::2]]
    rules += [
        Rule(ALLOW if word[2:] else BLOCK, "example", f"/{word}") for word in VOCABULARY
    ]
    url_parts = [
        (f"www.{word}.example", f"/{VOCABULARY[-n]}")
        for n, word in enumerate(VOCABULARY)
    ]
    url_parts += [("ba.example", "/")] * 100 + [("other.test", "/ba")]
    tables = {
        "pages": make_pages_df(
            spark, [f"https://{host}{path}" for host, path in url_parts]
        ),
        "labelled_urls": examples(spark, []),
        "url_rules": make_rules_df(spark, rules),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def get_expected_row(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(None, ALLOW))[-2:]

    classified_df = jobs.url_verdicts(spark, str(tmp_path)).select(
        "host", "path", "rule", "verdict"
    )
    assert sorted(classified_df.collect()) == sorted(
        get_expected_row(*parts) for parts in url_parts
    )


def test_probabilities_match_reference_ngram_logistic_regression(spark):
    def get_ngrams(host, path):
        padded = {"host": f"^{host}$", "path": f"^{path}$"}
        ngram_specs = (
            (part, text, n) for part, text in padded.items() for n in (3, 4, 5)
        )
        return {
            (part, text[start:][:n])
            for part, text, n in ngram_specs
            for start in range(len(text) - n + 1)
        }

    url_parts = [
        (f"{word}.test", path)
        for word in ("bet", "beta", "news")
        for path in ("/", "/bet")
    ]
    labels = np.array([1, 1, 0, 1, 0, 0])
    ngram_vocab = sorted(set().union(*(get_ngrams(*parts) for parts in url_parts)))
    features = np.array(
        [
            [1, *[ngram in get_ngrams(*parts) for ngram in ngram_vocab]]
            for parts in url_parts
        ]
    )
    weights = np.zeros(len(ngram_vocab) + 1)
    for _ in range(20_000):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (probabilities - labels) @ features / len(
            url_parts
        ) + 0.1 * np.append(0, weights[1:])
        weights -= gradient / 10

    urls = [f"https://{host}{path}" for host, path in url_parts]
    model = fit_url_model(examples(spark, list(zip(urls, labels == 1))), penalty=0.1)
    classified_rows = collect_dicts(classify_urls(make_pages_df(spark, urls), model))
    assert [row["block_probability"] for row in classified_rows] == pytest.approx(
        probabilities, abs=0.01
    )


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0), ([False], 0), ([True, True], 1)]
)
def test_empty_or_single_class_training_data_gives_constant_model(
    spark, labels, probability
):
    rows = [("https://a.example/", label) for label in labels]
    assert fit_url_model(examples(spark, rows)) == UrlModel(probability)
