"""Tests that stripes and collocations match a brute-force count of every phrase."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_source_documents_df,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_dicts, session_settings
from tollgauge.llm import collocations, definitions, jobs
from tollgauge.llm.collocations import mine_collocations
from tollgauge.llm.stripes import explode_stripes, build_frequent_stripes

TEXT_FRAGMENTS = (
    "a A b c é É New York of\tthe \x00 x.y , ; : ! ? \n \r \x0b \x0c  ".split(" ")
)


def make_multilingual_rows():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(TEXT_FRAGMENTS, range(len(TEXT_FRAGMENTS), 0, -1), k=80))
        for _ in range(150)
    ]
    texts += (
        ["one two three four five six seven"] * 6 + ["three four"] * 2 + ["ha " * 9]
    )
    rows = [(rng.choice(["en", "de", None, "und", ""]), None, text) for text in texts]
    return rows + [("fr", None, text) for text in texts[-9:] + ["tie x", "tie y"] * 4]


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, _, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts["und" if lang is None else lang, ()] += len(words)
            for ngram_size in range(1, max_words + 1):
                phrases = zip(*[words[offset:] for offset in range(ngram_size)])
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(
    rows, min_count, max_words=5, subsumption_threshold=1.0, top_k=2_000
):
    counts = count_phrases(rows, max_words)
    max_superphrase_counts = Counter()
    scored = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        }
        max_superphrase_counts |= {
            (lang, subphrase): count for subphrase in subphrases - {words}
        }
    for (lang, words), count in candidates.items():
        if max_superphrase_counts[lang, words] < subsumption_threshold * count:
            total_words = counts[lang, ()]
            subphrases = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in subphrases
            ]
            scores = [
                1000 * count * total_words // (left * right)
                for left, right in split_counts
            ]
            min_score = min(scores)
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *split_counts[scores.index(min_score)],
                    total_words,
                    min_score,
                )
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        ranked.append(dict(zip(columns, (lang, ranks[lang], *rest))))
    return [row for row in ranked if row["rank"] <= top_k]


def test_collocations_match_reference_sql_on_sample_data(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, definitions.PHRASE_COLLOCATIONS)
    assert expected
    assert_same_rows(
        collect_dicts(jobs.phrase_collocations(spark, medium_dir)), expected
    )


@pytest.mark.parametrize(
    "options", [(3,), (4, 3, 0.5, 7)], ids=["defaults", "other options"]
)
def test_handles_delimiters_overlaps_subsumption_and_ties(spark, as_if_huge, options):
    actual = mine_collocations(
        make_source_documents_df(spark, make_multilingual_rows()), *options
    )
    assert_same_rows(
        collect_dicts(actual),
        reference_collocations(make_multilingual_rows(), *options),
    )


def test_handles_null_empty_long_and_duplicate_texts(spark):
    rows = [("en", None, text) for _, text in EDGE_CASE_ROWS] + [
        (None, None, generate_text("copy", 9))
    ] * 9
    actual = mine_collocations(make_source_documents_df(spark, rows), 9, 3)
    assert_same_rows(collect_dicts(actual), reference_collocations(rows, 9, 3))


def test_hot_stripes_are_sharded_and_merged_across_batches(spark):
    rows = [("en", None, text) for *_, text in make_multilingual_rows()]
    counts = count_phrases(rows, 3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        stripes = build_frequent_stripes(
            make_source_documents_df(spark, rows), 5, 3, shard_occurrences=200
        )
    assert stripes.where("prefix = 'a'").count() > 3
    totals = dict(stripes.groupBy("prefix").sum("total").collect())
    assert totals == {
        prefix: counts["en", tuple(re.findall("[^ ]+", prefix))] for prefix in totals
    }
    frequent_phrases = {
        " ".join(words): count
        for (_, words), count in counts.items()
        if words and count >= 5
    }
    assert dict(explode_stripes(stripes).drop("lang").collect()) == frequent_phrases


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 10**14 + 3
    right = 10**13 + 11
    total_words = 10**15 + 1
    totals = f"('en', '', {total_words}), ('en', 'x', {left}), ('en', 'y', {right})"
    prefixes = spark.sql(f"FROM VALUES {totals} AS prefixes (lang, phrase, total)")
    candidates = spark.sql(f"SELECT 'en' AS lang, 'x y' AS phrase, {count} AS a")
    scored = collocations._score_phrases(candidates, prefixes).first()
    assert scored.score == 1000 * count * total_words // (left * right)


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]], ids=["no rows", "no words"])
def test_corpus_without_words_returns_no_phrases(spark, texts):
    docs = make_source_documents_df(spark, [(None, None, text) for text in texts])
    assert collect_dicts(mine_collocations(docs, 1)) == []
