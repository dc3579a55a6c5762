"""Bloom filter tests: no false negatives, few false positives and no probe-side shuffle."""

import pytest

from tests.support import get_physical_plan
from tollgauge.operators import screens
from tollgauge.operators.screens import BloomFilter


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "string(nullif(id, 0)) AS name", "id % 7 AS part"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows, as_if_huge):
    bloom_filter = BloomFilter.of(rows.where("id % 10 = 0").select("name", "part"))
    candidates_df = bloom_filter.candidates(rows)
    assert "Exchange hashpartitioning" not in get_physical_plan(candidates_df)
    assert candidates_df.where("id % 10 = 0").count() == 2_000
    assert candidates_df.where("id % 10 > 0").count() < 180


def test_saturated_bloom_filter_respects_size_limit_without_false_negatives(
    rows, monkeypatch
):
    monkeypatch.setattr(screens, "_MAX_BLOCKS", 3)
    bloom_filter = BloomFilter.of(rows.where("id % 2 = 0").select("name"))
    assert bloom_filter.words.count() == 3
    assert bloom_filter.candidates(rows).where("id % 2 = 0").count() == 10_000


def test_empty_bloom_filter_matches_no_rows(rows):
    assert BloomFilter.of(rows.select("name").limit(0)).candidates(rows).count() == 0
