"""Tests that texts are passed to Python in size-limited batches without being split."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_dicts, session_settings
from tollgauge.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_batches

MEGABYTE = 1 << 20


def get_batch_sizes(spark, num_texts, text_bytes):
    def measure_batch(batch):
        yield {"size": [sum(map(len, batch["text"].to_pylist()))]}

    digit = (F.col("id") % 10).cast("string")
    df = spark.range(num_texts, numPartitions=1).select(
        F.repeat(digit, text_bytes).alias("text")
    )
    return [
        row["size"]
        for row in collect_dicts(map_batches(df, measure_batch, "size long"))
    ]


@pytest.mark.parametrize(("texts", "text_bytes"), [(30, MEGABYTE), (3, 9 * MEGABYTE)])
def test_batch_ends_once_byte_limit_is_reached(spark, texts, text_bytes):
    sizes = get_batch_sizes(spark, texts, text_bytes)
    assert sum(sizes) == texts * text_bytes
    assert max(sizes) < BATCH_BYTES + text_bytes


def test_respects_session_batch_byte_limit(spark):
    with session_settings(spark, {BATCH_BYTES_CONF_KEY: "32m"}):
        assert get_batch_sizes(spark, 20, MEGABYTE) == [20 * MEGABYTE]
