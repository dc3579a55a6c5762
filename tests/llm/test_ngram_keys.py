"""Packed n-gram keys round-trip exactly and have a low collision rate at every corpus size."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tollgauge.llm.ngram_keys import KeySpace, is_unigram, unpack_all


def get_distinct_keys(key_space, texts):
    return np.unique(key_space.ngrams(pa.array(texts))[1])


@pytest.mark.parametrize("order", [1, 2, 4])
@pytest.mark.parametrize("text_bytes", [0, 10**4, 10**14, 10**19])
def test_pack_unpack_round_trip(order, text_bytes):
    key_space = KeySpace.for_corpus(
        text_bytes, order, segment_bytes=text_bytes // 7 + 1
    )
    keys = get_distinct_keys(key_space, ["", "one", generate_text("packed", 2_000)])
    for subset in (
        keys,
        keys[:0],
        keys[:1],
        keys[is_unigram(keys)],
        keys[~is_unigram(keys)],
    ):
        assert key_space.unpack(key_space.pack(subset)).tolist() == subset.tolist()
    packed_segments = pa.chunked_array(
        [[key_space.pack(keys[segment]) for _, segment in key_space.by_segment(keys)]]
    )
    assert unpack_all(packed_segments, key_space.unpack).tolist() == keys.tolist()


@pytest.mark.parametrize("words", [3_000, 300_000])
def test_narrow_keys_have_no_unigram_and_few_higher_order_collisions(words):
    text = generate_text("collisions", words)
    narrow_keys = get_distinct_keys(KeySpace.for_corpus(len(text), 3, 1 << 20), [text])
    wide_keys = get_distinct_keys(
        KeySpace(order=3, segment_count=1, spare_bits=1), [text]
    )
    assert (
        narrow_keys[is_unigram(narrow_keys)].tolist()
        == wide_keys[is_unigram(wide_keys)].tolist()
    )
    assert len(narrow_keys) > 0.995 * len(wide_keys)


def test_rejects_order_below_one():
    with pytest.raises(ValueError, match="order"):
        KeySpace.for_corpus(100, 0, 10)
