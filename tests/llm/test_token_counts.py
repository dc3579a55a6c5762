"""Transducer token counts exactly match those of the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_physical_plan, collect_dicts
from tollgauge.llm import jobs, token_counts
from tollgauge.llm.token_counts import TokenCounter, compose_prefixes, count_tokens

EDGE_CASE_FRAGMENTS = [
    *"adelmrstv' !.7\n\x1c\x85\x00ÉİßΣ中😀̸́²",
    "<|endoftext|>",
    "</w>",
    "ing",
    "'ll",
]


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition)


def reference_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def expected_rows(tokenizer, rows):
    counts = reference_token_counts(tokenizer, [text for _, text in rows])
    return [
        dict(
            doc_id=doc_id,
            n_bytes=len((text or "").encode()),
            n_tokens=n,
            over_limit=n > 2048,
        )
        for (doc_id, text), n in zip(rows, counts)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_for_arbitrary_text(library, counter, texts):
    assert counter.count(texts).tolist() == reference_token_counts(library, texts)


def test_counts_match_reference_for_words_spanning_many_chunks(library, counter):
    texts = [
        "a" * 1001,
        "x" + "=" * 777,
        "hah" * 500,
        "中文" * 300,
        generate_text(1, 900).replace(" ", ""),
    ]
    assert counter.count(texts).tolist() == reference_token_counts(library, texts)


def test_small_batches_and_state_eviction_do_not_change_counts(
    definition, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_STATES", 10)
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 3)
    texts = [generate_text(seed, 100) for seed in range(8)]
    assert TokenCounter(definition).count(texts).tolist() == reference_token_counts(
        library, texts
    )


@pytest.mark.parametrize("seed", range(10))
def test_counts_match_reference_for_random_bpe_merges(definition, seed):
    rng = random.Random(seed)
    config = json.loads(definition)
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 25:
        left, right = rng.choices([token for token in tokens if len(token) < 8], k=2)
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
    config["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    synthetic_definition = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices("aaabb", k=rng.randrange(300))) for _ in range(100)]
    expected = reference_token_counts(Tokenizer.from_str(synthetic_definition), texts)
    assert TokenCounter(synthetic_definition).count(texts).tolist() == expected


def test_prefix_scan_matches_sequential_composition():
    transitions, counts = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    prefix_transitions, prefix_counts = compose_prefixes(transitions, counts)
    states, totals = np.arange(4), 0
    for step in range(37):
        states, totals = transitions[step, states], totals + counts[step, states]
        assert (prefix_transitions[step] == states).all() and (
            prefix_counts[step] == totals
        ).all()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )


def test_counts_sample_document_tokens_without_shuffle(spark, small_dir, library):
    counts_df = jobs.token_counts(spark, small_dir)
    assert "Exchange" not in get_physical_plan(counts_df)
    rows = [
        (row["doc_id"], row["text"])
        for row in run_corpus_sql(small_dir, "FROM documents")
    ]
    assert_same_rows(collect_dicts(counts_df), expected_rows(library, rows))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_handles_edge_case_rows_and_empty_input(spark, library, rows):
    counts_df = count_tokens(make_documents_df(spark, rows), get_tokenizer_path())
    assert_same_rows(collect_dicts(counts_df), expected_rows(library, rows))
