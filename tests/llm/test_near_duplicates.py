"""Near-duplicate groups match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    get_shingles,
    run_corpus_sql,
    table,
)
from tests.support import assert_same_rows, collect_dicts
from tollgauge.llm import crowds, definitions, jobs, near_duplicates
from tollgauge.llm.components import connected_components
from tollgauge.llm.near_duplicates import (
    TensoredBanding,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tollgauge.llm.similarity import JaccardThreshold
from tollgauge.llm.words import Shingling, spaced_words
from tollgauge.operators.joins import CheckpointedTable


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows, shingle_size):
    doc_shingles = [
        (doc_id, get_shingles(corpus.split_on_whitespace(text), shingle_size))
        for doc_id, text in rows
    ]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(valid_docs, 2)
        if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set))
    ]
    roots = reference_connected_components(dict(doc_shingles), edges)
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    return [
        dict(zip(columns, (key, len(shingles), roots[key], key == roots[key])))
        for key, shingles in doc_shingles
    ]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \t\n ", max_size=40), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = list(map(set, Shingling(width, spaced_words).sets(pa.array(texts))))
    raw_sets = [get_shingles(corpus.split_on_whitespace(text), width) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed_sets, raw_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_lsh_collision_rate_matches_predicted_probability():
    texts = [
        make_numbered_words(f"p{pair}w", start, start + 30)
        for pair in range(2_000)
        for start in (0, 10)
    ]
    banding = TensoredBanding()
    keys = banding.half_keys(Shingling(1, spaced_words).sets(pa.array(texts))).values
    keys = keys.reshape(-1, 2, 2, banding.halves)
    has_collision = (keys[:, 0] == keys[:, 1]).any(axis=2).all(axis=1)
    assert abs(np.mean(~has_collision) - banding.miss_probability(0.5)) < 0.04
    assert banding.miss_probability(0.8) < 1 / 18_000


def test_sample_document_groups_match_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, definitions.NEAR_DUPLICATES)
    assert_same_rows(collect_dicts(jobs.near_duplicates(spark, medium_dir)), expected)


def test_chains_dense_clusters_and_edge_cases_match_brute_force(spark, as_if_huge):
    texts = [
        make_numbered_words("chain", start, start + 41) for start in range(0, 200, 3)
    ]
    texts += [make_numbered_words("exact", 0, 9), make_numbered_words("exact", 0, 11)]
    texts += [make_numbered_words("short", 0, 80), make_numbered_words("short", 0, 101)]
    texts += [generate_text("copy")] * 200 + [
        generate_text("copy").replace(" ", "\n ").replace("a", "A")
    ]
    texts += [f"{generate_text('crowd')} mark{i}" for i in range(300)]
    # Texts that share a template land in the same buckets, but are near-duplicates only in pairs.
    texts += [
        f"{generate_text('form')} {generate_text(i // 2, 10)} {i}" for i in range(400)
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (-8, "WORD"),
        (-9, corpus.LONG_TEXT + " end"),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words=2
    )
    assert_same_rows(collect_dicts(groups_df), brute_force_duplicate_groups(rows, 2))


@pytest.mark.parametrize("vocabulary", [16, 24])
def test_dense_cluster_components_match_brute_force(spark, vocabulary):
    rng = random.Random(vocabulary)
    words = make_numbered_words("w", 0, vocabulary).split()
    suffixes = (rng.sample(words, rng.randint(2, 9)) for _ in range(400))
    rows = [
        (n, " ".join([make_numbered_words(f"form{n % 2}", 0, 6), *suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    empty_roots = CheckpointedTable.of(
        table(spark, [], node=pa.int64(), root=pa.int64())
    )
    threshold = JaccardThreshold(Shingling(1, spaced_words), Fraction(4, 5))
    docs_df = make_documents_df(spark, rows)
    roots = crowds.connect_dense_clusters(
        docs_df.select("doc_id", "text"), empty_roots, threshold, 300
    )
    expected_roots = {
        row["doc_id"]: row["component_id"]
        for row in brute_force_duplicate_groups(rows, 1)
    }
    assert 10 < len(set(expected_roots.values())) < 350
    assert dict(roots.rows.collect()) == {
        doc_id: root for doc_id, root in expected_roots.items() if doc_id != root
    }


def test_comparison_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    def count_comparisons(compare):
        def wrapper(candidates_df, *args):
            comparison_counts[-1] += candidates_df.count()
            return compare(candidates_df, *args)

        return wrapper

    monkeypatch.setattr(
        near_duplicates, "_confirmed", count_comparisons(near_duplicates._confirmed)
    )
    monkeypatch.setattr(crowds, "_verified", count_comparisons(crowds._verified))
    # Two texts that share a template are near-duplicates if their suffixes total at most 20 words.
    suffix_lengths = {"above": [10], "below": [11], "mixed": range(5, 25)}
    comparison_counts = []
    for cluster_size in (200, 400):
        texts = [
            f"{make_numbered_words(template, 0, 81)} {make_numbered_words(f'{template}{n}x', 0, lengths[n % len(lengths)])}"
            for template, lengths in suffix_lengths.items()
            for n in range(cluster_size)
        ]
        comparison_counts.append(0)
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, list(enumerate(texts))), shingle_words=2
        )
        assert (
            groups_df.where("kept").count()
            == 1 + cluster_size + 1 + cluster_size * 9 // 20
        )
        assert comparison_counts[-1] < 2 * len(texts)
    assert comparison_counts[1] < 2.4 * comparison_counts[0]


def test_handles_duplicate_ids_with_non_nullable_columns(spark):
    rows = [
        (1, generate_text("one")),
        (5, generate_text("one")),
        (5, generate_text("two")),
        (7, generate_text("two")),
    ]
    docs_df = make_documents_df(
        spark, rows + [(9, generate_text("twice"))] * 2
    ).withColumn("a.source", F.lit("crawl"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row["doc_id"], row["a.source"]) for row in collect_dicts(deduplicated_df)
    ) == [
        (1, "crawl"),
        (9, "crawl"),
    ]


def test_components_span_partitions_with_long_paths_and_high_degree_nodes(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (7, 7),
        (500, 500),
    ]
    edges_df = table(spark, edges, one=pa.int64(), other=pa.int64()).repartition(4)
    actual = collect_dicts(connected_components(edges_df, links_at_once=20))
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual, [{"node": n, "root": root} for n, root in roots.items() if n != root]
    )
