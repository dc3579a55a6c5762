"""Compare vector index search results with brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import run_corpus_sql, table
from tests.support import collect_dicts
from tollgauge.llm import jobs, neighbours
from tollgauge.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalise
from tollgauge.llm.tiles import meet_in_tiles


def make_embeddings_df(spark, rows):
    rows = [(*row, None) for row in rows]
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        vector=pa.int8(),
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.choice(rng.normal(size=(40, 16)), count) + 0.3 * rng.normal(
        size=(count, 16)
    )


def get_ranked_ids(results):
    ids_by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: row["rank"]):
        ids_by_query[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(ids_by_query[row["query_id"]])
    return ids_by_query


def validate_and_compute_recall(results, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in results:
        cosine = unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]]
        assert row["score"] == pytest.approx(cosine, abs=1e-12)
    ids_by_query = get_ranked_ids(results)
    recalls = []
    for query_id in range(0, len(vectors), 50):
        ranking = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        assert (
            len(ids_by_query[query_id]) == 5 and query_id not in ids_by_query[query_id]
        )
        recalls.append(
            np.isin(ranking[ranking != query_id][:5], ids_by_query[query_id]).mean()
        )
    return np.mean(recalls)


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = l2_normalise(generate_clustered_vectors(8_000))
    graph = CentroidGraph.over(
        fit_balanced_centroids(points, 250, np.random.default_rng(0))
    )
    assignments = graph.homes(points, replicas=4, ratio=1.5)
    assert (
        245 <= len(graph.centroids) <= 250
        and np.bincount(assignments[:, 0]).max() < 3 * 32
    )
    assert 1 < (assignments >= 0).sum(axis=1).mean() < 4
    assert (
        np.mean(graph.search(points[:500], width=16)[0][:, 0] == assignments[:500, 0])
        > 0.98
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = run_corpus_sql(large_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            collect_dicts(jobs.similar_embeddings(spark, large_dir)), vectors
        )
        >= 0.9
    )


def test_search_probes_few_lists_and_splits_hot_vector_across_tiles(
    spark, as_if_huge, monkeypatch
):
    def join_tiles_with_size_check(left, right, side_rows, join_fn, fields):
        def checked_join(left_tile, right_tile):
            if max(len(left_tile), len(right_tile)) >= 300:
                raise ValueError("a tile is too large")
            return join_fn(left_tile, right_tile)

        return meet_in_tiles(left, right, side_rows, checked_join, fields)

    monkeypatch.setattr(neighbours, "meet_in_tiles", join_tiles_with_size_check)
    vectors = generate_clustered_vectors(6_000)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    index = neighbours.build_index(
        embeddings_df, neighbours.IndexSettings(block_rows=32)
    )
    scope = neighbours.tune_search_scope(index, embeddings_df.where("vec_id % 50 > 0"))
    assert scope.width <= 32
    results_df = neighbours.find_nearest_neighbours(index, queries_df, reach=scope)
    results = collect_dicts(results_df)
    assert get_ranked_ids(results)[0] == [3, 6, 9, 12, 15]
    assert get_ranked_ids(results)[150] == [0, 3, 6, 9, 12]
    recall = neighbours.compute_recall(
        results_df, neighbours.find_exact_neighbours(index, queries_df)
    )
    assert (
        recall == pytest.approx(validate_and_compute_recall(results, vectors))
        and recall >= 0.9
    )


def test_scan_fraction_decreases_beyond_first_graph_capacity(spark):
    def explode_lists(df):
        return df.selectExpr("block", "explode(lists) AS list")

    settings = neighbours.IndexSettings(lists_per_graph=32, block_rows=128)
    scan_fractions = []
    for count in (1_000, 8_000):
        vectors = np.random.default_rng(0).normal(size=(count, 5))
        embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
        index = neighbours.build_index(embeddings_df, settings)
        queries_df = embeddings_df.where("vec_id % 50 = 0")
        scope = neighbours.tune_search_scope(
            index, embeddings_df.where("vec_id % 50 > 0")
        )
        results = collect_dicts(
            neighbours.find_nearest_neighbours(index, queries_df, reach=scope)
        )
        assert validate_and_compute_recall(results, vectors) >= 0.9
        probes_df = explode_lists(neighbours.route_queries(index, queries_df, scope))
        postings_df = explode_lists(index.postings)
        scan_fractions.append(
            probes_df.join(postings_df, probes_df.columns).count()
            / postings_df.count()
            / (count / 50)
        )
    assert scan_fractions[1] < scan_fractions[0] / 2


def test_ignores_invalid_vectors(spark):
    valid_rows = [(0, [1e300, 0]), (1, [1, 1]), (1, [1, 1]), (2, [-1e-300, 0])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1, 0])]
    )
    results = collect_dicts(
        neighbours.find_nearest_neighbours(
            neighbours.build_index(embeddings_df), embeddings_df
        )
    )
    assert get_ranked_ids(results) == {0: [1, 2], 1: [0, 2], 2: [1, 0]}


def test_search_only_matches_vectors_of_same_dimension(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate([[1, 0], [1, 1], [0, 1], [1, 2, 3], [3, 2, 1]])
    )
    results = collect_dicts(
        neighbours.search_embeddings(
            embeddings_df, embeddings_df.where("vec_id IN (0, 3)")
        )
    )
    assert get_ranked_ids(results) == {0: [1, 2], 3: [4]}
    with pytest.raises(ValueError, match="differ in length"):
        neighbours.build_index(embeddings_df)
    with pytest.raises(Exception, match="index's length of 2"):
        neighbours.find_nearest_neighbours(
            neighbours.build_index(embeddings_df.where("vec_id < 3")), embeddings_df
        )


def test_exact_search_covers_all_queries_and_oversized_lists_preserve_recall(spark):
    vectors = generate_clustered_vectors(600)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    index = neighbours.build_index(
        embeddings_df, neighbours.IndexSettings(lists_per_graph=4, block_rows=64)
    )
    exact_df = neighbours.find_exact_neighbours(index, embeddings_df)
    exact_rows = collect_dicts(exact_df)
    assert (
        len(exact_rows) == 5 * 600
        and validate_and_compute_recall(exact_rows, vectors) == 1
    )
    assert (
        neighbours.compute_recall(
            neighbours.find_nearest_neighbours(index, embeddings_df), exact_df
        )
        >= 0.9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]], ids=["none", "one"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    rows = make_embeddings_df(spark, rows)
    assert collect_dicts(neighbours.search_embeddings(rows, rows)) == []
