"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Each vector is assigned to its nearest centroid, or replicated to several if it is near a boundary.
A query finds its nearest centroids in an in-memory graph and probes only the lists whose centroid
is within a given ratio of the minimum distance (Chen et al., 2021). The right search scope depends
on the data, so it is tuned against brute-force results for a bounded sample of the queries.

A single graph holds a limited number of centroids, so a list larger than a block is split into
sublists. It gets its own centroids and graph, fitted and stored on the executors, which route its
postings and queries to the sublists. The centroid count thus grows with the table while the data
scanned per query does not. Short lists share a block, and no task sees more than one tile of a block.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_batches
from tollgauge.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    get_block_slices,
    l2_normalise,
)
from tollgauge.llm.ragged import Ragged, run_starts, run_slices
from tollgauge.llm.tiles import meet_in_tiles
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.storage import checkpoint

_log = logging.getLogger(__name__)

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_ROUNDING_TOLERANCE = 1e-12
_SUBLISTS_PER_BLOCK = 8
_SUBLIST_REPLICAS = 2


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters. Each graph is fitted on at most `max_sample_values` scalars."""

    vectors_per_list: int = 32
    lists_per_graph: int = 16_384
    replicas: int = 4
    boundary_ratio: float = 1.5
    block_rows: int = 4_096
    max_sample_values: int = 8_000_000


@dataclass(frozen=True)
class Reach:
    """Search scope: up to `width` nearest lists, within `ratio` times the minimum distance.

    `sublists` is the number of nearest sublists to probe in a split list.
    """

    width: int
    ratio: float
    sublists: int = 2


@dataclass(frozen=True)
class _IndexLayout:
    """A centroid graph with the size and block id of each posting list.

    `own_sizes` is a lower bound on each list's size, excluding replicas. Split lists have negative
    block ids.
    """

    graph: CentroidGraph
    own_sizes: np.ndarray
    blocks: np.ndarray

    def probes(
        self, queries: pa.RecordBatch, reach: Reach, k: int
    ) -> Iterator[Columns]:
        """Yield a copy of each query for every block it needs to probe."""
        list_count, dimension = self.graph.centroids.shape
        for part in get_block_slices(
            len(queries), list_count + reach.width * dimension
        ):
            lists = self._lists_to_read(
                _to_unit_vectors(queries["vector"][part]), reach, k
            )
            yield self.by_block(queries[part], lists)

    def by_block(self, rows: pa.RecordBatch, lists: Ragged) -> Columns:
        """Group each row's lists by block and return one copy of the row per block."""
        blocks = self.blocks[lists.values]
        order = np.lexsort([lists.rows, blocks])
        starts = np.union1d(run_starts(blocks[order]), run_starts(lists.rows[order]))
        copies = rows.take(lists.rows[order[starts]])
        return {
            "vec_id": copies["vec_id"],
            "vector": copies["vector"],
            "block": blocks[order[starts]],
            "lists": Ragged(
                lists.values[order], np.diff(starts, append=len(order))
            ).to_arrow(),
        }

    def _lists_to_read(self, queries: np.ndarray, reach: Reach, k: int) -> Ragged:
        """Select the lists in the search scope, adding more until they hold over `k` vectors."""
        lists, distances = self.graph.search(queries, reach.width)
        cumulative_sizes = np.cumsum(self.own_sizes[lists], axis=1)
        if cumulative_sizes[:, -1].min() <= k and reach.width < len(self.own_sizes):
            return self._lists_to_read(queries, Reach(2 * reach.width, reach.ratio), k)
        selected = (_distance_ratios(distances) <= reach.ratio) | (
            cumulative_sizes - self.own_sizes[lists] <= k
        )
        return Ragged(lists[selected], selected.sum(axis=1))


@dataclass(frozen=True)
class VectorIndex:
    """Vectors, their postings, the broadcast layout, and any sublist layouts (`divided`)."""

    vectors: DataFrame
    postings: DataFrame
    layout: Broadcast
    settings: IndexSettings
    divided: DataFrame | None = None

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.layout.value.graph.centroids.shape[1]


def search_embeddings(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index the embeddings and run `find_nearest_neighbours` for every valid query.

    Cosine similarity requires equal dimensions, so a separate index is built for each dimension.
    """
    dimension = F.size("embedding")
    dimensions = queries.where(_is_valid_embedding()).select(
        dimension
    ).distinct().collect() or [(0,)]
    groups = (
        (embeddings.where(dimension == n), queries.where(dimension == n))
        for (n,) in dimensions
    )
    return union_all(
        find_nearest_neighbours(build_index(rows, settings), query_rows, k)
        for rows, query_rows in groups
    )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over the valid rows of `vec_id` and `embedding`.

    A row is dropped if its id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Mixed dimensions raise `ValueError`. Rows are deduplicated by id, keeping the
    vector that sorts last. Other columns are ignored, and empty input gives an empty index.
    """
    vectors = checkpoint(_clean_embeddings(embeddings))
    dimension_counts = vectors.groupBy(F.size("vector")).count().take(2)
    if len(dimension_counts) > 1:
        raise ValueError(
            "the vectors differ in length; search_embeddings indexes each length"
        )
    dimension, count = dimension_counts[0] if dimension_counts else (1, 0)

    sample = _sample_vectors(vectors, max(1, settings.max_sample_values // dimension))
    list_count = min(
        math.ceil(count / settings.vectors_per_list), settings.lists_per_graph
    )
    points = _to_unit_vectors(sample["vector"]) if count else np.ones((1, 1))
    graph = CentroidGraph.over(
        fit_balanced_centroids(points, list_count, np.random.default_rng(0))
    )

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        lists = _assign_lists(graph, batch, settings.replicas, settings.boundary_ratio)
        yield {
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
            "lists": lists.to_arrow(),
        }

    schema = vectors.schema.toDDL()
    assignments = checkpoint(
        map_batches(vectors, assign_batch, f"{schema}, lists array<long>")
    )
    layout = embeddings.sparkSession.sparkContext.broadcast(
        _build_layout(graph, assignments, settings)
    )

    def build_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield layout.value.by_block(batch, Ragged.from_arrow(batch["lists"]))

    def build_sublist_postings(
        sublayout: _IndexLayout, rows: pa.RecordBatch
    ) -> Iterator[Columns]:
        sublists = _assign_lists(
            sublayout.graph, rows, _SUBLIST_REPLICAS, settings.boundary_ratio
        )
        yield sublayout.by_block(rows, sublists)

    postings = map_batches(
        assignments, build_postings, f"{schema}, block long, lists array<long>"
    )
    index = VectorIndex(vectors, postings, layout, settings)
    if layout.value.blocks.min() >= 0:
        return index
    index = replace(index, divided=_split_large_lists(index))
    return replace(
        index, postings=_route_to_sublists(index, postings, build_sublist_postings)
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, reach: Reach | None = None
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`.

    `queries` has `vec_id` and `embedding`, and is cleaned as in `build_index`; a dimension mismatch
    with the index raises an error. The row with the query's own id is never returned. `score` is
    the cosine similarity in double precision, and ties are broken by the smaller id. If `reach` is
    omitted, it is chosen by `tune_search_scope`.
    """
    probes = route_queries(
        index, queries, reach or tune_search_scope(index, queries, k), k
    )
    return _scan_blocks(probes, index.postings, index.settings.block_rows, k)


def route_queries(
    index: VectorIndex, queries: DataFrame, reach: Reach, k: int = 5
) -> DataFrame:
    """Return one row per query and `block`, with the `lists` to probe in that block."""
    # Routing costs far more than the input size suggests, so set the partition count explicitly.
    partition_count = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = index.layout
    valid_queries = _asking(index, queries.repartition(partition_count, "vec_id"))
    schema = f"{valid_queries.schema.toDDL()}, block long, lists array<long>"
    probes = map_batches(
        valid_queries, lambda rows: layout.value.probes(rows, reach, k), schema
    )
    probes = checkpoint(probes)
    sublist_scope = Reach(reach.sublists, math.inf)
    return _route_to_sublists(
        index, probes, lambda sublayout, rows: sublayout.probes(rows, sublist_scope, k)
    )


def find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Like `find_nearest_neighbours`, but compare every query with all rows, tile by tile."""
    single_list = {"block": F.lit(0), "lists": F.array(F.lit(0))}
    inputs = (
        rows.withColumns(single_list)
        for rows in (_asking(index, queries), index.vectors)
    )
    return _scan_blocks(*map(checkpoint, inputs), index.settings.block_rows, k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(retrieved, join_keys, "left")
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def tune_search_scope(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    max_queries: int = 256,
) -> Reach:
    """Find the smallest search scope that achieves `target_recall` on a sample of the queries.

    With split lists the target applies at both levels, so the overall target is its square.
    """
    single_list = F.array(F.lit(0)).alias("lists")
    sample_table = _sample_vectors(
        _asking(index, queries).select("*", single_list), max_queries
    )
    rows = index.vectors.select("*", single_list)
    scored_pairs = map_batches(
        rows, lambda batch: [_scan_lists(sample_table, batch, k)], _PAIR_SCHEMA
    )
    ground_truth = checkpoint(
        _select_top_k(scored_pairs, k).select("query_id", "vec_id")
    )
    sample = queries.sparkSession.createDataFrame(sample_table).withColumnRenamed(
        "vector", "embedding"
    )
    reach = _tune_list_search_scope(index, sample, ground_truth, target_recall)
    while index.divided is not None and reach.sublists < index.settings.lists_per_graph:
        if (
            compute_recall(
                find_nearest_neighbours(index, sample, k, reach), ground_truth
            )
            >= target_recall**2
        ):
            break
        reach = replace(reach, sublists=2 * reach.sublists)
    return reach


def _tune_list_search_scope(
    index: VectorIndex,
    queries: DataFrame,
    ground_truth: DataFrame,
    target_recall: float,
) -> Reach:
    valid_queries = _clean_embeddings(queries).toDF("query_id", "query")
    pairs = valid_queries.join(
        F.broadcast(index.vectors.join(F.broadcast(ground_truth), "vec_id")), "query_id"
    )
    pairs = pairs.toArrow()
    graph = index.layout.value.graph
    settings = index.settings
    width = 16
    if not len(pairs):
        return Reach(width, 1.0)
    assignments = graph.homes(
        _to_unit_vectors(pairs["vector"]), settings.replicas, settings.boundary_ratio
    )
    _, first_rows, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    while True:
        lists, distances = graph.search(
            _to_unit_vectors(pairs["query"])[first_rows], width
        )
        # The extra column is a sentinel for unused replicas, which have list id -1.
        ratios = np.full((len(first_rows), len(graph.centroids) + 1), np.inf)
        np.put_along_axis(ratios, lists, _distance_ratios(distances), axis=1)
        min_ratios = ratios[query_indices[:, None], assignments].min(axis=1)
        ratio = float(
            np.sort(min_ratios)[math.ceil(target_recall * len(min_ratios)) - 1]
        )
        if math.isfinite(ratio):
            reach = Reach(width, ratio * (1 + _ROUNDING_TOLERANCE))
            _log.info(
                "%s has a recall of %.3f on the sample",
                reach,
                np.mean(min_ratios <= ratio),
            )
            return reach
        width *= 2


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        is_finite
        & F.exists("embedding", lambda value: value != 0)
        & F.isnotnull("vec_id")
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    ids = F.col("vec_id").cast("long").alias("vec_id")
    return (
        embeddings.where(_is_valid_embedding())
        .groupBy(ids)
        .agg(F.max("embedding").alias("vector"))
    )


def _asking(index: VectorIndex, queries: DataFrame) -> DataFrame:
    if not index.layout.value.own_sizes.any():
        return _clean_embeddings(queries).limit(0)
    dimension_error = F.raise_error(
        f"a query does not have the index's length of {index.dimension}"
    )
    vector = F.when(F.size("vector") == index.dimension, F.col("vector")).otherwise(
        dimension_error
    )
    return _clean_embeddings(queries).withColumn("vector", vector)


def _scan_blocks(
    probes: DataFrame, postings: DataFrame, block_rows: int, k: int
) -> DataFrame:
    def scan_tile(probe_batch: pa.Table, posting_batch: pa.Table) -> Columns:
        return _scan_lists(probe_batch, posting_batch, k)

    return _select_top_k(
        meet_in_tiles(probes, postings, block_rows, scan_tile, _PAIR_SCHEMA), k
    )


def _sampling_key() -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(0)), F.lit(2**52)) / 2**52


def _sample_vectors(vectors: DataFrame, count: int) -> pa.Table:
    """Take a deterministic sample, prefiltering the rows to keep the final merge small."""
    prefiltered = vectors.where(_sampling_key() * vectors.count() <= 2 * count + 32)
    return prefiltered.orderBy(_sampling_key()).limit(count).toArrow()


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise(
        Ragged.from_arrow(vectors).values.astype(float).reshape(len(vectors), -1)
    )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return distances / distances[:, :1].clip(_ROUNDING_TOLERANCE)


def _assign_lists(
    graph: CentroidGraph, rows: pa.RecordBatch, replicas: int, ratio: float
) -> Ragged:
    assignments = graph.homes(_to_unit_vectors(rows["vector"]), replicas, ratio)
    return Ragged(assignments[assignments >= 0], (assignments >= 0).sum(axis=1))


def _build_layout(
    graph: CentroidGraph, assignments: DataFrame, settings: IndexSettings
) -> _IndexLayout:
    """Pack short lists into shared blocks and mark oversized lists for splitting."""
    counts = (
        assignments.select(F.posexplode("lists").alias("replica", "list"))
        .groupBy("list")
        .agg(F.count("*"), F.count_if(F.col("replica") == 0))
        .toArrow()
    )
    sizes, primary_sizes = np.zeros((2, len(graph.centroids)), np.int64)
    sizes[counts[0]], primary_sizes[counts[0]] = counts[1], counts[2]
    is_oversized = sizes > settings.block_rows
    block_ids = np.cumsum(sizes * ~is_oversized) // settings.block_rows
    return _IndexLayout(
        graph,
        primary_sizes,
        np.where(is_oversized, -np.cumsum(is_oversized), block_ids),
    )


def _split_large_lists(index: VectorIndex) -> DataFrame:
    """Return each oversized list's `block` and a sublist `layout` fitted on a sample of it."""
    settings = index.settings
    oversized = index.postings.where("block < 0")
    sublist_size = max(
        settings.vectors_per_list, settings.block_rows // _SUBLISTS_PER_BLOCK
    )

    def fit_layout(sample: pa.Table) -> pa.Table:
        points = _to_unit_vectors(sample.sort_by("vec_id")["vector"])
        block = sample["block"][0].as_py()
        size = sample["size"][0].as_py()
        count = min(math.ceil(size / sublist_size), settings.lists_per_graph)
        graph = CentroidGraph.over(
            fit_balanced_centroids(points, count, np.random.default_rng(0))
        )
        sublist_ids = np.arange(len(graph.centroids))
        primary_sizes = np.bincount(
            graph.homes(points, 1, 1)[:, 0], minlength=len(sublist_ids)
        )
        layout = _IndexLayout(graph, primary_sizes, (-block << 32) + sublist_ids)
        return pa.table({"block": [block], "layout": [pickle.dumps(layout)]})

    stats = CheckpointedTable.of(
        oversized.groupBy("block").agg(
            F.count("*").alias("size"), F.min(_sampling_key())
        )
    )
    with_stats = oversized.join(stats.join_side.toDF("block", "size", "least"), "block")
    sample_rows = settings.max_sample_values / index.dimension
    sampled = with_stats.where(
        (_sampling_key() - F.col("least")) * F.col("size") <= sample_rows
    )
    return checkpoint(
        sampled.groupBy("block").applyInArrow(fit_layout, "block long, layout binary")
    )


def _route_to_sublists(
    index: VectorIndex,
    rows: DataFrame,
    route_fn: Callable[[_IndexLayout, pa.Table], Iterator[Columns]],
) -> DataFrame:
    """Route the postings or probes of split lists to their sublists' blocks."""

    def route_tile(tile: pa.Table, layouts: pa.Table) -> pa.Table:
        layout = pickle.loads(layouts["layout"][0].as_py())
        return pa.concat_tables(map(pa.table, route_fn(layout, tile)))

    if index.divided is None:
        return rows
    oversized = rows.where("block < 0")
    schema = rows.schema.toDDL()
    routed = meet_in_tiles(
        oversized, index.divided, index.settings.block_rows, route_tile, schema
    )
    return rows.where("block >= 0").union(checkpoint(routed))


def _group_rows_by_list(rows: pa.Table | pa.RecordBatch) -> dict[int, np.ndarray]:
    """Map each list id to the indices of the rows that reference it, ordered by `vec_id`."""
    lists = Ragged.from_arrow(rows["lists"])
    order = np.lexsort([rows["vec_id"].to_numpy()[lists.rows], lists.values])
    list_ids = lists.values[order]
    return {list_ids[run.start]: lists.rows[order[run]] for run in run_slices(list_ids)}


def _scan_lists(
    probe_batch: pa.Table, posting_batch: pa.Table | pa.RecordBatch, k: int
) -> Columns:
    """Return each query's `k` nearest neighbours among the postings of the lists it probes."""
    query_ids = probe_batch["vec_id"].to_numpy()
    ids = posting_batch["vec_id"].to_numpy()
    probes = _group_rows_by_list(probe_batch)
    postings = _group_rows_by_list(posting_batch)
    if probes.keys().isdisjoint(postings):
        return {"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)}
    queries = _to_unit_vectors(probe_batch["vector"])
    vectors = _to_unit_vectors(posting_batch["vector"])
    vector_codes, _ = pd.factorize(
        np.array([vector.tobytes() for vector in vectors], object)
    )
    shortlist = []
    for list_id in probes.keys() & postings:
        # Among duplicate vectors, only those with the smallest ids can be returned.
        candidates = postings[list_id][
            _occurrence_indices(vector_codes[postings[list_id]]) <= k
        ]
        for part in get_block_slices(
            len(probes[list_id]), len(candidates) + k * vectors.shape[1]
        ):
            query_rows = probes[list_id][part]
            approx_scores = queries[query_rows] @ vectors[candidates].T
            top_n = min(k + 1, len(candidates))
            cutoff = (
                np.partition(approx_scores, -top_n)[:, -top_n, None]
                - _ROUNDING_TOLERANCE
            )
            left, right = np.nonzero(
                (approx_scores >= cutoff)
                & (query_ids[query_rows, None] != ids[candidates])
            )
            left, right = query_rows[left], candidates[right]
            # Matrix product rounding varies by position; rescore so equal vectors get equal scores.
            shortlist.append(
                (query_ids[left], ids[right], (queries[left] * vectors[right]).sum(1))
            )
    columns = ["query_id", "vec_id", "score"]
    pairs = pd.DataFrame(
        dict(zip(columns, map(np.concatenate, zip(*shortlist))))
    ).drop_duplicates()
    sorted_pairs = pairs.sort_values(["score", "vec_id"], ascending=[False, True])
    top_k = sorted_pairs.groupby("query_id").head(k)
    return {name: top_k[name].to_numpy() for name in columns}


def _occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    occurrences = np.empty(len(values), np.intp)
    occurrences[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return occurrences


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct neighbours per query.

    Replicas of a vector share a dense rank, and Spark applies the limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()
