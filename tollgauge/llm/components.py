"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import ship_package
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.sources.storage import checkpoint

MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two non-null integer columns. Each task first reduces its local edges to
    stars, in batches of `links_at_once`. In each subsequent iteration, every node links to its
    smallest neighbour's parent and transfers its other edges to that neighbour. This halves path
    lengths until only stars remain. The edge count never grows, and no component has to be
    collected in one place.
    """
    ship_package()
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    input_edges = CheckpointedTable.of(edges.select(endpoints), links_at_once).rows

    def build_local_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= links_at_once:
                yield _build_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    reduced_edges = checkpoint(
        input_edges.mapInArrow(build_local_stars, "node long, root long")
    )
    while not _is_star_forest(reduced_edges):
        reduced_edges = checkpoint(_compress_paths(reduced_edges))
    return reduced_edges


def merge_components(roots: CheckpointedTable, edges: DataFrame) -> CheckpointedTable:
    """Update a `connected_components` result with additional edges."""
    edges = CheckpointedTable.of(edges)
    return (
        CheckpointedTable.of(connected_components(roots.rows.union(edges.rows)))
        if edges.count
        else roots
    )


def with_component(df: DataFrame, roots: CheckpointedTable) -> DataFrame:
    """Set `component` to the root of each row's `doc_id`."""
    joined = df.join(roots.join_side.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node in a 2 x n edge array directly to the smallest node in its component."""
    nodes, indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while indices.size:
        np.minimum.at(roots, indices.max(axis=0), indices.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        indices = roots[indices]
        indices = indices[:, indices[0] != indices[1]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("uses")
    )
    return degrees.where("has_root = 1 AND uses > 1").count() == 0


def _compress_paths(edges: DataFrame) -> DataFrame:
    # Checkpoint so that adaptive query execution can split joins skewed by high-degree nodes.
    parents = checkpoint(edges.groupBy("node").agg(F.min("root")))
    joined = edges.join(parents.toDF("node", "parent"), "node").join(
        parents.toDF("root", "beyond"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("beyond", "root")
    rewired = joined.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return rewired.where("node <> root").distinct()
