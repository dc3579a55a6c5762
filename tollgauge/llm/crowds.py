"""Similarity join for dense document clusters, such as templated pages, without a cross join.

Uses prefix filtering (Xiao et al., 2008), with shingles sorted by ascending frequency. If two sets
match, their first common shingle falls within the probing prefix of the larger set and the shorter
indexing prefix of the smaller set. A document with a shared shingle in its indexing prefix is an
anchor. A cluster just below the threshold has no anchors, since each member's prefix contains only
its own unique shingles, so it requires no comparisons.

Anchors are grouped into blocks of bounded size. A document probes a block only if an anchor there
is in another component, shares a prefix shingle, and passes the size filter. Full sets are compared
within the block, and only edges that merge two components are emitted. Each document first probes
only its best candidate block, which resolves most documents that have a match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_texts
from tollgauge.llm.components import merge_components, with_component
from tollgauge.llm.ragged import Ragged, factorize
from tollgauge.llm.similarity import (
    JaccardThreshold,
    intersection_upper_bound,
    build_parity_sketches,
)
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.sources.storage import checkpoint

BLOCK_SHINGLES = 500_000


def connect_dense_clusters(
    texts: DataFrame,
    roots: CheckpointedTable,
    rule: JaccardThreshold,
    block_shingles: int = BLOCK_SHINGLES,
) -> CheckpointedTable:
    """Merge the components in `roots` using all matches among the given (`doc_id`, `text`) rows."""
    sets = checkpoint(_build_shingle_sets(texts, rule))
    prefixes = CheckpointedTable.of(
        _build_prefixes(with_component(sets, roots), rule)
    ).rows
    anchors = prefixes.where(rule.holds(F.col("size"), F.col("size"), F.col("rest")))
    blocks = _assign_blocks(anchors, block_shingles)
    if not blocks.count:
        return roots
    anchors = anchors.join(blocks.join_side, "member")
    for exhaustive in (False, True):
        router = _BlockRouter(
            with_component(prefixes, roots), with_component(anchors, roots), rule
        )
        probes = CheckpointedTable.of(
            router.remaining() if exhaustive else router.likeliest()
        )
        if probes.count:
            members = with_component(sets, roots)
            edges = _verified(probes.rows, blocks.rows, members, rule, block_shingles)
            roots = merge_components(roots, edges)
    return roots


def _build_shingle_sets(texts: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Compute each text's `shingles`, `size` and `member` id, unique even if `doc_id` repeats."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = rule.shingling.sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "shingles": sets.to_arrow(),
        }

    sets = map_texts(
        texts, shingle_batch, "doc_id long, size long, shingles array<long>"
    )
    return sets.withColumn("member", F.monotonically_increasing_id())


def _build_prefixes(sets: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Return one row per member and prefix `shingle`, with `rest` counting shingles from there on.

    A shingle found in only one component cannot merge two, so it is treated as rarest and omitted.
    """
    exploded = sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), is_shared
    )
    shared = CheckpointedTable.of(shingle_counts.where("is_shared").drop("is_shared"))
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    by_member = exploded.join(shared.join_side, "shingle").groupBy(
        "member", "doc_id", "size"
    )
    suffix_length = F.call_function(
        "div", F.col("size") * rule.least.numerator - 1, F.lit(rule.least.denominator)
    )
    prefix = F.slice(
        "shared", 1, F.greatest(F.col("rest") - suffix_length, F.lit(0)).cast("int")
    )
    return (
        by_member.agg(rarest_first.alias("shared"), F.count("*").alias("rest"))
        .select(
            "member",
            "doc_id",
            "size",
            "rest",
            F.posexplode(prefix).alias("place", "shingle"),
        )
        .withColumn("rest", F.col("rest") - F.col("place"))
        .drop("place")
    )


def _assign_blocks(anchors: DataFrame, block_shingles: int) -> CheckpointedTable:
    """Assign each anchor a `block` by its most frequent shingle, to co-locate similar documents."""
    shingle_counts = CheckpointedTable.of(anchors.groupBy("shingle").count())
    blocking_key = F.max(F.struct("count", "shingle"))["shingle"].alias("home")
    members = (
        anchors.join(shingle_counts.join_side, "shingle")
        .groupBy("member", "size")
        .agg(blocking_key)
    )
    salted = _split_groups(CheckpointedTable.of(members).rows, "home", block_shingles)
    return CheckpointedTable.of(
        salted.select("member", F.xxhash64("home", "part").alias("block"))
    )


def _split_groups(members: DataFrame, group_col: str, shingles: int) -> DataFrame:
    """Add a salt column, `part`, that splits each group into parts of about `shingles` shingles."""
    part_counts = CheckpointedTable.of(
        members.groupBy(group_col).agg(F.ceil(F.sum("size") / shingles).alias("parts"))
    )
    salt = F.pmod(F.xxhash64("member"), "parts").alias("part")
    return members.join(part_counts.join_side, group_col).select(*members.columns, salt)


class _BlockRouter:
    """Selects the blocks each member must probe, as rows of `member`, `size` and `block`."""

    def __init__(self, prefixes: DataFrame, anchors: DataFrame, rule: JaccardThreshold):
        block_stats = anchors.groupBy("shingle", "block").agg(
            F.min("size").alias("smallest"),
            F.max("rest").alias("longest"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        block_stats = CheckpointedTable.of(block_stats).rows
        best = F.min(F.struct("smallest", "block", "low"))
        best_blocks = CheckpointedTable.of(
            block_stats.groupBy("shingle").agg(best.alias("best"))
        ).join_side
        self._rule = rule
        self._offers = block_stats.join(best_blocks, "shingle")
        self._asking = prefixes.join(best_blocks, "shingle").where(
            self._has_room(F.col("best.smallest"), F.col("rest"))
        )

    def likeliest(self) -> DataFrame:
        """Return the block of each member's smallest candidate anchor in another component."""
        cross_component = self._asking.where(F.col("component") != F.col("best.low"))
        return cross_component.groupBy("member", "size").agg(
            F.min("best")["block"].alias("block")
        )

    def remaining(self) -> DataFrame:
        """Return all blocks that may contain a match for each member.

        A shingle's leading component (`best.low`) is never joined with itself.
        """

        def has_only_component(col_name: str) -> Column:
            return (F.col("low") == F.col(col_name)) & (
                F.col("high") == F.col(col_name)
            )

        leader_flags = F.when(has_only_component("best.low"), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        index_side = self._offers.withColumn("leads", F.explode(leader_flags)).drop(
            "best"
        )
        probe_side = self._asking.withColumn(
            "leads", F.col("component") == F.col("best.low")
        )
        can_match = self._has_room(F.col("smallest"), F.least("rest", "longest"))
        candidates = probe_side.join(index_side, ["shingle", "leads"]).where(
            can_match & ~has_only_component("component")
        )
        return candidates.select("member", "size", "block").distinct()

    def _has_room(self, min_size: Column, common: Column) -> Column:
        return (min_size <= F.col("size")) & self._rule.holds(
            F.col("size"), min_size, common
        )


def _verified(
    visits: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    rule: JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Verify the probes in `visits` against their blocks and return the resulting edges.

    Each block's probes are split into parts of bounded size, and the block is replicated per part.
    """
    probes = _split_groups(visits, "block", block_shingles).drop("size")
    anchors = blocks.join(probes.select("block", "part").distinct(), "block")

    def find_edges(probe_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        return _find_spanning_edges(probe_table, anchor_table, rule)

    def group_by_block_part(members: DataFrame) -> GroupedData:
        df = members.join(sets, "member").select(
            "block", "part", "component", "shingles"
        )
        # Cogroup rejects two sides with identical column references, so re-alias the columns.
        return df.toDF(*df.columns).groupBy("block", "part")

    return (
        group_by_block_part(probes)
        .cogroup(group_by_block_part(anchors))
        .applyInArrow(find_edges, "one long, other long")
    )


def _find_spanning_edges(
    probes: pa.Table, anchors: pa.Table, rule: JaccardThreshold
) -> pa.Table:
    """Return a spanning forest of the components connected by probe-anchor matches."""
    members = pa.concat_tables([anchors, probes.cast(anchors.schema)])
    sets = Ragged.from_arrow(members["shingles"])
    sketches = build_parity_sketches(Ragged(sets.values.view(np.uint64), sets.sizes))
    sets, in_probe = Ragged(factorize(sets.values), sets.sizes), np.zeros(
        len(sets.values), bool
    )
    components = members["component"].to_numpy()
    roots = components.copy()
    anchor_sizes = sets.sizes[: len(anchors)]
    for probe, probe_set in list(enumerate(sets))[len(anchors) :]:
        bounds = intersection_upper_bound(
            len(probe_set), anchor_sizes, sketches[: len(anchors)] ^ sketches[probe]
        )
        candidates = np.flatnonzero(rule.holds(len(probe_set), anchor_sizes, bounds))
        candidates = candidates[np.argsort((anchor_sizes - 2 * bounds)[candidates])]
        in_probe[probe_set] = True
        # Check the best candidate first: a match avoids comparisons with the rest of its component.
        for batch in np.split(candidates, [1]):
            if len(batch := batch[roots[batch] != roots[probe]]):
                anchor_sets = sets.take(batch)
                overlaps = anchor_sets.reduce(np.add, in_probe[anchor_sets.values])
                matched_roots = roots[
                    [
                        probe,
                        *batch[rule.holds(len(probe_set), anchor_sets.sizes, overlaps)],
                    ]
                ]
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
        in_probe[probe_set] = False
    edges = np.unique(np.stack([components, roots])[:, components != roots], axis=1)
    return pa.table({"one": edges[0], "other": edges[1]})
