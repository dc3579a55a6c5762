"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document gets two small
collections of half-keys, and each pair of a left and a right half forms the key for one table, so
160 minhashes cover 400 tables that would otherwise need 3,200.

To keep large groups cheap, identical shingle sets are deduplicated first. Each document is then
compared with a single candidate, which connects most groups. Small buckets that still span several
components are compared pairwise. Large ones are treated as dense clusters, where an exact prefix
filter finds the matches without enumerating all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    compute_text_metrics,
    select_document_metrics,
)
from tollgauge.llm.components import (
    connected_components,
    merge_components,
    with_component,
)
from tollgauge.llm.crowds import connect_dense_clusters
from tollgauge.llm.ragged import Ragged, concat_ranges, slice_by_weight
from tollgauge.llm.similarity import (
    PARITY_WORDS,
    JaccardThreshold,
    intersection_upper_bound,
    build_parity_sketches,
)
from tollgauge.llm.words import (
    Shingling,
    combine_hashes,
    mix64,
    to_odd_uint32,
    minhash_multipliers,
    spaced_words,
)
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.sources.storage import checkpoint

# Approximate number of pivots per bucket. Buckets with more members are treated as dense clusters.
_PIVOTS = 8
_TILE_MEMBERS = 256
_MAX_PAIRS_PER_BATCH = 50_000


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with two collections of `halves` half-keys, each made of `rows` minhashes."""

    halves: int = 20
    rows: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, sets: Ragged) -> Ragged:
        """Return each set's left half-keys followed by its right half-keys."""
        count = 2 * self.halves
        hashes = to_odd_uint32(sets.values)
        minhashes = [
            sets.reduce(np.minimum, hashes * factor)
            for factor in minhash_multipliers(count * self.rows)
        ]
        keys = np.arange(count, dtype=np.uint64)[:, None]
        for band_row in np.reshape(minhashes, (self.rows, count, -1)):
            keys = combine_hashes(keys, band_row)
        return Ragged(keys.T.ravel(), np.full(len(sets.sizes), count))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row of `doc_id` and `text`.

    Documents match if the Jaccard similarity of their full shingle sets is at least `similarity`.
    Texts are split on ASCII whitespace, and A to Z are lowercased. `component_id` is the smallest
    id in the connected component, and that document is marked `kept`. There are no false positives.
    The default banding misses one match in 19,000 at similarity 0.8, and one in a billion at 0.9.

    Null or blank texts have no shingles and no matches. Long texts are not truncated. Rows that
    share an id are one document, which matches whenever any of its texts does. A row with a null id
    has no matches and a null component, and is kept. Other columns are ignored, and empty input
    gives empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must lie above 0 and be at most 1")
    threshold = Fraction(similarity).limit_denominator()
    rule = JaccardThreshold(Shingling(shingle_words, spaced_words), threshold)
    signatures = checkpoint(
        select_document_metrics(docs, _compute_signature(rule.shingling, banding))
    )
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = eligible.groupBy("digest", "half_keys").agg(
        F.min("doc_id").alias("doc_id")
    )
    sketches = eligible.select("doc_id", "n_shingles", "parity").distinct()
    members = _assign_lsh_buckets(distinct_sets, banding).join(sketches, "doc_id")
    roots = _connect_buckets(members, select_id_and_text(docs), rule)

    canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    roots = _link_shared_ids(roots, eligible.select("doc_id", "digest"), canonical_ids)
    components = checkpoint(
        with_component(canonical_ids, roots).select("digest", "component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signatures.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `find_near_duplicate_groups`.

    If several rows share the kept id, keep the one whose text sorts last. Null-id rows are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity).dropna(
        subset="doc_id"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = CheckpointedTable.of(id_stats.where("NOT kept OR rows > 1"))
    deduplicated = docs.join(duplicate_ids.join_side, "doc_id", "left_anti")
    if not duplicate_ids.rows.where("kept").isEmpty():
        repeated = docs.join(
            duplicate_ids.join_side.where("kept"), "doc_id", "left_semi"
        )
        row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated.groupBy("doc_id").agg(row).select("row.*")
        )
    return deduplicated.select(
        [f"`{name.replace('`', '``')}`" for name in docs.columns]
    )


class _TileSide:
    """An Arrow column of bucket member lists, unpacked into NumPy arrays."""

    def __init__(self, lists: pa.ListArray):
        ids, components, sizes, parity = lists.flatten().flatten()
        self.ids = Ragged(ids.to_numpy(), lists.value_lengths().to_numpy())
        self.components = components.to_numpy()
        self.sizes = sizes.to_numpy()
        self.parity = (
            parity.flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
        )


def _compute_signature(shingling: Shingling, banding: TensoredBanding) -> Column:
    """Compute each shingle set's size, 128-bit digest, half-keys and parity sketch."""

    def compute_batch_signatures(texts: pa.Array) -> Columns:
        sets = shingling.sets(texts)
        sums = [
            sets.reduce(np.add, hashes) for hashes in (sets.values, mix64(sets.values))
        ]
        parity = Ragged(
            build_parity_sketches(sets).ravel(), np.full(len(texts), PARITY_WORDS)
        )
        return {
            "n_shingles": sets.sizes,
            "digest": [pair.tobytes() for pair in np.column_stack(sums)],
            "half_keys": banding.half_keys(sets).to_arrow(),
            "parity": parity.to_arrow(),
        }

    schema = "n_shingles long, digest binary, half_keys array<long>, parity array<long>"
    return compute_text_metrics(compute_batch_signatures, schema, "text")


def _assign_lsh_buckets(signatures: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return `bucket` and `doc_id` for every pair of a document's left and right half-keys.

    Half-keys unique to one document are dropped before pairing. The rest are identified by their
    smallest `doc_id`, so tables that hold the same few documents collapse into one bucket.
    """
    half_keys = signatures.select(
        "doc_id", F.posexplode("half_keys").alias("place", "half")
    )
    key_counts = half_keys.groupBy("half").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("uses")
    )
    shared_keys = CheckpointedTable.of(key_counts.where("uses > 1").drop("uses"))
    is_left = F.col("place") < banding.halves
    return (
        half_keys.join(shared_keys.join_side, "half")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_left, F.col("name"))).alias("left"),
            F.collect_set(F.when(~is_left, F.col("name"))).alias("right"),
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select(F.xxhash64("left", "right").alias("bucket"), "doc_id")
    )


def _connect_buckets(
    members: DataFrame, texts: DataFrame, rule: JaccardThreshold
) -> CheckpointedTable:
    """Compute connected components over all matching pairs that share a bucket."""
    members = _get_unresolved_bucket_members(
        members.withColumn("component", F.col("doc_id"))
    )
    candidate_ids = CheckpointedTable.of(members.select("doc_id").distinct())
    texts = checkpoint(
        texts.join(candidate_ids.join_side, "doc_id", "left_semi").distinct()
    )
    initial_pairs = (
        _generate_pivot_pairs(members, rule)
        .groupBy("doc_id")
        .agg(F.min("pivot").alias("pivot"))
    )
    roots = CheckpointedTable.of(
        connected_components(_confirmed(initial_pairs, texts, rule))
    )

    members = _get_unresolved_bucket_members(with_component(members, roots))
    if members.isEmpty():
        return roots
    is_dense = F.col("size") > _PIVOTS
    dense_ids = CheckpointedTable.of(
        members.where(is_dense).select("doc_id").distinct()
    )
    pairs = _exclude_pairs_within(
        _generate_pivot_pairs(members.where(~is_dense), rule), dense_ids
    )
    roots = merge_components(roots, _confirmed(pairs, texts, rule))
    if not dense_ids.count:
        return roots
    return connect_dense_clusters(
        texts.join(dense_ids.join_side, "doc_id", "left_semi"), roots, rule
    )


def _link_shared_ids(
    roots: CheckpointedTable, digests: DataFrame, canonical_ids: DataFrame
) -> CheckpointedTable:
    """Link each id that has several shingle sets to the canonical document of each set."""
    digest_hash = F.xxhash64("digest")
    ids = digests.groupBy("doc_id").agg(
        (F.min(digest_hash) < F.max(digest_hash)).alias("has_several")
    )
    shared_ids = CheckpointedTable.of(ids.where("has_several"))
    if not shared_ids.count:
        return roots
    id_digests = digests.join(shared_ids.join_side, "doc_id", "left_semi").distinct()
    return merge_components(
        roots,
        id_digests.join(canonical_ids.toDF("digest", "original"), "digest").drop(
            "digest"
        ),
    )


def _exclude_pairs_within(pairs: DataFrame, ids: CheckpointedTable) -> DataFrame:
    """Deduplicate unordered pairs and drop those with both endpoints in `ids`."""
    endpoints = F.greatest("doc_id", "pivot"), F.least("doc_id", "pivot")
    pairs = pairs.select(*endpoints).toDF("doc_id", "pivot").distinct()
    for endpoint in ("doc_id", "pivot"):
        join_key = f"known_{endpoint}"
        pairs = pairs.join(
            ids.join_side.toDF(join_key), F.col(endpoint) == F.col(join_key), "left"
        )
    return pairs.where("known_doc_id IS NULL OR known_pivot IS NULL").select(
        "doc_id", "pivot"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Return the (`doc_id`, `pivot`) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = CheckpointedTable.of(pairs)
    endpoints = pairs.join_side.select(
        F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    )
    texts = texts.join(endpoints, "doc_id", "left_semi")
    text_pairs = pairs.rows.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    sizes = rule.shingling.overlap("text", "pivot_text")
    matches = text_pairs.where(
        rule.holds(sizes["left"], sizes["right"], sizes["common"])
    )
    return matches.select("doc_id", "pivot")


def _get_unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components.

    Adds the bucket's `size`, its largest component (`main`) and the number of members outside that
    component (`outsiders`).
    """
    members = CheckpointedTable.of(members.drop("size", "main", "outsiders")).rows
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("component", F.struct("count", "component")).alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return checkpoint(
        members.join(
            CheckpointedTable.of(buckets.where("outsiders > 0")).join_side, "bucket"
        )
    )


def _generate_pivot_pairs(members: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Generate candidate member-pivot pairs per bucket, splitting large buckets into tiles.

    Pivots are sampled from the members outside the bucket's largest component. If there are at
    most `_PIVOTS` such members, all of them are used.
    """
    sampling_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    is_pivot = (F.col("component") != F.col("main")) & (
        sampling_key * F.col("outsiders") <= _PIVOTS
    )
    tile_count = F.ceil(F.col("size") / _TILE_MEMBERS)
    member = F.struct("doc_id", "component", "n_shingles", "parity")
    partners = members.select(
        "bucket", F.pmod(F.hash("doc_id"), tile_count), member, F.lit(None)
    )
    tile_ids = F.explode(F.sequence(F.lit(0), tile_count - 1))
    tiles = (
        partners.union(
            members.where(is_pivot).select("bucket", tile_ids, F.lit(None), member)
        )
        .toDF("bucket", "tile", "partner", "pivot")
        .groupBy("bucket", "tile")
        .agg(
            F.collect_list("partner").alias("partners"),
            F.collect_list("pivot").alias("pivots"),
        )
    )
    return map_batches(
        tiles,
        lambda batch: _generate_candidate_pairs(batch, rule),
        "doc_id long, pivot long",
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, rule: JaccardThreshold
) -> Iterator[Columns]:
    """Yield each tile's cross-component member-pivot pairs that pass the parity sketch filter."""
    partners = _TileSide(tiles["partners"])
    pivots = _TileSide(tiles["pivots"])
    starts = pivots.ids.starts[partners.ids.rows]
    counts = pivots.ids.sizes[partners.ids.rows]
    for part in slice_by_weight(counts, _MAX_PAIRS_PER_BATCH):
        left = np.repeat(np.arange(part.start, part.stop), counts[part])
        right = concat_ranges(starts[part], counts[part])
        is_cross_component = partners.components[left] != pivots.components[right]
        left, right = left[is_cross_component], right[is_cross_component]
        sizes = partners.sizes[left], pivots.sizes[right]
        bounds = intersection_upper_bound(
            *sizes, partners.parity[left] ^ pivots.parity[right]
        )
        left, right = (side[rule.holds(*sizes, bounds)] for side in (left, right))
        yield {"doc_id": partners.ids.values[left], "pivot": pivots.ids.values[right]}
