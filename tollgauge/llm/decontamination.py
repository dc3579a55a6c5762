"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so plain MinHash misses it.
Items are therefore partitioned by size, and for each partition a document is split into windows of
a few times that size. This gives a lower bound on the probability that a contained item shares a
minhash with some window, regardless of where its shingles occur in the document. The bound
determines the number of minhashes. Candidates are then verified against the full shingle sets.

The corpus is scanned once. A Bloom filter of the items' minhashes prefilters documents so that only
candidates reach the joins, which allows a benchmark of any size.

A phrase shared by many items produces a hot minhash key, which would pair each of those items with
every document containing the phrase. Such a hit therefore counts only if the document also contains
one of the item's rarest shingles (prefix filtering). Indexing one more shingle than a matching
document can be missing ensures that this adds no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, select_id_and_text, map_texts
from tollgauge.llm.bloom import BloomFilter, build_bloom_prefilter
from tollgauge.llm.ragged import Ragged, concat_ranges
from tollgauge.llm.words import (
    GOLDEN_GAMMA,
    Shingling,
    bare_words,
    count_common,
    to_odd_uint32,
    minhash_multipliers,
)
from tollgauge.operators.joins import CheckpointedTable
from tollgauge.sources.storage import checkpoint

# Partition p holds the items whose shingle count is in [2**p, 2**(p + 1)).
_WINDOW_FACTOR = 4
_FILTER_BYTES_PER_KEY = 32
_PROBES = 6
_ITEMS_PER_KEY = 4
_ITEMS_PER_ROW = 256
_ITEMS_PER_TASK = 10_000
_DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class ContainmentSearch:
    """MinHash search for documents that contain at least `containment` of an item's word shingles.

    Words are runs of letters and digits; case and punctuation are ignored. An item right at the
    containment threshold has a false negative probability of at most `miss_probability`.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1"
            )

    @property
    def shingling(self) -> Shingling:
        """The configuration used to convert texts to shingle sets."""
        return Shingling(self.shingle_words, bare_words)

    @property
    def minhashes(self) -> int:
        """The number of minhashes needed to stay within `miss_probability`."""
        match_probability = self.containment / (_WINDOW_FACTOR + 1)
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-match_probability)
        )

    @property
    def least(self) -> Fraction:
        """The containment threshold as a fraction, so that boundary comparisons are exact."""
        return Fraction(self.containment).limit_denominator()

    def signatures(self, items: pa.RecordBatch) -> Columns:
        """Compute each item's `shingles`, words per shingle (`run`), partition and minhash `keys`."""
        shingle_sets = self.shingling.sets(items["text"])
        words = bare_words(items["text"])
        hashes = to_odd_uint32(shingle_sets.values)
        partitions = np.log2(shingle_sets.sizes.clip(1)).astype(np.int64)
        keys = [
            _key(
                partitions, index, shingle_sets.reduce(np.minimum, hashes * multiplier)
            )
            for index, multiplier in enumerate(minhash_multipliers(self.minhashes))
        ]
        keys_by_item = Ragged(
            np.column_stack(keys).ravel(), np.full(len(items), len(keys))
        )
        return {
            "item_id": items["item_id"],
            "run": np.minimum(words.sizes, self.shingle_words),
            "shingles": shingle_sets.to_arrow(),
            "partition": partitions,
            "keys": keys_by_item.to_arrow(),
        }

    def window_keys(
        self, shingles: Ragged, partitions: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and minhash keys of all text windows for each size partition."""
        if not partitions:
            return
        width = _WINDOW_FACTOR << partitions[0]
        windows = Ragged(
            concat_ranges(0, counts := -(-shingles.sizes // width)), counts
        )
        # Pad each text's last window with its last shingle. Each column is one window.
        positions = (
            shingles.starts[windows.rows]
            + width * windows.values
            + np.arange(width)[:, None]
        )
        last_positions = shingles.offsets[windows.rows + 1] - 1
        hashes = to_odd_uint32(shingles.values)[np.minimum(positions, last_positions)]
        minima = np.stack(
            [
                (hashes * multiplier).min(axis=0)
                for multiplier in minhash_multipliers(self.minhashes)
            ]
        )
        for partition in range(partitions[0], partitions[-1] + 1):
            if partition in partitions:
                keys = _key(partition, np.arange(len(minima))[:, None], minima)
                yield np.tile(windows.rows, len(minima)), keys.ravel()
            left = np.flatnonzero(windows.values % 2 == 0)
            right = np.minimum(left + 1, windows.offsets[windows.rows[left] + 1] - 1)
            minima = np.minimum(minima.take(left, axis=1), minima.take(right, axis=1))
            windows = Ragged(windows.values[left] // 2, -(-windows.sizes // 2))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return `doc_id`, `item_id` and exact `containment` for every item found in a document.

    `benchmark` has `item_id` and `text`. Texts on either side that are null or have no words never
    match. An item shorter than a shingle matches wherever all its words appear consecutively, so
    exclude items too short to indicate contamination. Rows with the same id, including null, are
    deduplicated, keeping the highest containment. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    matches = _matches(docs, benchmark, search).rows
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return a contamination summary for each input row.

    The columns are `doc_id`, `contaminated`, `n_items`, and the `item_id` and `containment` of the
    best match. Ties are broken by the lowest `item_id`. See `find_contamination` for edge cases.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    matches_by_doc = (
        find_contamination(docs, benchmark, search)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count("*").alias("items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("most"),
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id"))
    return (
        docs.select("doc_id")
        .join(matches_by_doc, join_condition, "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("n_items"),
            "item_id",
            F.zeroifnull("most").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, preserving all columns."""
    matches = _matches(docs, benchmark, search).join_side.alias("found")
    join_condition = F.expr(
        "docs.doc_id <=> found.doc_id AND xxhash64(docs.text) = found.text_hash"
    )
    return docs.alias("docs").join(matches, join_condition, "left_anti")


def _key(
    partition: np.ndarray | int, index: np.ndarray | int, minima: np.ndarray
) -> np.ndarray:
    """Mix a partition, minhash index and minhash value into a collision-free 64-bit key."""
    return (np.uint64(index * 64 + partition) << 32 | minima) * GOLDEN_GAMMA


def _matches(
    docs: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> CheckpointedTable:
    """Return `doc_id`, `text_hash`, `item_id` and `containment` for the verified candidates."""
    texts = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    schema = (
        "item_id long, run long, shingles array<long>, partition long, keys array<long>"
    )
    signatures = map_texts(texts, search.signatures, schema).where("run > 0")
    items = CheckpointedTable.of(
        signatures.withColumn("item", F.monotonically_increasing_id()), _ITEMS_PER_TASK
    )
    index, prefilter = _build_index(items.rows, search)
    broadcast_prefilter = docs.sparkSession.sparkContext.broadcast(prefilter)

    doc_key = F.struct("doc_id", F.xxhash64("text")).cast(_DOC_KEY_TYPE).alias("doc")
    texts = select_id_and_text(docs).select(doc_key, "text")
    schema = f"doc {_DOC_KEY_TYPE}, text string, keys array<long>"
    prefiltered = map_texts(
        texts, lambda batch: broadcast_prefilter.value.suspects(batch), schema
    )
    candidate_docs = checkpoint(prefiltered.distinct())
    hits = candidate_docs.select("doc", F.explode("keys").alias("key"))
    candidates = hits.join(index.join_side, "key").select("doc", "item").distinct()
    return CheckpointedTable.of(
        _verified(candidates, candidate_docs.drop("keys"), items.rows, search)
    )


@dataclass(frozen=True)
class _Prefilter:
    """Bloom filters over all item minhashes and the index keys, plus the item sizes to search."""

    search: ContainmentSearch
    partitions: list[int]
    short_runs: list[int]
    minhashes: BloomFilter
    indexed: BloomFilter

    def suspects(self, docs: pa.RecordBatch) -> Columns:
        """Return the candidate documents, each with its `keys` that may be in the index."""
        rows, keys = [], []
        for probe_rows, probe_keys in self._offered(docs["text"]):
            hits = self.indexed.find(probe_keys)
            rows.append(probe_rows[hits])
            keys.append(probe_keys[hits])
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)
        candidate_rows, counts = np.unique(rows, return_counts=True)
        distinct_keys, _ = Ragged(keys[np.argsort(rows)], counts).tally()
        candidates = docs.take(candidate_rows)
        return {
            "doc": candidates["doc"],
            "text": candidates["text"],
            "keys": distinct_keys.to_arrow(),
        }

    def _offered(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and keys to probe the index with.

        These are the window keys that pass the minhash filter, the shingles of texts with such a
        key, and all n-grams with the same length as an item shorter than a shingle.
        """
        shingles = self.search.shingling.sequences(texts)
        has_hit = np.zeros(len(texts), bool)
        for rows, keys in self.search.window_keys(shingles, self.partitions):
            hits = self.minhashes.find(keys)
            has_hit[rows[hits]] = True
            yield rows[hits], keys[hits]
        shingle_mask = has_hit[shingles.rows]
        yield shingles.rows[shingle_mask], shingles.values[shingle_mask]
        for ngram_size in self.short_runs:
            ngrams = self.search.shingling.sequences(texts, ngram_size)
            yield ngrams.rows, ngrams.values


def _build_index(
    items: DataFrame, search: ContainmentSearch
) -> tuple[CheckpointedTable, _Prefilter]:
    """Build an inverted index from `key` to `item`, and its Bloom prefilter.

    Each item is indexed by those of its minhashes that few other items share. An item that has a
    hot minhash key, or too few words to match a window, is also indexed by its rarest shingles.
    """
    is_short = F.col("run") < search.shingle_words
    item_keys = items.where(~is_short).select(F.explode("keys").alias("key"), "item")
    minhash_counts = CheckpointedTable.of(item_keys.groupBy("key").count())
    item_keys = item_keys.join(minhash_counts.join_side, "key")
    is_hot_key = F.col("count") > _ITEMS_PER_KEY
    fallback_items = (
        item_keys.where(is_hot_key)
        .select("item")
        .union(items.where(is_short).select("item"))
    )
    rarest_shingles = _select_rarest_shingles(
        items.join(fallback_items, "item", "left_semi"), search.least
    )
    index = CheckpointedTable.of(
        item_keys.where(~is_hot_key).drop("count").unionByName(rarest_shingles)
    )

    sizes = items.select("run", "partition").distinct().collect()
    partitions = {
        partition
        for ngram_size, partition in sizes
        if ngram_size == search.shingle_words
    }
    short_ngram_sizes = {ngram_size for ngram_size, _ in sizes} - {search.shingle_words}
    filters = [
        build_bloom_prefilter(keys.rows, _FILTER_BYTES_PER_KEY * keys.count, _PROBES)
        for keys in (minhash_counts, index)
    ]
    return index, _Prefilter(
        search, sorted(partitions), sorted(short_ngram_sizes), *filters
    )


def _select_rarest_shingles(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each item's rarest shingles as `key`, one more than a match can be missing."""
    size = F.size("shingles").cast("long").alias("size")
    shingles = CheckpointedTable.of(
        items.select(F.explode("shingles").alias("key"), "item", size)
    ).rows
    with_counts = shingles.join(
        CheckpointedTable.of(shingles.groupBy("key").count()).join_side, "key"
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("item").orderBy("count", "key")) - 1
    )
    is_needed = (F.col("size") - rarity_rank) * threshold.denominator >= F.col(
        "size"
    ) * threshold.numerator
    return (
        with_counts.withColumn("is_needed", is_needed)
        .where("is_needed")
        .select("key", "item")
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Verify candidate pairs against their full shingle sets.

    Items are batched by document, so each text is transferred and shingled once per batch of items.
    """

    def verify_batch(docs: pa.RecordBatch) -> Columns:
        item_ids, ngram_sizes, shingles = docs["items"].flatten().flatten()
        doc_indices = np.repeat(
            np.arange(len(docs)), docs["items"].value_lengths().to_numpy()
        )
        ngram_sizes = ngram_sizes.to_pylist()
        doc_sets = {
            n: list(search.shingling.sets(docs["text"], n)) for n in set(ngram_sizes)
        }
        item_sets = Ragged.from_arrow(shingles)
        pairs = zip(item_sets, ngram_sizes, doc_indices)
        overlap = np.array(
            [count_common(item.view(np.uint64), doc_sets[n][i]) for item, n, i in pairs]
        )
        is_match = (
            overlap * search.least.denominator
            >= item_sets.sizes * search.least.numerator
        )
        return {
            "doc": docs["doc"].take(doc_indices[is_match]),
            "item_id": item_ids.filter(is_match),
            "containment": (overlap / item_sets.sizes)[is_match],
        }

    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("item"))
    item_batches = (
        candidates.join(items, "item")
        .withColumn("list", F.ceil(row_number / _ITEMS_PER_ROW))
        .groupBy("doc", "list")
        .agg(F.collect_list(F.struct("item_id", "run", "shingles")).alias("items"))
    )
    schema = f"doc {_DOC_KEY_TYPE}, item_id long, containment double"
    verified = map_texts(item_batches.join(texts, "doc"), verify_batch, schema)
    return verified.select("doc.*", "item_id", "containment")
