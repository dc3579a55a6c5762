"""Exact counts of frequent phrases using the stripes pattern (Lin and Dyer, 2010).

A stripe maps a prefix to the counts of the words that follow it. Each task builds partial stripes
from its own texts, which are shuffled and summed element-wise per prefix. A merged stripe provides
the prefix's extensions, its total count and its most frequent extension.

Prefixes grow by one word per pass. A phrase can only be frequent if the subphrases without its
first word and without its last word are both frequent (the Apriori property). Each pass therefore
prunes by the previous pass's frequent phrases and counts all other next words under a single
empty-string entry. Hashes are only used for pruning and partitioning; words are counted by their
exact bytes.

Most partial stripes are tiny, so those in the same bucket are shuffled as one compressed row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_batches, map_texts
from tollgauge.llm.bloom import BloomFilter, build_bloom_prefilter
from tollgauge.llm.ragged import Ragged, factorize, run_starts, lookup_sorted
from tollgauge.llm.words import combine_hashes, is_one_of, split_to_pointers
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.storage import materialize

# Spaces and tabs delimit words. Punctuation and line breaks delimit both words and phrases.
_SPACES = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_BLOCK_BYTES = 4 << 20
_FILTER_BYTES_PER_PHRASE = 4
_PROBES = 2
_SHARD_OCCURRENCES = 500_000
_SHARDS_PER_BUCKET = 4
_MIN_BUCKETS = 64
_MAX_HOT_PREFIXES = 1 << 16


def build_frequent_stripes(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    shard_occurrences: int = _SHARD_OCCURRENCES,
) -> DataFrame:
    """Build stripes per `lang` for the empty prefix and frequent prefixes shorter than `max_words`.

    `texts` must have a non-null `lang` and `text`. Each stripe has `prefix`, the `total` of its
    counts, an `extensions` map of the words that follow it at least `min_count` times, and `top`,
    the highest count in that map (0 if empty). A prefix with more than `shard_occurrences`
    occurrences is sharded by next word across several rows. A few infrequent prefixes may also
    appear in the output.
    """
    num_buckets = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
    )
    prefixes = _Prefixes(
        0, num_buckets, None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    )
    levels = [_aggregate_stripes(texts, prefixes, min_count)]
    for width in range(1, max_words):
        prefixes = _frequent_prefixes(levels[-1], width, shard_occurrences)
        if prefixes is None:
            break
        levels.append(_aggregate_stripes(texts, prefixes, min_count))
    return union_all(levels)


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row of `lang`, `phrase` and `count` per extension."""
    phrase = F.concat_ws(" ", F.nullif(F.col("prefix"), F.lit("")), "word").alias(
        "phrase"
    )
    extensions = stripes.select(
        "lang", "prefix", F.explode("extensions").alias("word", "count")
    )
    return extensions.select("lang", phrase, "count")


@dataclass(frozen=True)
class _Prefixes:
    """Candidate prefixes of `width` words for one pass, with shard counts for the hot prefixes."""

    width: int
    buckets: int
    frequent: BloomFilter | None
    hot_keys: np.ndarray
    hot_shards: np.ndarray

    def stripes(self, batch: pa.RecordBatch) -> Columns:
        """Build partial stripes for a batch of texts, serialized as one row per bucket."""
        spans = split_to_pointers(
            pc.ascii_lower(batch["text"]), _SPACES + _PHRASE_DELIMITERS
        )
        hashes = spans.hashes()
        keys = _hash_phrases(
            batch["seed"].to_numpy()[hashes.rows], hashes.values, self.width
        )
        clause_ids = np.flatnonzero(
            is_one_of(spans.data, _PHRASE_DELIMITERS)
        ).searchsorted(spans.starts)
        positions, has_extension = self._occurrences(keys, clause_ids)
        next_positions = positions[has_extension] + self.width

        is_used = np.zeros(len(keys), bool)
        for used_positions in [
            next_positions,
            *[positions + shift for shift in range(self.width)],
        ]:
            is_used[used_positions] = True
        encoded = spans.strings(np.flatnonzero(is_used)).dictionary_encode()
        vocabulary = pa.concat_arrays([pa.array([""]), encoded.dictionary])
        word_ids = np.zeros(len(keys), np.int64)
        word_ids[is_used] = encoded.indices.to_numpy() + 1

        next_word_ids, shards = np.zeros((2, len(positions)), np.int64)
        next_word_ids[has_extension] = word_ids[next_positions]
        default_shards = 1 if self.width else self.buckets
        num_shards = lookup_sorted(
            keys[positions[has_extension]],
            self.hot_keys,
            self.hot_shards,
            default_shards,
        )
        shards[has_extension] = (
            hashes.values[next_positions].view(np.int64) % num_shards
        )
        stripe_ids = factorize(
            shards * len(batch) + factorize(batch["tag"])[hashes.rows[positions]]
        )
        for shift in range(self.width):
            stripe_ids = factorize(
                stripe_ids * len(vocabulary) + word_ids[positions + shift]
            )
        entry_keys, counts = np.unique(
            stripe_ids * len(vocabulary) + next_word_ids, return_counts=True
        )
        offsets = np.append(run_starts(entry_keys // len(vocabulary)), len(entry_keys))

        representatives = np.zeros(len(offsets) - 1, np.int64)
        representatives[stripe_ids] = np.arange(len(positions))
        positions, shards = positions[representatives], shards[representatives]
        prefix_word_ids = word_ids[positions[:, None] + np.arange(self.width)].ravel()
        lines = pc.binary_join_element_wise(
            batch["tag"].take(hashes.rows[positions]),
            _join_words(
                vocabulary.take(prefix_word_ids), self.width * np.arange(len(offsets))
            ),
            _join_words(vocabulary.take(entry_keys % len(vocabulary)), offsets),
            "\t",
        )
        buckets = (keys[positions].view(np.int64) + shards) % self.buckets
        return _serialize_stripes(
            buckets, lines, Ragged(counts.astype("<i4"), np.diff(offsets))
        )

    def _occurrences(
        self, keys: np.ndarray, clause_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of frequent prefixes, and whether another starts at the next word."""
        if self.frequent is None:
            return np.arange(len(keys)), np.ones(len(keys), bool)
        end_clause_ids = clause_ids[self.width - 1 :]
        candidates = np.flatnonzero(clause_ids[: len(end_clause_ids)] == end_clause_ids)
        positions = candidates[self.frequent.find(keys[candidates])]
        return positions, np.diff(positions + clause_ids[positions], append=-1) == 1


def _hash_phrases(seeds: np.ndarray, word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` words starting at each position, seeded by language."""
    keys = seeds.view(np.uint64)
    for shift in range(width):
        keys = combine_hashes(keys, np.roll(word_hashes, -shift))
    return keys


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def _frequent_prefixes(
    stripes: DataFrame, width: int, shard_occurrences: int
) -> _Prefixes | None:
    """Build the next pass's prefixes from the stripes' extensions, or return None if there are none."""

    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        word_hashes = split_to_pointers(batch["phrase"], _SPACES).hashes()
        keys = _hash_phrases(
            batch["seed"].to_numpy()[word_hashes.rows], word_hashes.values, width
        )
        yield {"key": keys[word_hashes.starts].view(np.int64), "count": batch["count"]}

    phrases = explode_stripes(stripes).withColumn("seed", F.xxhash64("lang"))
    num_phrases, occurrences = phrases.agg(F.count("*"), F.sum("count")).first()
    if not num_phrases:
        return None
    keys = map_batches(phrases, hash_batch, "key long, count long")
    # This lower bound on the shard size caps the number of hot prefixes at _MAX_HOT_PREFIXES.
    shard_size = max(shard_occurrences, occurrences / _MAX_HOT_PREFIXES)
    shard_counts = keys.select(
        "key", F.ceil(F.col("count") / shard_size).alias("shards")
    )
    hot_prefixes = shard_counts.where("shards > 1").toArrow()
    hot_keys = hot_prefixes["key"].to_numpy().view(np.uint64)
    order = np.argsort(hot_keys)
    bloom_filter = build_bloom_prefilter(
        keys, _FILTER_BYTES_PER_PHRASE * num_phrases, _PROBES
    )
    num_buckets = max(
        math.ceil(occurrences / shard_occurrences / _SHARDS_PER_BUCKET), _MIN_BUCKETS
    )
    return _Prefixes(
        width,
        num_buckets,
        bloom_filter,
        hot_keys[order],
        hot_prefixes["shards"].to_numpy()[order],
    )


def _aggregate_stripes(
    texts: DataFrame, prefixes: _Prefixes, min_count: int
) -> DataFrame:
    """Aggregate stripes in one pass. A task holds one input batch and its bucket's running totals."""
    broadcast_prefixes = texts.sparkSession.sparkContext.broadcast(prefixes)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in batches:
            totals = [
                _sum_stripes(pa.concat_batches([*totals, _deserialize_stripes(batch)]))
            ]
        yield from (
            pa.record_batch(_summarise_stripes(stripes, min_count))
            for stripes in totals
        )

    tagged = texts.select(
        F.hex("lang").alias("tag"), F.xxhash64("lang").alias("seed"), "text"
    )
    schema = "bucket long, lines binary, counts binary"
    partial = map_texts(
        tagged,
        lambda batch: broadcast_prefixes.value.stripes(batch),
        schema,
        _BLOCK_BYTES,
    )
    schema = (
        "lang string, prefix string, total long, top long, extensions map<string, long>"
    )
    merged = partial.groupBy("bucket").applyInArrow(merge_bucket, schema)
    return materialize(merged.withColumn("lang", F.unhex("lang").cast("string")))


def _serialize_stripes(buckets: np.ndarray, lines: pa.Array, counts: Ragged) -> Columns:
    """Serialize stripes into one compressed row per bucket.

    Each stripe's line holds its hex-encoded language, prefix and next words, separated by tabs.
    """
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    counts = counts.take(order)
    offsets = np.append(run_starts(buckets), len(buckets))
    bucket_lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines.take(order)), "\n"
    )
    bucket_counts = Ragged(counts.values, np.diff(counts.offsets[offsets]))
    return {
        "bucket": buckets[offsets[:-1]],
        "lines": list(map(_compress, bucket_lines.cast(pa.binary()).to_pylist())),
        "counts": [_compress(row.tobytes()) for row in bucket_counts],
    }


def _deserialize_stripes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize into one row per stripe with `key` (language and prefix), `words` and `counts`."""
    lines, counts = (
        map(_decompress, batch[name].to_pylist()) for name in ("lines", "counts")
    )
    lines = pc.split_pattern(pa.array(lines, pa.string()), "\n").flatten()
    parts = pc.split_pattern(lines, "\t", max_splits=1, reverse=True)
    words = pc.split_pattern(pc.list_element(parts, 1), " ")
    counts = np.frombuffer(b"".join(counts), "<i4").astype(np.int64)
    columns = [
        pc.list_element(parts, 0),
        words,
        pa.ListArray.from_arrays(words.offsets, counts),
    ]
    return pa.record_batch(columns, ["key", "words", "counts"])


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)


def _sum_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Sum stripes element-wise by key."""
    keys = stripes["key"].dictionary_encode()
    words = stripes["words"].flatten().dictionary_encode()
    counts = Ragged.from_arrow(stripes["counts"])
    vocab_size = np.int64(len(words.dictionary))
    entry_keys = (keys.indices.to_numpy() * vocab_size)[
        counts.rows
    ] + words.indices.to_numpy()
    order = np.argsort(entry_keys)
    starts = run_starts(entry_keys[order])
    entry_keys = entry_keys[order[starts]]
    sums = np.add.reduceat(counts.values[order], starts)
    offsets = np.append(run_starts(entry_keys // vocab_size), len(entry_keys))
    flat_columns = [words.dictionary.take(entry_keys % vocab_size), sums]
    list_columns = [
        pa.ListArray.from_arrays(offsets, values) for values in flat_columns
    ]
    return pa.record_batch([keys.dictionary, *list_columns], stripes.column_names)


def _summarise_stripes(stripes: pa.RecordBatch, min_count: int) -> Columns:
    words = stripes["words"].flatten()
    counts = Ragged.from_arrow(stripes["counts"])
    is_frequent = (counts.values >= min_count) & (
        pc.binary_length(words).to_numpy() > 0
    )
    offsets = np.append(0, np.cumsum(is_frequent))[counts.offsets]
    key_parts = pc.split_pattern(stripes["key"], "\t")
    return {
        "lang": pc.list_element(key_parts, 0),
        "prefix": pc.list_element(key_parts, 1),
        "total": counts.reduce(np.add, counts.values),
        "top": counts.reduce(np.maximum, counts.values * is_frequent),
        "extensions": pa.MapArray.from_arrays(
            offsets, words.filter(is_frequent), counts.values[is_frequent]
        ),
    }
