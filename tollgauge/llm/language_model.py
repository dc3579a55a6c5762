"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

An n-gram seen c times is inserted once for each level up to 1 + floor(log2 c). Probing successive
levels until the first miss recovers its quantised count, which is rarely too high and never too low
(Talbot and Osborne, 2007). Every n-gram in the training texts is inserted, at one byte per level.

The filter is partitioned into segments by hash range. If the model is within a size limit, all
segments are broadcast and scoring needs no shuffle. Otherwise lookup requests are shuffled to the
segments, with identical results.

Segments that hold common words are skewed: they receive counts and lookups from every text block.
Their counts are therefore aggregated in two stages, and their lookups are streamed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_partitions,
    map_texts,
    compute_text_metrics,
    select_document_metrics,
)
from tollgauge.llm.bloom import BloomFilter
from tollgauge.llm.ngram_keys import KeySpace, is_unigram, pack, unpack_all
from tollgauge.llm.ragged import (
    Ragged,
    concat_ranges,
    run_starts,
    run_slices,
    lookup_sorted,
)
from tollgauge.llm.words import combine_hashes
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.storage import checkpoint

_PROBES = 4
_BYTES_PER_ENTRY = 1
_PSEUDOCOUNT = 0.1
_BLOCK_BYTES = 2 << 20
_COUNT_BATCH_BYTES = 8 << 20
_FETCH_BATCH_BYTES = 16 << 20
_COUNT_SCHEMA = "segment long, salt long, keys binary, counts binary"
_SEGMENT_SCHEMA = "segment long, bits binary, words binary, counts binary, tokens long"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps sorted n-gram hashes to their filter levels and exact unigram counts.
_Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Scorer:
    """Model parameters and scoring logic, without the Bloom filter."""

    space: KeySpace
    prior_weight: float
    tokens: int
    vocabulary: int

    def scores(self, texts: pa.Array, lookup: _Lookup) -> Columns:
        tokens, ngrams = self.space.ngrams(texts)
        unique_keys, inverse = np.unique(ngrams, return_inverse=True)
        levels, exact_counts = lookup(unique_keys)
        levels = levels[inverse]
        exact_counts = exact_counts[inverse[0]]
        total = self.tokens + _PSEUDOCOUNT * (self.vocabulary + 1)
        probability = (_dequantise_counts(levels[0]) + _PSEUDOCOUNT) / total

        # Every text has one start and one end token, so reuse the end token's level for the start.
        start_level = levels[0][-1]
        position = concat_ranges(0, tokens.sizes)
        for n in range(1, self.space.order):
            context_levels = np.roll(levels[n - 1], 1)
            context_levels[tokens.starts] = start_level
            context_levels[position < n - 1] = 0
            # An n-gram cannot be more frequent than its parts, which removes many false positives.
            levels[n] = np.minimum.reduce([levels[n], levels[n - 1], context_levels])
            smoothed_counts = (
                _dequantise_counts(levels[n]) + self.prior_weight * probability
            )
            probability = smoothed_counts / (
                _dequantise_counts(context_levels) + self.prior_weight
            )
        return {
            "n_tokens": tokens.sizes,
            "n_known": tokens.reduce(np.add, exact_counts > 0),
            "base_score": tokens.reduce(
                np.add, np.log10((exact_counts + _PSEUDOCOUNT) / total)
            ),
            "score": tokens.reduce(np.add, np.log10(probability.clip(max=1))),
        }


@dataclass(frozen=True)
class LanguageModel:
    """Checkpointed Bloom filter segments, each with its exact unigram counts."""

    segments: DataFrame
    size: int
    scorer: _Scorer


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    prior_weight: float = 1_000,
    segment_bytes: int = 8 << 20,
    fan_in: int = 4_096,
) -> LanguageModel:
    """Count all n-grams up to `order` in the `text` column and store them in a Bloom filter.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to
    each text. Each order is smoothed towards the next lower one, which is weighted as
    `prior_weight` occurrences of the context. One segment is created per `segment_bytes` of text.
    Each merge combines counts from at most about `fan_in` text blocks; larger corpora are merged in
    two stages and yield the same model. Null texts count as empty, and rows are not deduplicated.
    """
    texts = docs.select("text")
    space = KeySpace.for_corpus(_count_text_bytes(texts), order, segment_bytes)
    stride = -(-space.segment_count // fan_in)

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        tokens, ngrams = space.ngrams(batch["text"])
        is_complete = concat_ranges(0, tokens.sizes) >= np.arange(order)[:, None] - 1
        return _build_count_rows(
            *np.unique(ngrams[is_complete], return_counts=True), space, stride
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return pa.table(
            _build_count_rows(*_merge_partial_counts(partial_counts, space), space, 1)
        )

    def build_segment(partial_counts: pa.Table) -> pa.Table:
        return _build_segment(partial_counts, space)

    counts = map_texts(texts, count_ngrams, _COUNT_SCHEMA, _COUNT_BATCH_BYTES)
    if stride > 1:
        counts = counts.groupBy("segment", "salt").applyInArrow(
            merge_counts, _COUNT_SCHEMA
        )
    segments = checkpoint(
        counts.groupBy("segment").applyInArrow(build_segment, _SEGMENT_SCHEMA)
    )
    totals = segments.agg(
        *map(F.sum, [F.length("bits"), F.length("words"), "tokens"])
    ).first()
    filter_bytes, word_bytes, token_count = (total or 0 for total in totals)
    scorer = _Scorer(space, prior_weight, token_count, word_bytes // 8)
    return LanguageModel(segments, filter_bytes + 2 * word_bytes, scorer)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

    `score` is the text's log10 probability under the n-gram model. `base_score` uses exact unigram
    counts with add-0.1 smoothing instead, and `n_known` counts the tokens seen in training.
    `max_broadcast_bytes` selects broadcast or shuffle lookups and does not affect the results.

    A null or blank text is scored as a single end token, and long texts are not truncated.
    Duplicate rows and null ids are scored normally, and other columns are ignored. Empty input
    gives empty output. A model fitted on an empty corpus returns 0 for both scores.
    """
    score_fn = (
        _score_with_broadcast
        if model.size <= max_broadcast_bytes
        else _score_with_shuffle
    )
    train_tokens = F.lit(model.scorer.tokens).cast("long").alias("train_tokens")
    return score_fn(docs, model).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _score_with_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    scorer = model.scorer
    rows = model.segments.coalesce(
        model.size // _FETCH_BATCH_BYTES + 1
    ).toLocalIterator()
    segments = docs.sparkSession.sparkContext.broadcast(
        {row.segment: row.asDict() for row in rows}
    )

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = scorer.space.by_segment(keys)
        results = [
            _probe_segment(segments.value.get(segment), keys[part])
            for segment, part in parts
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def score_batch(texts: pa.Array) -> Columns:
        return scorer.scores(texts, lookup)

    scores = compute_text_metrics(
        score_batch, _SCORE_SCHEMA, "text", max_bytes=_BLOCK_BYTES
    )
    return select_document_metrics(docs, scores)


def _score_with_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling lookups to the segments, deduplicated per block to avoid hot keys.

    A block is a batch of consecutive input rows. It is checkpointed as one compressed value and
    shuffled once in that form, to be cogrouped with its lookup responses.
    """
    scorer = model.scorer
    serialized = map_texts(
        select_id_and_text(docs), _serialize_batch, "rows binary", _BLOCK_BYTES
    )
    blocks = checkpoint(serialized.withColumn("block", F.monotonically_increasing_id()))

    def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block, rows in zip(batch["block"], batch["rows"]):
            keys = np.sort(
                scorer.space.ngrams(_deserialize_batch(rows)["text"])[1], axis=None
            )
            keys = keys[run_starts(keys)]
            segments, parts = zip(*scorer.space.by_segment(keys))
            packed = [scorer.space.pack(keys[part]) for part in parts]
            yield {
                "asker": pa.repeat(block, len(parts)),
                "segment": list(segments),
                "keys": packed,
            }

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream lookups. Each segment row precedes its requests, which may span many batches."""
        cache = {}
        for batch in batches:
            for part in run_slices(batch["segment"].to_numpy()):
                rows = batch[part]
                segment_id = batch["segment"][part.start].as_py()
                if rows["bits"][0].is_valid:
                    cache = {segment_id: rows[:1].to_pylist()[0]}
                    rows = rows[1:]
                yield probe_batch(
                    rows.select(["asker", "segment", "keys"]), cache.get(segment_id)
                )

    def probe_batch(requests: pa.RecordBatch, segment: dict | None) -> pa.RecordBatch:
        request_keys = [scorer.space.unpack(row.as_py()) for row in requests["keys"]]
        keys = np.concatenate([np.zeros(0, np.uint64), *request_keys])
        levels, exact_counts = _probe_segment(segment, keys)
        levels, unigram_mask = Ragged(
            levels, np.fromiter(map(len, request_keys), np.intp)
        ), is_unigram(keys)
        counts = Ragged(exact_counts[unigram_mask], levels.reduce(np.add, unigram_mask))
        return (
            requests.drop_columns("keys")
            .append_column(
                "levels", pa.array([row.tobytes() for row in levels], pa.binary())
            )
            .append_column("counts", pa.array(map(pack, counts), pa.binary()))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows, responses = _deserialize_batch(block["rows"][0]), responses.sort_by(
            "segment"
        )

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            exact_counts = np.zeros(len(keys), np.uint64)
            exact_counts[is_unigram(keys)] = unpack_all(responses["counts"])
            return (
                np.frombuffer(b"".join(responses["levels"].to_pylist()), np.uint8),
                exact_counts,
            )

        return pa.table(
            {"doc_id": rows["doc_id"], **scorer.scores(rows["text"], lookup)}
        )

    requests = map_batches(
        blocks, build_requests, "asker long, segment long, keys binary"
    )
    colocated = union_all([requests, model.segments]).repartition("segment")
    schema = "asker long, segment long, levels binary, counts binary"
    responses = map_partitions(
        colocated.sortWithinPartitions("segment", "asker"), probe_partition, schema
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, f"doc_id long, {_SCORE_SCHEMA}")


def _serialize_batch(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return {"rows": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, plus eight bytes per text for its end token."""
    return texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 0


def _build_count_rows(
    keys: np.ndarray, counts: np.ndarray, space: KeySpace, stride: int
) -> Columns:
    """Pack counts into one row per `stride` segments, salted to split each merge `stride` ways."""
    segments, parts = zip(*space.by_segment(keys, stride))
    return {
        "segment": list(segments),
        "salt": [int(keys.sum()) % stride] * len(parts),
        "keys": [space.pack(keys[part]) for part in parts],
        "counts": [pack(counts[part]) for part in parts],
    }


def _merge_partial_counts(
    partial_counts: pa.Table, space: KeySpace
) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack_all(partial_counts["keys"], space.unpack)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(
        unpack_all(partial_counts["counts"])[order], starts
    )


def _build_segment(partial_counts: pa.Table, space: KeySpace) -> pa.Table:
    """Sum the partial counts for one hash range and insert each key's levels into a filter."""
    keys, counts = _merge_partial_counts(partial_counts, space)
    unigram_mask = is_unigram(keys)
    words = keys[unigram_mask]
    word_counts = counts[unigram_mask]
    entries = []
    while len(keys):
        entries.append(combine_hashes(keys, len(entries)))
        keys = keys[counts > 1]
        counts = counts[counts > 1] >> 1
    entries = np.concatenate(entries)
    row = {
        "segment": partial_counts["segment"][0].as_py(),
        "bits": BloomFilter.of(
            entries, _BYTES_PER_ENTRY * len(entries), _PROBES
        ).packed.tobytes(),
        "words": words.tobytes(),
        "counts": word_counts.tobytes(),
        "tokens": int(word_counts.sum()),
    }
    return pa.Table.from_pylist([row])


def _probe_segment(
    segment: dict | None, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's level in a segment and, for unigrams, its exact count."""
    levels = np.zeros(len(keys), np.uint8)
    exact_counts = np.zeros(len(keys), np.uint64)
    if segment is not None:
        bloom_filter = BloomFilter(np.frombuffer(segment["bits"], np.uint8), _PROBES)
        present, level = np.arange(len(keys)), 0
        while len(present):
            present = present[bloom_filter.find(combine_hashes(keys[present], level))]
            level += 1
            levels[present] = level
        words, counts = (
            np.frombuffer(segment[name], np.uint64) for name in ("words", "counts")
        )
        unigram_mask = is_unigram(keys)
        exact_counts[unigram_mask] = lookup_sorted(keys[unigram_mask], words, counts)
    return levels, exact_counts


def _dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Map each level to the geometric mean of the bounds of its count range."""
    lower_bounds = 2.0 ** np.arange(255)
    return np.concatenate([[0], np.sqrt(lower_bounds * (2 * lower_bounds - 1))])[levels]
