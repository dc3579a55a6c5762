"""Interpolated Kneser-Ney bigram models for two text classes, with shared backoff counts.

For class c and discount D:

    P_c(w | v) = (max(count_c(v w) - D, 0)  + D * followers_c(v) * P_c(w))      / count_c(v)
    P_c(w)     = (max(contexts_c(w) - D, 0) + D * words_c        * P_shared(w)) / bigrams_c

`followers_c(v)` and `contexts_c(w)` count the distinct words after v and before w. A word's shared
count is the mass discounted from it across both classes, plus D so that out-of-vocabulary words
have nonzero probability. A rare word is therefore predicted mostly from the shared counts.
No training bigrams are pruned.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_texts
from tollgauge.llm.ragged import Ragged, factorize, lookup_sorted
from tollgauge.llm.words import bare_words, combine_hashes, lag_within_rows
from tollgauge.sources.storage import materialize

DISCOUNT = 0.75

_LABELS = (0, 1)


class Counts(NamedTuple):
    """Kneser-Ney counts, with one row per word occurrence and one column per class."""

    pair: np.ndarray
    contexts: np.ndarray
    context_total: np.ndarray
    followers: np.ndarray

    def without_own(self, words: Ragged, labels: np.ndarray) -> "Counts":
        """Return leave-one-out counts, excluding each training text's own contribution."""
        rows = words.rows.astype(np.uint64)
        prev_words = lag_within_rows(words)
        class_mask = labels[words.rows, None] == _LABELS

        def count_in_text(
            keys: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            group_ids = factorize(combine_hashes(keys, rows))
            return np.bincount(group_ids, weights)[group_ids, None] * class_mask

        pair_counts = count_in_text(combine_hashes(prev_words, words.values))
        exclusive_weights = (self.pair == pair_counts)[class_mask] / pair_counts[
            class_mask
        ]
        contributions = (
            pair_counts,
            count_in_text(words.values, exclusive_weights),
            count_in_text(prev_words),
            count_in_text(prev_words, exclusive_weights),
        )
        return Counts(
            *(
                total - np.rint(contribution)
                for total, contribution in zip(self, contributions)
            )
        )


@dataclass(frozen=True)
class _CountTable:
    """Lookup table from hash keys, sorted in ascending order, to rows of counts."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        keys, *counts = rows.toArrow().columns
        keys = keys.to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return cls(
            keys[order],
            np.column_stack([column.to_numpy()[order] for column in counts]),
        )

    def at(self, keys: np.ndarray) -> np.ndarray:
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return lookup_sorted(distinct_keys, self.keys, self.values)[inverse]


@dataclass(frozen=True)
class ClassModels:
    """Count tables for classes 0 and 1, with the number of distinct bigrams and words per class."""

    bigrams: _CountTable
    words: _CountTable
    distinct_bigrams: np.ndarray
    distinct_words: np.ndarray
    vocabulary: int

    @classmethod
    def fit(cls, sample: DataFrame) -> Self:
        """Count all bigrams in a bounded sample of `text` and `label`."""
        schema = "label int, pair long, context long, word long"
        occurrences = map_texts(sample.select("text", "label"), _occurrences, schema)
        label_counts = [
            F.count_if(F.col("label") == label).alias(f"n{label}") for label in _LABELS
        ]
        bigrams = materialize(
            occurrences.groupBy("pair", "context", "word").agg(*label_counts)
        )
        counts = [F.col(f"n{label}").cast("int") for label in _LABELS]

        def sum_for_role(is_context: int, columns: list[Column]) -> list[Column]:
            has_role = F.col("is_context") == is_context
            return [
                F.sum(F.when(has_role, column).otherwise(0)).cast("int")
                for column in columns
            ]

        seen_flags = [F.least(count, F.lit(1)) for count in counts]
        bigram_words = F.posexplode(F.array("word", "context")).alias(
            "is_context", "end"
        )
        aggregations = [
            *sum_for_role(0, seen_flags),
            *sum_for_role(1, counts),
            *sum_for_role(1, seen_flags),
        ]
        words = _CountTable.of(
            bigrams.select("*", bigram_words).groupBy("end").agg(*aggregations)
        )
        contexts = words.values[:, : len(_LABELS)]
        sizes = (
            contexts.sum(axis=0),
            np.count_nonzero(contexts, axis=0),
            contexts.any(axis=1).sum(),
        )
        return cls(_CountTable.of(bigrams.select("pair", *counts)), words, *sizes)

    def counts(self, words: Ragged) -> Counts:
        """Look up the counts for each word, treating the start of a text as a regular context."""
        prev_words = lag_within_rows(words)
        contexts, _, _ = np.hsplit(self.words.at(words.values), 3)
        _, totals, followers = np.hsplit(self.words.at(prev_words), 3)
        return Counts(
            self.bigrams.at(combine_hashes(prev_words, words.values)),
            contexts,
            totals,
            followers,
        )

    def probabilities(self, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram probability P_c(w | v) and unigram probability P_c(w) of each word."""
        num_classes_seen = np.count_nonzero(counts.contexts, axis=1, keepdims=True)
        shared_prob = (num_classes_seen + 1) / (
            self.distinct_words.sum() + self.vocabulary + 1
        )
        unigram_prob = _interpolate_probability(
            counts.contexts, self.distinct_bigrams, self.distinct_words, shared_prob
        )
        return (
            _interpolate_probability(
                counts.pair, counts.context_total, counts.followers, unigram_prob
            ),
            unigram_prob,
        )


def _interpolate_probability(
    count: np.ndarray,
    total: np.ndarray,
    num_distinct: np.ndarray,
    backoff_prob: np.ndarray,
) -> np.ndarray:
    smoothed = (
        (count - DISCOUNT).clip(0) + DISCOUNT * num_distinct * backoff_prob
    ) / total.clip(1)
    return np.where(total > 0, smoothed, backoff_prob)


def _occurrences(batch: pa.RecordBatch) -> Columns:
    words = bare_words(batch["text"])
    prev_words = lag_within_rows(words)
    hashes = {
        "pair": combine_hashes(prev_words, words.values),
        "context": prev_words,
        "word": words.values,
    }
    signed_hashes = {name: values.view(np.int64) for name, values in hashes.items()}
    return {"label": batch["label"].to_numpy()[words.rows], **signed_hashes}
