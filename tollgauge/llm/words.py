"""Vectorized tokenization and 64-bit hashing of words and shingles for batches of texts."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tollgauge.llm.batches import Columns, compute_text_metrics
from tollgauge.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Sentinel hash that marks the start and end of a text.
BOUNDARY = GOLDEN_GAMMA

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITE_SPACE = string.whitespace.encode()
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return the hash of an ordered pair."""
    return mix64(first * GOLDEN_GAMMA + second)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a shared buffer, where `counts` holds the number of spans per text."""

    data: bytes | pa.Buffer
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        windows = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> Ragged:
        """Hash the full contents of each span."""
        hashes = combine_hashes(
            self.lengths.astype(np.uint64), self.bytes_at(self.starts, self.lengths)
        )
        long_spans = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_spans] - 1) // 8
        offsets = Ragged(8 * concat_ranges(1, tail_block_counts), tail_block_counts)
        span_ids = long_spans[offsets.rows]
        blocks = self.bytes_at(
            self.starts[span_ids] + offsets.values,
            self.lengths[span_ids] - offsets.values,
        )
        tail_hashes = offsets.reduce(
            np.add, combine_hashes(offsets.values.astype(np.uint64), blocks)
        )
        hashes[long_spans] = combine_hashes(hashes[long_spans], tail_hashes)
        return Ragged(hashes, self.counts)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the text of the spans at `indices`."""
        bounds = np.column_stack([self.starts, self.starts + self.lengths])
        offsets = np.append(bounds, len(self.data))
        buffers = map(pa.py_buffer, (offsets, self.data))
        spans_and_gaps = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        return spans_and_gaps.take(2 * indices).cast(pa.string())


def is_one_of(data: bytes | pa.Buffer, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    return np.frombuffer(
        bytes(data).translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_to_pointers(texts: pa.Array, separators: bytes) -> Spans:
    """Tokenize like `split`, returning offsets into an Arrow buffer that retains the separators.

    Each text in the buffer is padded with line feeds, which always count as separators.
    """
    texts = texts.cast(pa.string())
    padded = pc.binary_join_element_wise(texts, "\n" * 8, "")
    ends = np.cumsum(pc.binary_length(padded).to_numpy(), dtype=np.int64)
    data = padded.buffers()[2].slice(0, ends.max(initial=0))
    is_separator = is_one_of(data, separators + b"\n")
    edges = np.flatnonzero(np.diff(is_separator, prepend=True))
    starts = edges[::2].copy()
    return Spans(
        data,
        starts,
        edges[1::2] - starts,
        np.diff(starts.searchsorted(ends), prepend=0),
    )


def split(texts: pa.Array, separators: bytes = _WHITE_SPACE) -> Spans:
    """Split texts on separator bytes into token spans. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    to_spaces = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *encoded, b" " * 8]).translate(to_spaces)
    in_token = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = edges[::2].copy(), edges[1::2]
    text_starts = np.cumsum([0, *[len(text) + 1 for text in encoded]])
    return Spans(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, text_starts))
    )


def spaced_words(texts: pa.Array) -> Ragged:
    """Hash tokens split on ASCII whitespace, keeping punctuation and lowercasing only A to Z."""
    return split(pc.ascii_lower(texts)).hashes()


def bare_words(texts: pa.Array) -> Ragged:
    """Hash the lowercased runs of Unicode letters and digits in each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return split(normalized, _ASCII_SEPARATORS).hashes()


def lag_within_rows(words: Ragged) -> np.ndarray:
    """Return each value's predecessor in its row, or `BOUNDARY` for the first value."""
    previous = np.roll(words.values, 1)
    previous[words.starts[words.sizes > 0]] = BOUNDARY
    return previous


def minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining one MinHash permutation of `to_odd_uint32` hashes."""
    return to_odd_uint32(mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA))


def to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to odd uint32 values, which multiply several times faster than uint64."""
    return hashes.astype(np.uint32) | 1


@dataclass(frozen=True)
class Shingling:
    """Shingles of `width` words. A shorter text yields one shingle, or none if it has no words."""

    width: int
    words: Callable[[pa.Array], Ragged]

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a shingle needs at least one word")

    def sequences(self, texts: pa.Array, ngram_size: int | None = None) -> Ragged:
        """Return each text's shingle hashes in order, including duplicates.

        If `ngram_size` is set, each shingle has only that many words and gets the same hash as a
        whole text made of those words.
        """
        ngram_size = ngram_size or self.width
        words, padding = self.words(texts), ngram_size - 1
        starts = words.starts + padding * np.arange(len(texts))
        padded = np.zeros(len(words.values) + padding * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, words.sizes)] = words.values
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)] if shift < ngram_size else 0
        sizes = np.maximum(words.sizes - padding, words.sizes > 0)
        return Ragged(mix64(hashes[concat_ranges(starts, sizes)]), sizes)

    def sets(self, texts: pa.Array, ngram_size: int | None = None) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        return self.sequences(texts, ngram_size).tally()[0]

    def overlap(self, left: Column | str, right: Column | str) -> Column:
        """Return a struct of full shingle set sizes: `left`, `right` and intersection `common`."""

        def sets_by_row(texts: pa.Array) -> list[np.ndarray]:
            encoded = texts.dictionary_encode()
            sets = list(self.sets(encoded.dictionary))
            return [sets[index] for index in encoded.indices.to_pylist()]

        def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> Columns:
            left_sets = sets_by_row(left_texts)
            right_sets = sets_by_row(right_texts)
            return {
                "left": list(map(len, left_sets)),
                "right": list(map(len, right_sets)),
                "common": list(map(count_common, left_sets, right_sets)),
            }

        return compute_text_metrics(
            compute_overlap, "left long, right long, common long", left, right
        )


def count_common(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sets sorted in ascending order."""
    small, large = sorted((left, right), key=len)
    return int(
        np.count_nonzero(large.take(large.searchsorted(small), mode="clip") == small)
    )
