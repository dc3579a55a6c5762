"""Compute exact token counts without materializing tokens, using a compiled transducer.

Texts are split into fixed-size chunks, and all chunks in a batch are processed in parallel. Each
chunk yields a mapping from its possible entry states to an exit state and a token count. A parallel
prefix scan composes these mappings, so one very long text is counted as fast as many short ones.
"""

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from tollgauge.llm.batches import Columns, compute_text_metrics, select_document_metrics
from tollgauge.llm.transducer import START, TokenTransducer, is_word_bpe

_CHUNK_SIZE = 128
_WARMUP_LENGTH = 24
_CHUNKS_AT_ONCE = 16_384
_MAX_STATES = 100_000


class TokenCounter:
    """Token counter that matches the `tokenizers` library for a given JSON tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not is_word_bpe(config):
            raise ValueError(
                "only lower-casing byte-level BPE with word ends can be compiled"
            )
        self._definition = tokenizer_json
        special_tokens = [token["content"] for token in config["added_tokens"]]
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._specials = re.compile("|".join(longest_first) or "(?!)")

    @cached_property
    def _transducer(self) -> TokenTransducer:
        return TokenTransducer(self._definition)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text. Each special token counts as one."""
        plain_texts, special_counts = zip(
            *[self._specials.subn(" ", text) for text in texts]
        )
        # Padding terminates the last word and resets the transducer to its start state.
        padded = [
            text + " " * (_CHUNK_SIZE - len(text) % _CHUNK_SIZE)
            for text in map(_normalize_nfc, plain_texts)
        ]
        chunks = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").reshape(
            -1, _CHUNK_SIZE
        )
        totals, state = [np.zeros(1, np.int64)], START
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            if state == START and self._transducer.state_count > _MAX_STATES:
                self._transducer.forget()
            cumulative_counts, state = self._scan(
                chunks[start : start + _CHUNKS_AT_ONCE], state
            )
            totals.append(totals[-1][-1] + cumulative_counts)
        text_offsets = np.cumsum([0, *[len(text) // _CHUNK_SIZE for text in padded]])
        return np.diff(np.concatenate(totals)[text_offsets]) + special_counts

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's exit state and token count, given its entry state."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            states, emitted = self._transducer.step(states, code_points)
            counts += emitted
        return states, counts

    def _scan(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Return the cumulative token counts over consecutive chunks, and the final state.

        Each chunk's mapping is seeded with the state predicted from the preceding partial word,
        which is nearly always correct, then extended to cover all exit states of the previous chunk.
        """
        warmup = chunks[:-1, -_WARMUP_LENGTH:].copy()
        warmup[
            np.logical_or.accumulate(warmup[:, ::-1] == ord(" "), axis=1)[:, ::-1]
        ] = ord(" ")
        entry_states = np.append(
            state, self._run(warmup, np.full(len(warmup), START))[0]
        )
        chunk_ids, entries, exits, counts, links = (
            np.arange(len(chunks)),
            [],
            [],
            [],
            [],
        )

        def scatter(values: np.ndarray, fill_value: int) -> np.ndarray:
            column = np.full(len(chunks) + 1, fill_value)
            column[chunk_ids] = values
            return column

        while len(chunk_ids):
            exit_states, emitted = self._run(chunks[chunk_ids], entry_states)
            entries.append(scatter(entry_states, -1))
            covered = np.stack(
                [column[chunk_ids + 1] == exit_states for column in entries]
            )
            is_new = ~covered.any(axis=0) & (chunk_ids + 1 < len(chunks))
            link = np.where(is_new, len(entries), covered.argmax(axis=0))
            # The last chunk has no successor, so it links to its own entry.
            links.append(
                scatter(np.where(chunk_ids + 1 < len(chunks), link, len(exits)), 0)[:-1]
            )
            exits.append(scatter(exit_states, START)[-2])
            counts.append(scatter(emitted, 0)[:-1])
            chunk_ids, entry_states = chunk_ids[is_new] + 1, exit_states[is_new]
        links, counts = compose_prefixes(
            np.column_stack(links), np.column_stack(counts)
        )
        return counts[:, 0], exits[links[-1, 0]]


def compose_prefixes(
    links: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the per-row mappings with an inclusive prefix scan in log2(rows) parallel steps.

    Row i maps entry j to entry `links[i, j]` of the next row, and emits `counts[i, j]`.
    """
    links = links.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(links):
        prev_links = links[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_links, axis=1
        )
        links[stride:] = np.take_along_axis(links[stride:], prev_links, axis=1)
        stride *= 2
    return links, counts


def _normalize_nfc(text: str) -> str:
    return text if unicodedata.is_normalized("NFC", text) else NFC().normalize_str(text)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (above `max_tokens`) for each row.

    `tokenizer_path` must point to a `tokenizers` file for lowercasing byte-level BPE with an
    end-of-word suffix; other tokenizers are rejected. No BOS or EOS token is added. Null or empty
    texts have zero tokens, and long texts are not truncated. Duplicate rows and null ids are counted
    normally, extra columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers cache broadcast values, so the compiled states are reused across tasks.
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_json))

    def count_batch(texts: pa.Array) -> Columns:
        sizes = pc.binary_length(texts).cast(pa.int64())
        return {"n_bytes": sizes, "n_tokens": counter.value.count(texts.to_pylist())}

    schema = "n_bytes long, n_tokens long"
    max_bytes = _CHUNK_SIZE * _CHUNKS_AT_ONCE * 7 // 8
    counts_df = select_document_metrics(
        docs, compute_text_metrics(count_batch, schema, "text", max_bytes=max_bytes)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)
