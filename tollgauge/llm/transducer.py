"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic counting transducer.

A token sequence is the BPE encoding of its bytes if and only if no merge would have crossed any of
its token boundaries (Berglund and van der Merwe, 2023). An automaton that matches tokens and tracks
which may follow the previous one therefore has exactly one accepting path per word. Determinizing
it gives states that are sets of active tokenization hypotheses, each with a pending token count. A
transition emits the count shared by all hypotheses. Lowercasing and pre-tokenization are composed
on the input side.

The full automaton has far more states than any corpus visits, so each transition is compiled
lazily on first use.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

START = 0

# The only normalizer and word pattern that `_split` implements.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CODE_POINT = dict(
    zip(sorted(set(range(256)) - set(_VISIBLE_BYTES)), range(0x100, 0x200))
)

_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_SYMBOL = "symbol"
_CODE_POINT_BITS = 21
_COUNT_BITS = 16
_SLOT_BITS = 20
_SLOT_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# A partial token match: the number of bytes consumed, the first candidate token id, and a bitmask
# of candidates relative to that id. Token ids are assigned in lexicographic byte order.
_Tokenization = tuple[int, int, int]
# A word's active hypotheses: each is a partial match and its count of tokens not yet emitted.
_Hypotheses = tuple[tuple[_Tokenization, int], ...]
_BETWEEN_WORDS: _Hypotheses = ()


def is_word_bpe(config: dict) -> bool:
    """Check if a `tokenizers` config is lowercasing byte-level BPE with an end-of-word suffix."""
    model = config["model"]
    special_tokens = config["added_tokens"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(token[option] for token in special_tokens for option in options)
        and all(
            token["content"].split() == [token["content"]] for token in special_tokens
        )
    )


def _effective_merges(merges: list[str | list[str]]) -> dict[str, tuple[int, str, str]]:
    """Map each merged token to (rank, left, right), omitting those earlier merges always preempt."""
    effective: dict[str, tuple[int, str, str]] = {}
    ranks: dict[tuple[str, str], int] = {}
    unreachable, seen = set(), set()

    def can_be_adjacent(left: str, right: str) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge preempts one."""
        while left in effective or right in effective:
            if (
                left not in effective
                or right in effective
                and effective[right] >= effective[left]
            ):
                rank_limit, right, _ = effective[right]
                rank_limit += 1
            else:
                rank_limit, _, left = effective[left]
            if ranks.get((left, right), rank_limit) < rank_limit:
                return False
        return True

    for pair in merges:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        if left + right in seen:
            raise ValueError(
                f"{left + right} is merged twice, or used before it is merged"
            )
        seen.update([left, right, left + right])
        if unreachable.isdisjoint([left, right]) and can_be_adjacent(left, right):
            ranks[left, right] = len(effective)
            effective[left + right] = len(effective), left, right
        else:
            unreachable.add(left + right)
    return effective


class _WordAutomaton:
    """Counts the BPE tokens in a byte stream of space-terminated words."""

    def __init__(self, model: dict):
        code_point_to_byte = {
            code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
        }

        def token_to_bytes(token: str) -> bytes:
            stem = token.removesuffix(model["end_of_word_suffix"])
            return stem.translate(code_point_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        merges = _effective_merges(model["merges"])
        base_tokens = [
            token
            for token in model["vocab"]
            if len(token_to_bytes(token).strip(b" ")) == 1
        ]
        vocab = sorted([*base_tokens, *merges], key=token_to_bytes)
        token_ids = {token: token_id for token_id, token in enumerate(vocab)}
        self._tokens = list(map(token_to_bytes, vocab))
        self._made_by: dict[int, tuple[int, int]] = {}
        self._merges_of = defaultdict(list)
        for merged, (rank, left, right) in merges.items():
            self._made_by[token_ids[merged]] = rank, token_ids[right]
            self._merges_of[token_ids[left]].append(
                (rank, token_ids[right], token_ids[merged])
            )
        self.forget()

    def forget(self) -> None:
        """Clear the caches of compiled transitions."""
        self._advance = cache(self._compile_advance)
        self._opening = cache(self._compile_opening)
        self._grown_from = cache(self._compile_grown_from)

    def step(self, hypotheses: _Hypotheses, byte: int) -> tuple[_Hypotheses, int]:
        """Consume one byte and return the updated hypotheses and the number of tokens emitted."""
        if hypotheses == _BETWEEN_WORDS:
            return (
                hypotheses if byte == ord(" ") else ((self._opening(None, byte), 0),)
            ), 0
        successors = [
            (next_match, pending + completed)
            for partial_match, pending in hypotheses
            for next_match, completed in self._advance(partial_match, byte)
        ]
        emitted = min(pending for _, pending in successors)
        if byte == ord(" "):
            return _BETWEEN_WORDS, emitted + 1
        return (
            tuple(
                (next_match, pending - emitted) for next_match, pending in successors
            ),
            emitted,
        )

    def _compile_advance(
        self, partial_match: _Tokenization, byte: int
    ) -> list[tuple[_Tokenization, int]]:
        """Return the matches where `byte` extends the token or, if complete, starts the next one."""
        length, first_id, mask = partial_match
        token = self._tokens[first_id]
        candidates = [
            (self._narrowed(token[:length] + bytes([byte]), first_id, mask), 0)
        ]
        if len(token) == length:
            candidates.append((self._opening(first_id, byte), 1))
        return [
            (next_match, completed)
            for next_match, completed in candidates
            if next_match
        ]

    def _narrowed(
        self, prefix: bytes, first_id: int, mask: int
    ) -> _Tokenization | None:
        low = max(first_id, bisect_left(self._tokens, prefix))
        high = bisect_left(self._tokens, prefix + b"\xff\xff", low)
        mask = mask >> (low - first_id) & (1 << high - low) - 1
        if not mask:
            return None
        trailing_zeros = (mask & -mask).bit_length() - 1
        return len(prefix), low + trailing_zeros, mask >> trailing_zeros

    def _compile_opening(
        self, previous_id: int | None, byte: int
    ) -> _Tokenization | None:
        """Match the tokens that start with `byte` and would not merge with the previous token."""
        first_id = bisect_left(self._tokens, bytes([byte]))
        excluded_mask = 0
        for rank, right in self._merges_at_end(previous_id):
            if self._tokens[right][0] == byte:
                excluded_mask |= self._grown_from(right, rank) << (right - first_id)
        return self._narrowed(bytes([byte]), first_id, ~excluded_mask)

    def _merges_at_end(self, token_id: int | None) -> Iterator[tuple[int, int]]:
        """Yield (rank, right id) for merges that could consume a token's suffix before it forms."""
        rank_limit = len(self._tokens)
        while token_id is not None:
            merges = self._merges_of.get(token_id, ())
            earlier_merges = merges[: bisect_left(merges, (rank_limit,))]
            yield from ((rank, right) for rank, right, _ in earlier_merges)
            rank_limit, token_id = self._made_by.get(token_id, (0, None))

    def _compile_grown_from(self, token_id: int, min_rank: int) -> int:
        """Return a bitmask of tokens whose leftmost part is still `token_id` at rank `min_rank`."""
        mask = 1
        for rank, _, merged in self._merges_of.get(token_id, ()):
            if rank >= min_rank:
                mask |= self._grown_from(merged, 0) << (merged - token_id)
        return mask


class TokenTransducer:
    """Maps a state and a code point of NFC text to the next state and a token count.

    Transitions are cached in a fixed-size hash table and recompiled if evicted.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        # Delegate per-character handling to `tokenizers` so that its Unicode version applies.
        self._lower = cache(tokenizer.normalizer.normalize_str)
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split = cache(self._compile_split)
        self._words = _WordAutomaton(json.loads(tokenizer_json)["model"])
        self.forget()

    @property
    def state_count(self) -> int:
        """The number of compiled states."""
        return len(self._states)

    def forget(self) -> None:
        """Clear all states except `START` to free memory."""
        self._states = [(_SPACE, _BETWEEN_WORDS)]
        self._numbers = {self._states[START]: START}
        self._keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._transitions = np.zeros(1 << _SLOT_BITS, np.int64)
        self._words.forget()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one vectorized transition and return the next states and emitted token counts."""
        keys = states << _CODE_POINT_BITS | code_points
        slots = _hash_slots(keys)
        transitions = self._transitions.take(slots)
        cache_misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(cache_misses):
            missing_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            transitions[cache_misses] = self._fetch(missing_keys)[inverse]
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1

    def _fetch(self, keys: np.ndarray) -> np.ndarray:
        """Probe the adjacent slot for each key, and compile any transitions still missing."""
        slots = _hash_slots(keys) ^ 1
        transitions = self._transitions[slots]
        for index in np.flatnonzero(self._keys[slots] != keys).tolist():
            key, slot = int(keys[index]), int(slots[index])
            slot ^= int(self._keys[slot ^ 1] < 0)
            self._keys[slot] = key
            self._transitions[slot] = transitions[index] = self._compile(key)
        return transitions

    def _compile(self, key: int) -> int:
        state, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        (mode, hypotheses), count = self._states[state], 0
        for char in self._lower(chr(code_point)):
            mode, output = self._split(mode, char)
            for byte in output.encode():
                hypotheses, emitted = self._words.step(hypotheses, byte)
                count += emitted
        next_state = self._numbers.setdefault((mode, hypotheses), len(self._states))
        if next_state == len(self._states):
            self._states.append((mode, hypotheses))
        return next_state << _COUNT_BITS | count

    def _compile_split(self, mode: str, char: str) -> tuple[str, str]:
        """Return the pre-tokenizer's next mode and its output, in which a space ends a word.

        A mode is the current word's character class, or the buffered prefix of a contraction.
        """
        if mode.startswith("'"):
            buffered = mode + char
            if buffered in CONTRACTIONS:
                return _SPACE, buffered + " "
            if any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
                return buffered, ""
            mode, output = _SYMBOL, "'"
            for next_char in buffered[1:]:
                mode, next_output = self._split(mode, next_char)
                output += next_output
            return mode, output
        char_class = self._kind(char)
        if char_class == mode and char_class in (_LETTER, _SYMBOL):
            return mode, char
        if char == "'":
            return char, " "
        return char_class, " " if char_class == _SPACE else " " + char

    def _kind(self, char: str) -> str:
        if not self._split_words(char):
            return _SPACE
        if len(self._split_words("a" + char)) == 1:
            return _LETTER
        return _SYMBOL if len(self._split_words("!" + char)) == 1 else _DIGIT


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return keys * _SLOT_MULTIPLIER >> (64 - _SLOT_BITS) & (1 << _SLOT_BITS) - 1
