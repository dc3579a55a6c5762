"""Encode text to token ids with the `tokenizers` library, caching the ids of repeated words."""

import itertools
import json
import re
import struct
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tollgauge.llm.transducer import CONTRACTIONS, BYTE_TO_CODE_POINT, is_word_bpe

# About 40 MB per Python worker, held for as long as the encoder is in use.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32

# Latin-1 letters, which are NFC-normalized and lowercase identically in every Unicode version.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
_PRE_TOKEN_PATTERN = re.compile(
    "|".join([*CONTRACTIONS, f"[{_LETTERS}]+", "[0-9]", f"[^0-9{_LETTERS}]+"])
)


class Encoder:
    """Encodes text as little-endian uint32 token ids using a `tokenizers` JSON definition.

    If the tokenizer encodes words independently, their ids are stored in a bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._definition = tokenizer_json
        self._by_word = is_word_bpe(config)
        self._unusual = re.compile("|".join([f"[^!-~{_LETTERS}]", *special_patterns]))
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, without BOS or EOS tokens."""
        if not self._by_word:
            return list(map(self._text_ids, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = (
            dict_encoded.dictionary.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in list(
                itertools.islice(self._known, _MAX_CACHED_WORDS * 3 // 4, None)
            ):
                del self._known[word]
        get_cached = self._known.get
        ids = pa.array(
            [get_cached(word) or self._word_ids(word) for word in unique_words],
            pa.binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _text_ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: bytes) -> bytes:
        """Encode a word. Simple words use the BPE model directly to skip costly offset tracking."""
        text = word.decode()
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._text_ids(text)
        if self._unusual.search(text):
            ids = self._text_ids(text)
        else:
            pieces = map(str.encode, _PRE_TOKEN_PATTERN.findall(text.lower()))
            ids = b"".join(
                [self._known.get(piece) or self._piece_ids(piece) for piece in pieces]
            )
        self._known[word] = ids
        return ids

    def _piece_ids(self, piece: bytes) -> bytes:
        byte_level_text = (
            piece.decode()
            if piece.isascii()
            else piece.decode("latin-1").translate(BYTE_TO_CODE_POINT)
        )
        ids = [token.id for token in self._tokenizer.model.tokenize(byte_level_text)]
        self._known[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed
