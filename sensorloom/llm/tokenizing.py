"""Broadcast ``tokenizers`` definitions to Spark tasks for fast batch encoding and decoding."""

import json
import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sensorloom.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    flatten_lists,
    to_python_list,
    flatten_text_bytes,
)

WORD_CACHE_SIZE = 500_000

_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 4096
# Pre-tokenizer patterns inspect at most four characters around a boundary, each up to four bytes long.
_PATTERN_CONTEXT_CHARS = 16
_PROBE_TEXT = "It's  2 o'clock,\n\nÉté à 東京 \t isn't it?  "

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# ASCII letters, plus the UTF-8 lead bytes that never start a whitespace character.
_STARTS_WORD = _IS_LETTER | (_BYTES >= 0xC3) & (_BYTES <= 0xE0) | (_BYTES >= 0xE4)

Tool = TypeVar("Tool")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class TokenizerFile:
    """A tokenizer definition broadcast once to each executor. Its size depends on the vocabulary, not the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            (Path(path).read_text(encoding="utf-8"), {})
        )

    def load(self, factory: Callable[[str], Tool]) -> Tool:
        """Return ``factory(definition)``, cached per Python worker and reused across tasks."""
        definition, cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(definition)
        return cache[factory.__name__]


class Encoder:
    """Encoder with a word-level cache. Produces the same ids as ``tokenizers``, without adding special tokens.

    Texts are split at whitespace before or after a word, and at punctuation after a word. With the standard
    pre-tokenizer patterns, no token spans these boundaries; other tokenizers are rejected.

    ``reach`` is the maximum distance, in bytes, over which truncating a text can affect its word boundaries.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.reach = _PATTERN_CONTEXT_CHARS + max(
            (len(token.encode()) for token in added_tokens), default=0
        )
        self._ends_word = np.isin(
            _BYTES,
            list(map(ord, set(string.punctuation).difference("'", *added_tokens))),
        )
        self._remembered: dict[bytes, bytes] = {}
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != self.encode_whole(
            _PROBE_TEXT
        ):
            raise ValueError("The tokenizer must split texts into words at white space")

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_text_bytes(texts)
        word_offsets = self._word_cuts(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_words(to_python_list(words.dictionary)).take(words.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            batch = [words[index].decode() for index in indices]
            for index, encoding in zip(
                indices,
                self.tokenizer.encode_batch_fast(batch, add_special_tokens=False),
            ):
                packed_ids[index] = array("i", encoding.ids).tobytes()
            if len(self._remembered) < WORD_CACHE_SIZE:
                cacheable = (
                    index
                    for index in indices
                    if len(words[index]) <= _MAX_CACHED_WORD_LENGTH
                )
                self._remembered.update(
                    (words[index], packed_ids[index]) for index in cacheable
                )
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def _word_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets between texts, after words ending in ASCII, and before a word's leading space."""
        starts_word = np.append(_STARTS_WORD[data], False)
        starts_word[text_offsets] = False
        is_boundary = np.append((data == ord(" ")) & starts_word[1:], True)
        is_boundary[1:-1] |= _IS_VISIBLE[data[:-1]] & _IS_WHITESPACE[data[1:]]
        before_punctuation = np.flatnonzero(self._ends_word[data[1:]])
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


class ByteDecoder:
    """Decoder that maps the token ids of a byte-level vocabulary back to bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        if config["normalizer"] or (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "The tokenizer must be a byte-level one that does not normalize texts"
            )
        char_to_byte = _byte_alphabet()
        vocab = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in config["model"]["vocab"].items()
        }
        vocab |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._unknown = max(vocab) + 1
        self._spellings = pa.array(
            [vocab.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of ``ids`` and the token offsets. Unknown ids map to empty bytes."""
        return flatten_text_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_lists(id_lists, for_null=self._unknown)
        data, token_offsets = self.spell(ids)
        texts = to_python_list(split_bytes(data, token_offsets[list_offsets]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def starts_character(self, token_id: int) -> bool:
        return self._spellings[token_id].as_py()[0] & 0xC0 != 0x80


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }
