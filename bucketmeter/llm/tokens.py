"""Encode text as token ids using a ``tokenizers`` file. Tokenization is expensive, so results are cached per word."""

import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bucketmeter.llm.tasks import to_binary_array, from_binary_array

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 40
# The code points of the Latin, Greek and Cyrillic scripts.
_SIMPLE_SCRIPT_CODE_POINTS = range(0x530)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(_BYTES, list(b",.\n"))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_STARTS_WORD = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_VALIDATION_TEXT = "It's one,two  words.\n\nNew 12 345 \n Été 'll e.g. ΟΔΟΣ a\u00a0 b\t c,. (d) \u0301x\n 東京 end "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents for ``encoder_for``, so executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without adding special tokens.

    Texts are split where word-based tokenizers already split them: before the space that precedes a word, and
    between a letter and a comma, period or newline. Plain alphabetic words are passed directly to the tokenizer's
    model. If this changes the ids of a validation text that includes the tokenizer's added tokens, the encoder
    falls back to tokenizing full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = _build_model_char_map(self._tokenizer)
        self._plain_word = re.compile(
            f" [{''.join(map(chr, self._spelling)).strip()}]+"
            if self._spelling
            else "(?!)"
        )
        # The cache stays in worker memory, on top of the executor heap. Python objects would use far more than Arrow.
        self._known_words = self._known_ids = pa.array([], pa.binary())

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        validation_text = "  a ".join([*added_tokens, _VALIDATION_TEXT])
        self.cuts_words = self._encode_by_words(pa.array([validation_text]))[
            0
        ].tolist() == self._ids_of(validation_text)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with ``end_id`` after each text, and each text's bounds. Nulls are treated as empty."""
        ids, bounds = (
            self._encode_by_words if self.cuts_words else self._encode_whole
        )(texts.fill_null(""))
        return np.insert(ids, bounds[1:], end_id).astype(
            TOKEN_DTYPE, copy=False
        ), bounds + np.arange(len(bounds))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            array("I", self._ids_of(text)).tobytes() for text in texts.to_pylist()
        ]
        return from_binary_array(pa.array(encoded, pa.large_binary()), np.uint32)

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_bounds = from_binary_array(texts, np.uint8)
        word_bounds = _word_bounds(text_bytes, text_bounds)
        words = to_binary_array(text_bytes, word_bounds).dictionary_encode()
        ids, id_bounds = from_binary_array(
            self._encode_distinct(words.dictionary).take(words.indices), np.uint32
        )
        return ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        encoded = map(self._encode_word, new_words.to_numpy(zero_copy_only=False))
        new_ids = pa.array(encoded, pa.large_binary())
        ids = pa.concat_arrays(
            [
                self._known_ids.filter(match_indices.is_valid()).cast(
                    pa.large_binary()
                ),
                new_ids,
            ]
        )
        self._remember(new_words, new_ids)
        return ids.take(np.append(hit_indices, np.flatnonzero(is_new)).argsort())

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Frequent words tend to appear early, so a full cache skips new words instead of evicting old ones.
        free_slots = _MAX_CACHED_WORDS - len(self._known_words)
        indices_to_cache = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )[:free_slots]
        if len(indices_to_cache):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(indices_to_cache)]),
                pa.concat_arrays(
                    [self._known_ids, ids.take(indices_to_cache).cast(pa.binary())]
                ),
            )

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._ids_of(text)
        return array("I", ids).tobytes()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, reusing its word cache across tasks."""
    return Encoder(definition)


def _build_model_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a word's leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> str | None:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else []
        )
        return pieces[0][0] if len(pieces) == 1 else None

    prefix = pre_tokenize(" a")
    if not prefix or pre_tokenize(" aaa") != f"{prefix}aa":
        return {}
    probe_results = {
        code: pre_tokenize(f" a{chr(code)}a")
        for code in _SIMPLE_SCRIPT_CODE_POINTS
        if chr(code).isalpha()
    }
    return {ord(" "): prefix[:-1]} | {
        code: word[len(prefix) : -1] for code, word in probe_results.items() if word
    }


def _word_bounds(text_bytes: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    prev_bytes = text_bytes[:-1]
    next_bytes = text_bytes[1:]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[: len(prev_bytes)] = (prev_bytes == ord(" ")) & _STARTS_WORD.take(
        next_bytes
    )
    is_boundary[1 : len(text_bytes)] |= _IS_LETTER.take(prev_bytes) & _ENDS_WORD.take(
        next_bytes
    )
    # Do not split before a text's last byte, because the byte after it belongs to the next text.
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
