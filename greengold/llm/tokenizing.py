"""Vectorized tokenization of text columns, producing the same ids as the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from greengold.llm.arrays import (
    HASH_MULTIPLIER,
    binary_column,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The cache has 2^21 32-byte slots for words of up to 24 bytes, and is cleared once its token ids exceed 32 MiB.
_SLOT_BITS = 21
_KEY_BYTES = 24
_MAX_KNOWN_IDS = 2**23

# Byte classes. Non-ASCII whitespace can only start with one of the four lead bytes excluded below.
_VISIBLE, _ALPHANUMERIC, _MARK = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = [
    _ALPHANUMERIC if chr(byte).isalnum() else _MARK for byte in range(0x21, 0x7F)
]
_BYTE_CLASSES[sorted(set(range(0xC0, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})] = _VISIBLE

# Latin, Greek or Cyrillic letters after an optional space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# This byte never occurs in UTF-8 and no BPE merge crosses it, so it can delimit words encoded in one call.
_WORD_END = b"\xff"
_WORDS_PER_CALL = 64
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]
# Masks, indexed by word length, that overwrite the bytes after a word to form its fixed-width cache key.
_KEY_PADDING = np.array(
    [bytes(size).ljust(_KEY_BYTES, _WORD_END) for size in range(_KEY_BYTES + 1)],
    f"V{_KEY_BYTES}",
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from ``path``, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def shared_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a getter for a per-worker encoder, so that successive tasks reuse its word cache."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_file)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts and appends ``end_id`` to each. Special token strings in the input are treated as plain text.

    A byte-level tokenizer encodes each word independently, and words repeat, so texts are split into words in a
    vectorized pass and only cache misses go to the library. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _encodes_by_word(tokenizer)
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text. Nulls are treated as empty."""
        if len(self._ids) > _MAX_KNOWN_IDS:
            self._forget()
        data, text_offsets = byte_view(texts)
        word_offsets = (
            _find_safe_splits(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        starts, lengths = self._look_up(data, word_offsets)
        ids = self._ids[concat_ranges(starts, lengths)]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self._slots = np.full((1 << _SLOT_BITS, 4), np.iinfo(np.uint64).max, np.uint64)
        self._ids = np.empty(0, "<u4")

    def _look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset in the cached ids and its token count, encoding any cache misses.

        A slot holds three uint64s for the key and a fourth that packs the start and count. On a hash collision,
        the new word evicts the existing entry.
        """
        sizes = np.diff(word_offsets)
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        prefixes = np.ndarray(len(data), _KEY_PADDING.dtype, padded, strides=(1,))[
            word_offsets[:-1]
        ]
        keys = (
            (
                prefixes.view(np.uint64)
                | _KEY_PADDING.take(sizes, mode="clip").view(np.uint64)
            )
            .reshape(-1, 3)
            .T
        )
        slots = (
            ((keys[0] * HASH_MULTIPLIER + keys[1]) * HASH_MULTIPLIER + keys[2])
            * HASH_MULTIPLIER
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (entries[0] != keys[0])
            | (entries[1] != keys[1])
            | (entries[2] != keys[2])
            | (sizes > _KEY_BYTES)
        )
        entries[:3, misses], entries[3, misses] = keys[:, misses], self._learn(
            binary_column(data, word_offsets).take(misses)
        )
        misses = misses[sizes[misses] <= _KEY_BYTES]
        self._slots[slots[misses]] = entries.T[misses]
        return (entries[3] >> 32).view(np.int64), (entries[3] & 0xFFFFFFFF).view(
            np.int64
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode ``words`` and cache their ids. Return each word's start and count packed into one 64-bit integer."""
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        spans = np.empty(len(dict_array.dictionary), np.int64)
        is_plain = (
            np.asarray(
                pc.match_substring_regex(
                    dict_array.dictionary.view(pa.string()), _PLAIN_WORD_PATTERN
                )
            )
            & self._by_word
        )
        id_chunks = [self._ids]
        for mask, encode in (
            (is_plain, self._merge_words),
            (~is_plain, self._encode_texts),
        ):
            ids, counts = encode(distinct[mask])
            spans[mask] = (
                sum(map(len, id_chunks)) + lengths_to_offsets(counts)[:-1] << 32
                | counts
            )
            id_chunks.append(ids)
        self._ids = np.concatenate(id_chunks)
        return spans[dict_array.indices.to_numpy()]

    def _merge_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the BPE model directly on words that need no pre-tokenization. Return the ids and per-word counts."""
        inputs = (
            _bytes_to_unicode(_WORD_END.join([*batch, b""]))
            for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = np.array(
            [
                token.id
                for tokens in map(self._tokenizer.model.tokenize, inputs)
                for token in tokens
            ],
            "<u4",
        )
        ends = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_bytes_to_unicode(_WORD_END))
        )
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_texts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.array(
            [token_id for ids in id_lists for token_id in ids], "<u4"
        ), np.array([*map(len, id_lists)], np.int64)


def _bytes_to_unicode(word: bytes) -> str:
    return word.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _encodes_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer only applies byte-level pre-tokenization and plain BPE merges within each word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    word_end = _bytes_to_unicode(_WORD_END)
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab() if word_end in token]
        == [word_end]
    )


def _find_safe_splits(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where the byte-level pre-tokenizer always splits and pre-splitting does not change its output."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    before_visible = (classes[1:] > 0) & ~is_split[1:-1]
    is_newline = data[:-1] == ord("\n")
    is_split[:-2] |= before_visible & (is_newline | (data[:-1] == ord(" ")))
    is_split[1:-1] |= before_visible & is_newline | (classes[:-1] == _ALPHANUMERIC) & (
        classes[1:] == _MARK
    )
    return np.flatnonzero(is_split)
