"""Encode texts as token ids with the tokenizers library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.batches import (
    hash_strings,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    split_words,
)

# Token ids are output as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Per-worker cache limits: the number of words (must be even; 16 bytes each) and the bytes for their token ids.
CACHE_WORDS = 1 << 21
CACHE_BYTES = 24 << 20
# Bytes of text per tokenizer call. The results take about 100 bytes per token.
_CALL_BYTES = 2 << 10
# A rare word used as a delimiter, so that many words can be encoded as one text.
_DIVIDER = "\x01"

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file on the driver, and the end-of-document token id.

    Set `by_word` only if the tokenizer drops whitespace and never merges tokens across it. Each
    distinct word is then encoded only once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encoder(self, spark: SparkSession) -> EncodeFn:
        """Return an executor-side function mapping texts to flat token ids (with end ids) and per-text counts."""
        broadcast = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text(encoding="utf-8")}
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its cache.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _CachingEncoder(
                    broadcast.value["definition"]
                )
            encoder = broadcast.value["encoder"]
            ids, offsets = (
                encoder.by_word(texts)
                if self.by_word
                else encoder.whole(texts.fill_null(""))
            )
            return (
                np.insert(ids, offsets[1:], self.end_id).astype(ID_TYPE, copy=False),
                np.diff(offsets) + 1,
            )

        return encode


class _CachingEncoder:
    """A tokenizer with a fixed-size hash table that caches token ids per word, without eviction."""

    def __init__(self, definition: str):
        # Each task has one core, so tokenizer threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # An occupied slot holds a word's nonzero hash tag, and the start and length of its ids in the pool.
        self._marks = np.zeros(CACHE_WORDS, np.uint64)
        self._spans = np.zeros((CACHE_WORDS, 2), np.int32)
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._pool = np.empty(CACHE_BYTES // id_type.itemsize, id_type)
        self._pooled = 0
        self._divider = self._tokenizer.encode(_DIVIDER, add_special_tokens=False).ids

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache, returning the flat token ids and each text's offset into them."""
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy() + 1, _CALL_BYTES):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), sizes_to_offsets(lengths)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `whole`, assembled from cached per-word token ids."""
        words, word_counts = split_words(texts)
        pool, spans = self._spans_of(words.dictionary)
        starts, lengths = spans.take(words.indices.to_numpy(), axis=0).T
        offsets = sizes_to_offsets(lengths)
        pool_indices = (starts - offsets[:-1]).astype(np.int32).repeat(lengths)
        pool_indices += np.arange(len(pool_indices), dtype=np.int32)
        return (
            pool[pool_indices].astype(np.uint32),
            offsets[sizes_to_offsets(word_counts)],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode delimiter-joined words to reduce per-text overhead. Fall back to `whole` if delimiters are ambiguous."""
        chunk_sizes = [
            chunk.stop - chunk.start
            for chunk in slice_by_size(pc.binary_length(words).to_numpy(), _CALL_BYTES)
        ]
        delimited = pc.binary_join_element_wise(words.cast(pa.string()), _DIVIDER, " ")
        ids, _ = self.whole(pc.binary_join(to_list_array(delimited, chunk_sizes), " "))
        delimiter_indices = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(delimiter_indices) != len(words):
            return self.whole(words)
        return np.delete(ids, delimiter_indices), np.append(
            0, delimiter_indices - np.arange(len(delimiter_indices))
        )

    def _spans_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a pool of token ids and each distinct word's start and length in it, encoding any cache misses."""
        digests = hash_strings(words)
        slots = (digests[:, 0] % len(self._marks)).astype(np.int64)
        tags = digests[:, 1] | 1
        # On a collision, probe the adjacent slot.
        slots ^= (self._marks[slots] != tags) & (self._marks[slots] != 0)
        spans = self._spans[slots]
        misses = np.flatnonzero(self._marks[slots] != tags)
        ids, offsets = self._encode_words(words.take(misses))
        spans[misses] = np.column_stack([self._pooled + offsets[:-1], np.diff(offsets)])
        if self._pooled + len(ids) > len(self._pool):
            return np.concatenate([self._pool[: self._pooled], ids]), spans
        self._pool[self._pooled : self._pooled + len(ids)] = ids
        self._pooled += len(ids)
        insertable = misses[self._marks[slots[misses]] == 0]
        self._marks[slots[insertable]] = tags[insertable]
        inserted = insertable[self._marks[slots[insertable]] == tags[insertable]]
        self._spans[slots[inserted]] = spans[inserted]
        return self._pool, spans
