"""Vectorized tokenization and corpus word counts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracetide.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    flatten_string_array,
    offsets_to_parent_indices,
    concat_ranges,
    count_distinct_pairs,
)
from tracetide.llm.batches import iter_text_slices, sanitized_text


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators.encode(), b" " * len(separators)))
    )


NON_BLANK = _build_translation_table(string.whitespace)
# These two tables treat all non-ASCII characters as word characters.
ALPHANUMERIC = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
ALPHABETIC = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalpha())
)
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a batch of texts as a flat array, with A-Z lowercased. Text ``i`` starts at word ``bounds[i]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    values: pa.StringArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.StringArray, translation_table: bytes = NON_BLANK
    ) -> "Words":
        """Tokenize texts into maximal runs of non-separator characters, as defined by ``translation_table``."""
        data, text_offsets = flatten_string_array(texts)
        normalized = data.tobytes().translate(translation_table)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        values = to_string_array(
            normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
        )
        return cls(values, np.searchsorted(starts, text_offsets), starts, ends)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """The dictionary encoding of the words, as a tuple of word IDs and distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def places_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1. The hash table holds only this batch's distinct words."""
        word_ids, distinct_words = self.numbered
        matches = (
            pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        vocab_indices = np.full(len(distinct_words), -1, np.int32)
        vocab_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        return vocab_indices[word_ids]

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def n_repeated(self, ngram_size: int) -> np.ndarray:
        """Count the n-grams in each text that duplicate an earlier one in that text, compared by 64-bit hash."""
        starts = self.window_starts(ngram_size)
        text_indices = self.owners[starts]
        # Pack the text index into the high bits so that sorting keeps the n-grams grouped by text.
        index_bits = len(self.counts).bit_length()
        hashes = window_hashes(self.numbered[0], starts, ngram_size)
        sorted_keys = np.sort(
            text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
        )
        return np.bincount(
            text_indices[1:][sorted_keys[1:] == sorted_keys[:-1]],
            minlength=len(self.counts),
        )


class WordIndex:
    """A prebuilt index for repeated lookups in a large vocabulary; an alternative to :meth:`Words.places_in`.

    Words of up to 16 bytes are matched as two integers. Longer words and hash collisions fall back to string lookup.
    """

    def __init__(self, vocabulary: pa.StringArray):
        self._first, self._second, hashes, is_short = _pack_words(vocabulary)
        is_hashed = is_short.copy()
        is_hashed[is_short] = ~pd.Index(hashes[is_short]).duplicated()
        self._hashes = pd.Index(hashes[is_hashed])
        self._hashed_places = np.append(np.flatnonzero(is_hashed), -1)
        self._others = vocabulary.filter(~is_hashed)
        self._other_places = np.append(np.flatnonzero(~is_hashed), -1)

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is absent."""
        first, second, hashes, is_short = _pack_words(words)
        indices = self._hashed_places[self._hashes.get_indexer(hashes)]
        needs_fallback = ~is_short
        if len(self._hashes):
            needs_fallback |= (indices >= 0) & (
                (self._first[indices] != first) | (self._second[indices] != second)
            )
        matches = pc.index_in(words.filter(needs_fallback), value_set=self._others)
        indices[needs_fallback] = self._other_places[matches.fill_null(-1).to_numpy()]
        return indices


def _pack_words(words: pa.StringArray) -> tuple[np.ndarray, ...]:
    """Return each word's first 16 bytes as two uint64 values, their hash, and whether the whole word fits.

    Bytes are XORed with the space character, which never occurs in a word, so zero padding is unambiguous.
    """
    data, offsets = flatten_string_array(words)
    padded = np.append(data ^ ord(" "), np.zeros(16, np.uint8))
    lengths = np.diff(offsets)
    halves = np.ndarray(len(data) + 1, "V16", padded, strides=1)[offsets[:-1]].view(
        "<u8"
    )
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    first = halves[::2] & masks.take(lengths, mode="clip")
    second = halves[1::2] & masks.take(lengths - 8, mode="clip")
    return first, second, (first + second * _HASH_FACTOR) * _HASH_FACTOR, lengths <= 16


def window_hashes(
    word_ids: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram of word IDs at each start index."""
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes += word_ids[starts + offset].astype(np.uint64)
        hashes *= _HASH_FACTOR
        hashes ^= hashes >> 29
    return hashes


def count_words(
    documents: DataFrame,
    label: Column,
    translation_table: bytes = NON_BLANK,
    *,
    once_per_text: bool = False
) -> DataFrame:
    """Count the occurrences (``n``) of each ``word`` per ``label``, which must be a non-negative integer.

    Each batch is pre-aggregated in Python, so frequent words do not skew the shuffle.
    """

    def count_slice(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(batch_slice["text"], translation_table)
        text_indices, (word_ids, vocabulary) = words.owners, words.numbered
        if once_per_text:
            text_indices, word_ids, _ = count_distinct_pairs(text_indices, word_ids)
        labels, word_ids, counts = count_distinct_pairs(
            batch_slice["label"].to_numpy()[text_indices], word_ids
        )
        return pa.record_batch(
            {"label": labels, "word": vocabulary.take(word_ids), "n": counts}
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_counts = pa.Table.from_batches(
                map(count_slice, iter_text_slices([batch]))
            )
            totals = slice_counts.group_by(
                ["label", "word"], use_threads=False
            ).aggregate([("n", "sum")])
            yield from totals.rename_columns({"n_sum": "n"}).to_batches()

    partial_counts = documents.select(
        sanitized_text(), label.alias("label")
    ).mapInArrow(count_batches, "label long, word string, n long")
    return partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
