"""Benchmark decontamination: detect test set passages in training documents and remove the passages or documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores case, spacing
and punctuation. A window is a word n-gram of a benchmark item; an item shorter than the window size forms a single
window, and an item with no words has none. The window hashes are broadcast, every n-gram in the corpus is looked
up, and each hash match is verified word by word. The corpus is not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    struct,
)

from tracetide.functions.numeric import hash_bucket
from tracetide.llm.arrays import (
    flatten_string_array,
    split_by_budget,
    concat_ranges,
    find_run_offsets,
    count_distinct_pairs,
)
from tracetide.llm.batches import (
    apply_text_udf,
    shared,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from tracetide.llm.words import ALPHANUMERIC, Words, window_hashes
from tracetide.sources.workspace import materialize_as_parquet

# A WindowSet takes about six times as many bytes as its source text.
MAX_BROADCAST_TEXT_BYTES = 16 << 20
_ITEM_BUCKETS = 1 << 16
_FINDING = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, stop: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``text`` of the benchmark items.

    ``n_words`` is the word count and ``n_hit`` is the number of words inside a matched window. ``spans`` lists the
    runs of matched words as zero-based word positions. ``item_ids`` lists the matched items as sorted strings; items
    with the same ``item_id`` count as one, and a null id becomes the empty string. An empty benchmark matches nothing.
    """
    scanned_df, result_col = _scan_for_contamination(
        documents, benchmark, window, max_broadcast_bytes
    )
    return with_struct_fields(scanned_df, col(result_col).dropFields("rest")).drop(
        result_col
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
    *,
    max_hit_share: float = 0.0,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``, and remove matches from the rest.

    A threshold of 0 drops every contaminated document, and 1 drops none. Clean documents are unchanged. Removing a
    span preserves the separators on both sides and updates ``n_chars`` if that column exists.
    """
    scanned_df, result_col = _scan_for_contamination(
        documents, benchmark, window, max_broadcast_bytes
    )
    result = col(result_col)
    updates = {"text": coalesce(result.rest, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(F.length(result.rest), "n_chars")
    return (
        scanned_df.filter(result.n_hit <= max_hit_share * result.n_words)
        .withColumns(updates)
        .drop(result_col)
    )


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added column of match results, and the name of that column.

    A benchmark too large for one broadcast is split into chunks, with one pass per chunk. Earlier passes store only
    their hits, keyed by a digest of the text, and the final pass merges them with its own.
    """
    if window < 1:
        raise ValueError("window must be positive")
    *prior_chunks, last_chunk = _split_benchmark(benchmark, max_bytes)
    result_col = temp_column_name()
    digest = sha2(sanitized_text(), 256)
    null_hits = lit(None).cast("array<struct<item_ids: int>>")
    if not prior_chunks:
        return (
            documents.withColumn(
                result_col, _contamination_column(last_chunk, window, null_hits)
            ),
            result_col,
        )
    scan_dfs = [
        documents.select(digest, _contamination_column(chunk, window, null_hits)).toDF(
            "digest", "found"
        )
        for chunk in prior_chunks
    ]
    hit_dfs = [
        df.filter("found.n_hit > 0").select("digest", "found.item_ids", "found.spans")
        for df in scan_dfs
    ]
    all_hits_df = reduce(
        DataFrame.union,
        [materialize_as_parquet(df, "benchmark-hits") for df in hit_dfs],
    )
    key_col = temp_column_name()
    hits_col = temp_column_name()
    hits_by_digest_df = (
        all_hits_df.groupBy("digest")
        .agg(collect_set(struct("item_ids", "spans")))
        .toDF(key_col, hits_col)
    )
    joined_df = documents.join(
        materialize_as_parquet(hits_by_digest_df, "benchmark-hits"),
        digest == col(key_col),
        "left",
    )
    return (
        joined_df.withColumn(
            result_col, _contamination_column(last_chunk, window, col(hits_col))
        ).drop(key_col, hits_col),
        result_col,
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks whose text size exceeds ``max_bytes`` by at most one hash bucket."""
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        sanitized_text(),
    )
    bucket = hash_bucket(_ITEM_BUCKETS, "item_id", "text")
    bucket_sizes = sorted(
        items_df.groupBy(bucket)
        .agg(F.sum(octet_length("text") + octet_length("item_id") + 1))
        .collect()
    )
    ranges = split_by_budget(np.array([size for _, size in bucket_sizes]), max_bytes)
    return [
        items_df.filter(
            bucket.between(bucket_sizes[start][0], bucket_sizes[stop - 1][0])
        )
        for start, stop in ranges
    ] or [items_df]


def _contamination_column(
    items_df: DataFrame, window: int, prior_hits: Column
) -> Column:
    """Return a struct of match results per text. ``rest`` is the text with matches removed, or null if none match."""
    get_window_set = shared(
        items_df.sparkSession, WindowSet(items_df.toArrow(), window)
    )

    def scan_batch(texts: pa.StringArray, batch_prior_hits: pa.ListArray) -> tuple:
        words = Words.split(texts, ALPHANUMERIC)
        is_hit, item_ids = get_window_set().find(words)
        for text_idx in np.flatnonzero(batch_prior_hits.is_valid()):
            for hit in batch_prior_hits[text_idx].as_py():
                item_ids[text_idx].update(hit["item_ids"])
                for span in hit["spans"]:
                    is_hit[words.bounds[text_idx] :][
                        span["start"] : span["stop"]
                    ] = True
        n_hit = np.diff(np.searchsorted(np.flatnonzero(is_hit), words.bounds))
        spans = [[]] * len(texts)
        cleaned_texts = [None] * len(texts)
        data, text_offsets = flatten_string_array(texts)
        for text_idx in np.flatnonzero(n_hit):
            first_word, end_word = words.bounds[text_idx : text_idx + 2]
            runs = np.flatnonzero(
                np.diff(is_hit[first_word:end_word], prepend=False, append=False)
            ).reshape(-1, 2)
            clean_starts = [
                text_offsets[text_idx],
                *words.ends[first_word + runs[:, 1] - 1],
            ]
            clean_stops = [
                *words.starts[first_word + runs[:, 0]],
                text_offsets[text_idx + 1],
            ]
            spans[text_idx] = list(map(tuple, runs.tolist()))
            cleaned_texts[text_idx] = b"".join(
                data[start:stop] for start, stop in zip(clean_starts, clean_stops)
            ).decode()
        return words.counts, n_hit, list(map(sorted, item_ids)), spans, cleaned_texts

    return apply_text_udf(scan_batch, f"{_FINDING}, rest string", prior_hits)


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct windows of one length, sorted by hash, with each window's start position and benchmark items."""

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class WindowSet:
    """An index of benchmark windows, stored as sorted hashes plus the word ids needed to verify matches."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.split(
            items["text"].cast(pa.string()).combine_chunks(), ALPHANUMERIC
        )
        self._item_ids = items["item_id"].to_pylist()
        self._numbers, self._vocabulary = words.numbered
        self._by_length = []
        lengths = np.minimum(words.counts, window)
        for length in sorted(set(lengths.tolist()) - {0}):
            starts = words.window_starts(length)
            starts = starts[lengths[words.owners[starts]] == length]
            hashes = window_hashes(self._numbers, starts, length)
            order = np.argsort(hashes, kind="stable")
            hashes, starts = hashes[order], starts[order].astype(np.int32)
            offsets = find_run_offsets(
                *[self._numbers[starts + shift] for shift in range(length)]
            ).astype(np.int32)
            item_indices = words.owners[starts].astype(np.int32)
            self._by_length.append(
                _WindowIndex(
                    length,
                    hashes[offsets[:-1]],
                    starts[offsets[:-1]],
                    item_indices,
                    offsets,
                )
            )

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the words inside a matched window, and the matched item ids for each text."""
        is_hit = np.zeros(len(words.values), bool)
        item_ids = [set() for _ in words.counts]
        for index, starts, entries in self._verified_hits(words):
            for shift in range(index.length):
                is_hit[starts + shift] = True
            text_indices, entries, _ = count_distinct_pairs(
                words.owners[starts], entries
            )
            n_items = index.item_bounds[entries + 1] - index.item_bounds[entries]
            item_indices = index.items[
                concat_ranges(index.item_bounds[entries], n_items)
            ]
            for text_idx, item_idx, _ in zip(
                *count_distinct_pairs(np.repeat(text_indices, n_items), item_indices)
            ):
                item_ids[text_idx].add(self._item_ids[item_idx])
        return is_hit, item_ids

    def _verified_hits(
        self, words: Words
    ) -> Iterator[tuple[_WindowIndex, np.ndarray, np.ndarray]]:
        word_ids = words.places_in(self._vocabulary)
        positions = np.arange(len(words.values))
        # Only hash n-grams that stay within one text and contain no words outside the benchmark vocabulary.
        stops = np.where(word_ids < 0, positions, words.bounds[words.owners + 1])
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions
        for index in self._by_length:
            starts = np.flatnonzero(max_lengths >= index.length)
            hashes = window_hashes(word_ids, starts, index.length)
            first_entries = np.searchsorted(index.hashes, hashes)
            n_candidates = (
                np.searchsorted(index.hashes, hashes, side="right") - first_entries
            )
            starts = np.repeat(starts, n_candidates)
            entries = concat_ranges(first_entries, n_candidates)
            for shift in range(index.length):
                is_match = (
                    word_ids[starts + shift]
                    == self._numbers[index.starts[entries] + shift]
                )
                starts = starts[is_match]
                entries = entries[is_match]
            yield index, starts, entries
