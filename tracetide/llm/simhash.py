"""Near-duplicate detection using SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
The index keeps a posting list per (position, byte), counts the lists that each pair of fingerprints shares, keeps
the pairs that reach that threshold, and verifies their distance.

Each posting list holds 1/256 of the corpus, so the index is sharded. A pair that reaches the threshold has at least
half of the required matches in one half of the fingerprint. A shard is the intersection of that many posting lists
from one half: three for a distance of 3, giving eight entries per fingerprint and 134 million shards. The remaining
positions are indexed and counted within each shard. A shard skewed by many near duplicates is intersected with more
lists, up to the full threshold, leaving only ``d`` bytes free to vary. There are no false negatives at any scale.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tracetide.functions.numeric import hash_bucket
from tracetide.llm.arrays import (
    to_list_array,
    offsets_to_parent_indices,
    split_by_budget,
    concat_ranges,
    find_run_offsets,
    count_distinct_pairs,
)
from tracetide.llm.batches import (
    apply_text_udf,
    temp_column_name,
    align_batches_to_groups,
    sanitized_text,
)
from tracetide.llm.words import Words
from tracetide.operators.components import connected_components
from tracetide.operators.joins import lookup_join, lookup_table
from tracetide.sources.workspace import materialize, materialize_as_parquet

_N_BYTES = 8
_HASH_SEED = 42
_PAIRS_AT_ONCE = 250_000
# Above this many slices, tiling a shard would replicate its entries about as much as extending its mask does.
_MAX_SLICES = 8
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_TILE = ("mask", "shared_bytes", "tile")
_LINK_SCHEMA = "node long, least long"


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text``: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and A-Z is lower-cased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and duplicate shingles are counted. A text with fewer words forms a single shingle, and a
    text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        lambda texts: [_compute_fingerprints(texts, shingle_words)], "fingerprint long"
    )["fingerprint"]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``; the zero fingerprint is
    not special-cased. A row with a null id still connects its neighbours, and a group with only null ids has a
    null ``component_id``.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    grouped = _with_group(
        materialize_as_parquet(fingerprints, "fingerprints"), max_distance
    )
    min_ids = grouped.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("size")
    )
    duplicate_groups = min_ids.filter("size > 1").drop("size")
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return lookup_join(grouped, duplicate_groups, ["group"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`: the lowest id, with nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    row_key = struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("long"),
        xxhash64(sanitized_text()).alias("hash"),
    )
    fingerprints = documents.select(
        row_key.alias("row"), fingerprint(shingle_words).alias("fingerprint")
    )
    grouped = _with_group(
        materialize_as_parquet(fingerprints, "fingerprints"), max_distance
    )
    min_keys = (
        grouped.groupBy("group")
        .agg(F.min("row").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    key_counts = (
        lookup_join(grouped, min_keys, ["group"])
        .groupBy("row", expr("row = first").alias("stays"))
        .count()
    )
    key_col = temp_column_name()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter("NOT stays OR count > 1").withColumnRenamed("row", key_col),
        "duplicates",
    )
    unique_df = documents.join(
        lookup_table(duplicate_keys), row_key == col(key_col), "anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_df
    tied_df = documents.join(lookup_table(tied_keys), row_key == col(key_col), "semi")
    return unique_df.union(
        tied_df.withColumn(key_col, row_key).dropDuplicates([key_col]).drop(key_col)
    )


def group_linked_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    *,
    slice_rows: int = 512,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Map each ``fingerprint`` that has a neighbour to its ``group``, the minimum of its connected component.

    Fingerprints are deduplicated before indexing. To mitigate skew, a shard with more than ``slice_rows`` rows is
    split into slices and each pair of slices is compared in its own tile, which spreads a large cluster of near
    duplicates over many tasks. A shard with many slices is first split into sub-shards by extending its mask. Each
    task emits only a spanning forest of its verified edges, and the forests are merged ``links_per_task`` edges
    at a time.
    """
    if not 0 <= max_distance <= _N_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_N_BYTES - 2}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *_TILE):
            values = batch["fingerprint"].to_numpy()
            masks = batch["mask"].to_numpy()
            offsets = find_run_offsets(*[batch[key].to_numpy() for key in _TILE])
            for start, end in split_by_budget(
                np.diff(offsets) ** 2 // 2, _PAIRS_AT_ONCE
            ):
                rows = slice(offsets[start], offsets[end])
                tile_ids = offsets_to_parent_indices(offsets[start : end + 1])
                yield _spanning_forest(
                    *_find_verified_pairs(
                        tile_ids, masks[rows], values[rows], max_distance
                    )
                )

    def merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield _spanning_forest(
                *[column.to_numpy() for column in pa.concat_batches(buffered).columns]
            )

    distinct_df = materialize_as_parquet(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    tiled = (
        _assign_tiles(distinct_df, max_distance, slice_rows)
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
    )
    edges = materialize(tiled.mapInArrow(find_edges, _LINK_SCHEMA))
    n_partitions = edges.count() // links_per_task + 1
    merged_edges = edges.repartition(n_partitions).mapInArrow(
        merge_forests, _LINK_SCHEMA
    )
    return connected_components(merged_edges, "node", "least").toDF(
        "fingerprint", "group"
    )


def _with_group(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    joined = lookup_join(
        fingerprints,
        group_linked_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _explode_shards(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per shard, with a ``mask`` selecting that shard's byte positions."""
    half = _N_BYTES // 2
    n_fixed = math.ceil((_N_BYTES - max_distance) / 2)
    position_sets = [
        *combinations(range(half), n_fixed),
        *combinations(range(half, _N_BYTES), n_fixed),
    ]
    return distinct_df.withColumn("mask", explode(_build_mask_array(position_sets)))


def _extend_masks(entries: DataFrame, max_distance: int) -> DataFrame:
    """Re-key each entry under every superset of its mask that covers ``8 - max_distance`` byte positions."""
    full_masks = _build_mask_array(
        combinations(range(_N_BYTES), _N_BYTES - max_distance)
    )
    mask = col("mask")
    extended_mask = explode(
        F.filter(full_masks, lambda candidate: candidate.bitwiseAND(mask) == mask)
    )
    return entries.select("fingerprint", extended_mask.alias("mask")).distinct()


def _build_mask_array(position_sets: Iterable[tuple[int, ...]]) -> Column:
    masks = [
        bytes(0xFF * (position in positions) for position in range(_N_BYTES))
        for positions in position_sets
    ]
    return array(
        *[
            lit(int.from_bytes(mask, "little", signed=True)).cast("long")
            for mask in masks
        ]
    )


def _with_slice_counts(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Add ``shared_bytes`` (the masked fingerprint) and the ``n_slices`` of each ``(mask, shared_bytes)`` shard."""
    entries = entries.withColumn("shared_bytes", expr("fingerprint & mask"))
    slice_counts = entries.groupBy("mask", "shared_bytes").agg(
        ceil(count("*") / slice_rows).alias("n_slices")
    )
    joined = lookup_join(
        entries, slice_counts.filter("n_slices > 1"), ["mask", "shared_bytes"], "left"
    )
    return joined.fillna({"n_slices": 1})


def _assign_tiles(
    distinct_df: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    sharded = _with_slice_counts(_explode_shards(distinct_df, max_distance), slice_rows)
    n_slices = col("n_slices")
    skewed = materialize_as_parquet(
        _extend_masks(sharded.filter(n_slices > _MAX_SLICES), max_distance),
        "crowded-shards",
    )
    sliced = sharded.filter(n_slices <= _MAX_SLICES).unionByName(
        _with_slice_counts(skewed, slice_rows)
    )
    slice_id = hash_bucket(n_slices, "fingerprint")
    other_id = col("other")
    slice_pairs = sliced.withColumn("other", explode(sequence(lit(0), n_slices - 1)))
    tile = (least(slice_id, other_id) * n_slices + greatest(slice_id, other_id)).alias(
        "tile"
    )
    # Skip diagonal tiles in multi-slice shards: the other tiles already compare the pairs within each slice.
    return slice_pairs.filter((other_id != slice_id) | (n_slices == 1)).select(
        "mask", "shared_bytes", tile, "fingerprint"
    )


def _find_verified_pairs(
    tile_ids: np.ndarray, masks: np.ndarray, values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's fingerprint pairs within ``max_distance``, found by counting shared posting lists."""
    n_required = _N_BYTES - max_distance - _popcount(masks) // 8
    posting_pairs = []
    for shift in range(0, 8 * _N_BYTES, 8):
        rows = np.flatnonzero((n_required > 0) & (masks >> shift & 0xFF == 0))
        posting_pairs.append(
            _find_cooccurring_pairs(
                rows, tile_ids[rows] << 8 | values[rows] >> shift & 0xFF
            )
        )
    left, right, n_shared = count_distinct_pairs(*np.hstack(posting_pairs))
    candidates = np.stack([left, right])[:, n_shared >= n_required[left]]
    # An extended mask already meets the match threshold, so every pair in such a tile is a candidate.
    rows = np.flatnonzero(n_required == 0)
    left, right = values[
        np.hstack([candidates, _find_cooccurring_pairs(rows, tile_ids[rows])])
    ]
    is_match = _popcount(left ^ right) <= max_distance
    return left[is_match], right[is_match]


def _find_cooccurring_pairs(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return all pairs of rows with the same posting list key, as a 2 x N array of earlier and later rows."""
    order = np.argsort(keys, kind="stable")
    rows, keys, next_indices = rows[order], keys[order], np.arange(1, len(rows) + 1)
    n_later = np.searchsorted(keys, keys, side="right") - next_indices
    return np.stack(
        [np.repeat(rows, n_later), rows[concat_ranges(next_indices, n_later)]]
    )


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to its component's minimum, preserving connectivity with fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[parents] != nodes
    return pa.record_batch({"node": nodes[is_child], "least": nodes[parents[is_child]]})


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> np.ndarray:
    words = Words.split(texts)
    starts = words.window_starts(shingle_words)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    shingles = pa.concat_arrays(
        [
            pc.binary_join_element_wise(
                *[
                    words.values.take(starts + offset)
                    for offset in range(shingle_words)
                ],
                " ",
            ),
            pc.binary_join(
                to_list_array(words.values, words.bounds).take(short_rows), " "
            ),
        ]
    )
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED)),
        np.uint64,
        len(encoded),
    )
    text_indices = np.concatenate([words.owners[starts], short_rows])
    result = np.empty((len(texts), _N_BYTES), np.uint8)
    for position, hash_bytes in enumerate(
        hashes.view(np.uint8).reshape(-1, _N_BYTES).T
    ):
        histograms = np.bincount(
            text_indices << 8 | hash_bytes, minlength=len(texts) << 8
        ).reshape(-1, 256)
        is_majority = 2 * (histograms @ _BYTE_BITS) > histograms.sum(
            axis=1, keepdims=True
        )
        result[:, position] = np.packbits(is_majority)
    return result.view(np.int64).ravel()


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
