"""Exact top-k inner product search over integer vectors, using a table of pivot distances.

By the triangle inequality, ``|d(q, p) - d(x, p)|`` is a lower bound on the distance between a query ``q`` and a
candidate ``x`` for every pivot ``p``. The largest of these gives an upper bound on the score, since the inner product
is ``(|q|^2 + |x|^2 - d(q, x)^2) / 2``. Candidates are scored in descending order of that bound until it falls below
the k-th best score (Mico, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating
search algorithm", 1994). The amount of pruning depends on how clustered the vectors are; the result does not.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tracetide.functions.numeric import hash_bucket, is_finite
from tracetide.llm.arrays import to_list_array, flatten_list_array
from tracetide.llm.model_files import read_model, write_model
from tracetide.sources.workspace import materialize_as_parquet

_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1
# Several times the relative error introduced by float32 pivot distances, so an upper bound is never underestimated.
_TOLERANCE = 1e-6
_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_TILE_KEYS = ("cell", "block", "query_group")


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` multiplied by ``scale`` and floored to 64-bit integers.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_valid = forall("embedding", lambda value: coalesce(is_finite(value), lit(False)))
    vector = transform("embedding", lambda value: floor(value.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class CellStats:
    """Statistics for the vectors nearest to one pivot: count, maximum norm, and min/max distance to each pivot."""

    size: int
    max_norm: float
    nearest: np.ndarray
    farthest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index whose ``table`` stores each vector with its norm, distances to the ``pivots`` and nearest-pivot cell.

    Rows with a null ``vec_id``, ``vector`` or component are ignored, both as candidates and as queries. Rows are
    deduplicated by id, keeping the minimum vector. Shorter vectors are treated as zero-padded.
    """

    table: DataFrame
    pivots: np.ndarray
    cells: dict[int, CellStats]

    @classmethod
    def build(
        cls, vectors: DataFrame, *, n_pivots: int = 32, sample_size: int = 2048
    ) -> "PivotIndex":
        """Select pivots by farthest-first traversal of ``sample_size`` hash-sampled vectors, then index every row."""
        if n_pivots < 1 or sample_size < 1:
            raise ValueError("n_pivots and sample_size must be positive")
        sample = (
            _filter_valid_vectors(vectors)
            .orderBy(xxhash64("vec_id"), "vector")
            .limit(sample_size)
            .toArrow()
        )
        pivots = _select_farthest_first_pivots(
            _to_padded_matrix(sample["vector"]).astype(np.float64), n_pivots
        )
        index_df = materialize_as_parquet(
            _with_pivot_distances(vectors, pivots), "pivot-table"
        )
        return cls(index_df, pivots, _collect_cell_stats(index_df, len(pivots)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PivotIndex":
        """Load an index written by :meth:`save`. Its table is read in place from that directory."""
        saved = read_model(spark, path, cls)
        return cls(
            saved["table"],
            np.array(saved["pivots"]),
            _collect_cell_stats(saved["table"], len(saved["pivots"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pivots and the table to a new directory."""
        write_model(spark, path, type(self), {"pivots": self.pivots}, table=self.table)

    def search(
        self, queries: DataFrame, k: int, *, block_rows: int = 8192
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring candidates per query, excluding the query's own id.

        The output columns are ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
        and scores are clamped to the int64 range. Each query searches its own cell first. The k-th score found there
        is used to prune whole cells before the shuffle, and individual candidates in the remaining cells. Candidates
        and queries are cogrouped in tiles of about ``block_rows`` each, so a skewed cell is spread across many tasks.
        """
        if k < 1 or block_rows < 1:
            raise ValueError("k and block_rows must be positive")
        assigned_df = materialize_as_parquet(
            _with_pivot_distances(queries, self.pivots), "pivot-queries"
        )
        own_cell_df = assigned_df.withColumns(
            {"floor": lit(_LEAST_SCORE), "cells": array("cell")}
        )
        initial_hits_df = materialize_as_parquet(
            _rank_top_k(self._hits(own_cell_df, k, block_rows), k), "pivot-hits"
        )
        thresholds_df = (
            initial_hits_df.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        with_threshold_df = assigned_df.join(
            thresholds_df, "vec_id", "left"
        ).withColumn("floor", coalesce("floor", lit(_LEAST_SCORE)))
        other_cells_df = materialize_as_parquet(
            with_threshold_df.withColumn("cells", self._other_promising_cells()),
            "pivot-routes",
        )
        return _rank_top_k(
            initial_hits_df.drop("rank").unionByName(
                self._hits(other_cells_df, k, block_rows)
            ),
            k,
        )

    def _other_promising_cells(self) -> Column:
        cell_ids = np.array(list(self.cells), np.int32)
        cell_stats = self.cells.values()
        shape = (-1, len(self.pivots))
        min_distances = np.reshape([stats.nearest for stats in cell_stats], shape)
        max_distances = np.reshape([stats.farthest for stats in cell_stats], shape)
        max_norms = np.array([stats.max_norm for stats in cell_stats])

        def find_candidate_cells(
            own_cell: int, norm: float, distances: list[float], threshold: int
        ) -> np.ndarray:
            distance_lower_bounds = np.maximum(
                min_distances - distances, distances - max_distances
            ).max(axis=1, initial=0)
            upper_bounds = _score_upper_bounds(
                max_norms, norm, distance_lower_bounds, max(distances)
            )
            return cell_ids[(upper_bounds >= threshold) & (cell_ids != own_cell)]

        @arrow_udf("array<int>")
        def route_queries(*columns: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    map(
                        find_candidate_cells,
                        *[column.to_pylist() for column in columns]
                    )
                ),
                pa.list_(pa.int32()),
            )

        return route_queries("cell", "norm", "distances", "floor")

    def _hits(self, queries: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Return the top ``k`` candidates scoring at least the query's ``floor`` from each block of its ``cells``."""
        probes_df = queries.withColumn("cell", explode("cells")).drop("cells")
        probe_counts = dict(probes_df.groupBy("cell").count().collect())

        def count_buckets(sizes: dict[int, int]) -> Column:
            counts = [
                math.ceil(sizes.get(cell, 1) / block_rows)
                for cell in range(len(self.pivots))
            ]
            return lit(counts)[col("cell")]

        n_blocks = count_buckets(
            {cell_id: stats.size for cell_id, stats in self.cells.items()}
        )
        n_groups = count_buckets(probe_counts)
        candidates_df = self.table.filter(
            col("cell").isin(list(probe_counts))
        ).withColumns(
            {
                "block": hash_bucket(n_blocks, "vec_id"),
                "query_group": _explode_range(n_groups),
            }
        )
        probes_df = probes_df.withColumns(
            {
                "block": _explode_range(n_blocks),
                "query_group": hash_bucket(n_groups, "vec_id"),
            }
        )
        tiles = candidates_df.groupBy(*_TILE_KEYS).cogroup(
            probes_df.groupBy(*_TILE_KEYS)
        )
        schema = "query_id long, vec_id long, score long"
        return tiles.applyInArrow(
            lambda tile_candidates, tile_queries: _search_tile(
                tile_candidates, tile_queries, k
            ),
            schema,
        )


class VectorBlock:
    """A searchable in-memory block of pivot table rows. ``n_scored`` counts the inner products computed so far."""

    def __init__(self, rows: pa.Table):
        self._ids = rows["vec_id"].to_numpy()
        self._norms = rows["norm"].to_numpy()
        self._vectors = _to_padded_matrix(rows["vector"])
        self._distances = np.ascontiguousarray(
            _to_padded_matrix(rows["distances"]).T, np.float32
        )
        self._gaps = np.empty_like(self._distances)
        self.n_scored = 0

    def best(self, query: dict, k: int) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows scoring at least the query's ``floor``."""
        np.subtract(
            self._distances,
            np.array(query["distances"], np.float32)[:, None],
            out=self._gaps,
        )
        distance_lower_bounds = (
            np.abs(self._gaps, out=self._gaps).max(axis=0).astype(np.float64)
        )
        upper_bounds = _score_upper_bounds(
            self._norms, query["norm"], distance_lower_bounds, max(query["distances"])
        )
        threshold = query["floor"]
        vector = np.array(query["vector"][: self._vectors.shape[1]], np.int64)
        pending = np.flatnonzero(
            (upper_bounds >= threshold) & (self._ids != query["vec_id"])
        )
        pending = pending[np.argsort(-upper_bounds[pending])]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        batch_size = max(k, 16)
        # A candidate whose upper bound equals the threshold could still win a tie with a smaller id.
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_scores = self._scores(batch, vector, query["norm"])
            ids = np.append(ids, self._ids[batch[batch_scores >= threshold]])
            scores = np.append(scores, batch_scores[batch_scores >= threshold])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(top_k) == k else threshold
        return list(zip(ids.tolist(), scores.tolist()))

    def _scores(
        self, row_indices: np.ndarray, vector: np.ndarray, query_norm: float
    ) -> np.ndarray:
        self.n_scored += len(row_indices)
        candidates = self._vectors.take(row_indices, axis=0)[:, : len(vector)]
        if query_norm * self._norms[row_indices].max() < _GREATEST_SCORE / 2:
            return np.einsum("ij,j->i", candidates, vector)
        exact_scores = candidates.astype(object) @ vector.astype(object)
        return np.clip(exact_scores, _LEAST_SCORE, _GREATEST_SCORE).astype(np.int64)


def _search_tile(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = []
    if len(candidates):
        block = VectorBlock(candidates)
        for query in (
            row for batch in queries.to_batches(256) for row in batch.to_pylist()
        ):
            hits += [
                dict(zip(_HIT_SCHEMA.names, (query["vec_id"], *hit)))
                for hit in block.best(query, k)
            ]
    return pa.Table.from_pylist(hits, _HIT_SCHEMA)


def _score_upper_bounds(
    norms: np.ndarray,
    query_norm: float,
    distance_lower_bounds: np.ndarray,
    max_pivot_distance: float,
) -> np.ndarray:
    """Return upper bounds on the scores of vectors, given their norms and lower bounds on their query distances."""
    upper_bounds = np.minimum(
        (norms**2 + query_norm**2 - distance_lower_bounds**2) / 2, norms * query_norm
    )
    return np.maximum(
        upper_bounds + _TOLERANCE * (norms + query_norm + max_pivot_distance) ** 2,
        _LEAST_SCORE,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("struct<cell: int, norm: double, distances: array<double>>")
    def compute_distances(column: pa.Array) -> pa.Array:
        points = _to_padded_matrix(column, pivots.shape[1]).astype(np.float64)
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        distances = np.column_stack([_norms(points - pivot) for pivot in padded_pivots])
        distance_lists = to_list_array(
            distances.ravel(), np.arange(len(points) + 1) * len(pivots)
        )
        fields = [
            distances.argmin(axis=1).astype(np.int32),
            _norms(points),
            distance_lists,
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "norm", "distances"])

    deduplicated_df = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return deduplicated_df.withColumn("measured", compute_distances("vector")).select(
        "vec_id", "vector", "measured.*"
    )


def _collect_cell_stats(index_df: DataFrame, n_pivots: int) -> dict[int, CellStats]:
    distances = [col("distances")[pivot_idx] for pivot_idx in range(n_pivots)]
    min_max_aggs = [array(*map(agg_fn, distances)) for agg_fn in (F.min, F.max)]
    stats_rows = (
        index_df.groupBy("cell")
        .agg(F.count("*"), F.max("norm"), *min_max_aggs)
        .collect()
    )
    return {
        cell: CellStats(size, norm, np.array(low), np.array(high))
        for cell, size, norm, low, high in stats_rows
    }


def _select_farthest_first_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select distinct pivots by farthest-first traversal, or return the origin if there are no points."""
    if not len(points):
        return np.zeros((1, 0))
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.max() > 0:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _norms(points - points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with one zero-padded row per list."""
    values, offsets = flatten_list_array(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    lengths = np.diff(offsets)
    has_value = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, values.dtype)
    matrix[has_value] = values
    return matrix


def _norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Spark applies the limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
