"""Approximate nearest-neighbour search for jobs with similar daily profiles, avoiding an all-pairs comparison.

The algorithm is NN-descent (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures", 2011): two neighbours of one job are likely to be neighbours of each other.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    every,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sqrt,
    struct,
    transform,
)

from tracetide.functions.numeric import is_positive
from tracetide.functions.records import duration, has_duration, all_not_null
from tracetide.functions.time import hour_of_day
from tracetide.operators.scans import running_sum, range_partitioned_scan
from tracetide.session import get_shuffle_partitions
from tracetide.sources.workspace import materialize

_N_CURVES = 4
_CURVE_BITS = 8
# Sentinel threshold for a job whose neighbour list is not yet full; lower than any cosine similarity.
_NO_SIMILARITY_THRESHOLD = -2.0
# Minimum similarity improvement, large enough to rule out floating-point error.
_MIN_GAIN = 1e-12
_GROUPS_PER_BATCH = 1_024
_MATCH_SCHEMA = "job_id bigint, other_job_id bigint, similarity double"


def build_daily_profiles(usage: DataFrame, min_hours: int) -> DataFrame:
    """Return CPU time by hour of day as a unit ``vector``, for each job active in at least ``min_hours`` hours."""
    cpu_records = usage.filter(
        all_not_null("job_id") & has_duration() & is_positive("mean_cpu_usage")
    ).select(
        "job_id",
        hour_of_day("start_time").alias("hour"),
        (col("mean_cpu_usage").cast("double") * duration()).alias("cpu_time"),
    )
    hourly_cpu_time = array(
        *[expr(f"sum(if(hour = {hour}, cpu_time, 0))") for hour in range(24)]
    )
    return (
        cpu_records.groupBy("job_id")
        .agg(hourly_cpu_time.alias("hours"))
        .filter(size(array_remove("hours", 0.0)) >= min_hours)
        .withColumn(
            "length", sqrt(aggregate("hours", lit(0.0), lambda acc, x: acc + x * x))
        )
        .select(
            "job_id", transform("hours", lambda x: x / col("length")).alias("vector")
        )
    )


def find_similar_jobs(
    profiles: DataFrame,
    k: int,
    *,
    tile_size: int = 128,
    n_candidates: int = 20,
    tolerance: float = 0.02,
    n_compared: Accumulator | None = None,
) -> DataFrame:
    """Find each job's approximate ``k`` nearest neighbours by cosine ``similarity``, as ``other_job_id``.

    Jobs are first sorted along several space-filling curves and compared within tiles of about ``tile_size``. Each
    keeps its top ``n_candidates`` matches. Every job's neighbours are then compared with each other repeatedly,
    until an iteration updates at most a ``tolerance`` fraction of the result. The per-job cost of an iteration is
    independent of the number of jobs. ``n_compared`` is incremented by the number of similarities computed.
    """
    points = materialize(profiles)
    n_candidates = max(n_candidates, 2 * k)
    candidates = _compare_within_tiles(
        points, max(tile_size, n_candidates + 1), n_candidates, n_compared
    )
    graph = materialize(
        _select_top_matches(candidates.withColumn("is_new", lit(True)), n_candidates)
    )
    while (
        graph.filter(col("place") <= k).agg(avg(col("is_new").cast("int"))).first()[0]
        or 0
    ) > tolerance:
        candidates = _compare_neighbours(
            graph, points, n_candidates, n_compared
        ).withColumn("is_new", lit(True))
        graph = materialize(
            _select_top_matches(
                graph.drop("place")
                .withColumn("is_new", lit(False))
                .unionByName(candidates),
                n_candidates,
            )
        )
    return graph.filter(col("place") <= k).drop("place", "is_new")


def _compare_within_tiles(
    points: DataFrame, tile_size: int, n_candidates: int, n_compared: Accumulator | None
) -> DataFrame:
    means = (
        points.select(posexplode("vector")).groupBy("pos").agg(F.round(avg("col"), 6))
    )
    centroid = np.array([mean for _, mean in sorted(means.collect())])
    n_tiles = points.count() // tile_size

    @arrow_udf("array<binary>")
    def encode_z_order(vectors: pa.Array) -> pa.Array:
        keys_by_curve = [
            _compute_z_order_keys(_to_matrix(vectors) - centroid, seed)
            for seed in range(_N_CURVES)
        ]
        return pa.array(zip(*keys_by_curve), pa.list_(pa.binary()))

    keyed_points = points.select(
        "*", posexplode(encode_z_order("vector")).alias("curve", "position")
    )
    ranked_points = range_partitioned_scan(
        keyed_points, ["curve"], ["position", "job_id"], number=running_sum(lit(1))
    )
    # Merge the remainder into the last tile so that every job has enough candidates.
    tile = least(floor((col("number") - 1) / tile_size), lit(n_tiles - 1))
    members = ranked_points.withColumns(
        {
            "group": struct("curve", tile),
            "floor": lit(_NO_SIMILARITY_THRESHOLD),
            "is_new": lit(True),
        }
    )
    return _compare_within_groups(members, n_candidates, n_compared)


def _compare_neighbours(
    graph: DataFrame,
    points: DataFrame,
    n_candidates: int,
    n_compared: Accumulator | None,
) -> DataFrame:
    """Compare pairs within each job's group: its neighbours and its top ``n_candidates`` reverse neighbours."""
    reverse_neighbours = _select_top_matches(
        graph.select("other_job_id", "job_id", "similarity", "is_new").toDF(
            *graph.columns[:4]
        ),
        n_candidates,
    )
    members = graph.union(reverse_neighbours).selectExpr(
        "job_id AS group", "other_job_id AS job_id", "is_new"
    )
    thresholds = graph.filter(col("place") == n_candidates).selectExpr(
        "job_id", "similarity AS floor"
    )
    points_with_thresholds = materialize(
        points.join(thresholds, "job_id", "left").fillna(
            {"floor": _NO_SIMILARITY_THRESHOLD}
        )
    )
    return _compare_within_groups(
        members.join(points_with_thresholds, "job_id"), n_candidates, n_compared
    )


def _compare_within_groups(
    members: DataFrame, n_candidates: int, n_compared: Accumulator | None
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _GROUPS_PER_BATCH):
                counts, *match_columns = zip(
                    *_score_candidate_pairs(
                        batch["members"][offset : offset + _GROUPS_PER_BATCH],
                        n_candidates,
                    )
                )
                if n_compared is not None:
                    n_compared.add(sum(counts))
                matches = pa.table(
                    list(map(np.concatenate, match_columns)),
                    ["job_id", "other_job_id", "similarity"],
                )
                deduplicated = matches.group_by(["job_id", "other_job_id"]).aggregate(
                    [("similarity", "max")]
                )
                yield from deduplicated.rename_columns(
                    {"similarity_max": "similarity"}
                ).to_batches()

    # This stage is compute-heavy for its data size, so set the partition count to stop Spark coalescing partitions.
    groups = members.repartition(
        get_shuffle_partitions(members.sparkSession), "group"
    ).groupBy("group")
    member_lists = groups.agg(
        collect_list(struct("job_id", "vector", "floor", "is_new")).alias("members")
    )
    return member_lists.select("members").mapInArrow(score_batches, _MATCH_SCHEMA)


def _score_candidate_pairs(groups: pa.ListArray, n_candidates: int) -> Iterable[tuple]:
    """Yield each group's comparison count and the job IDs, other job IDs and similarities of its best matches.

    A match must exceed the job's similarity threshold (``floor``). Pairs in which neither member is new are
    skipped, because they were compared in an earlier iteration.
    """
    members = groups.flatten()
    offsets = groups.offsets.to_numpy()
    job_ids, thresholds, is_new = (
        np.array(members.field(name)) for name in ("job_id", "floor", "is_new")
    )
    vectors = _to_matrix(members.field("vector"))
    for start, stop in pairwise(offsets - offsets[0]):
        new_first_indices = start + np.argsort(~is_new[start:stop], kind="stable")
        indices = new_first_indices[
            np.unique(job_ids[new_first_indices], return_index=True)[1]
        ]
        new_similarities = np.minimum(
            vectors[indices[is_new[indices]]] @ vectors[indices].T, 1.0
        )
        similarities = np.full((len(indices), len(indices)), _NO_SIMILARITY_THRESHOLD)
        similarities[is_new[indices]], similarities[:, is_new[indices]] = (
            new_similarities,
            new_similarities.T,
        )
        np.fill_diagonal(similarities, _NO_SIMILARITY_THRESHOLD)
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :n_candidates]
        rows, ranks = np.nonzero(
            np.take_along_axis(similarities, top_indices, axis=1)
            > thresholds[indices, None] + _MIN_GAIN
        )
        yield new_similarities.size, job_ids[indices[rows]], job_ids[
            indices[top_indices[rows, ranks]]
        ], similarities[rows, top_indices[rows, ranks]]


def _select_top_matches(candidates: DataFrame, n_candidates: int) -> DataFrame:
    deduplicated = candidates.groupBy("job_id", "other_job_id").agg(
        F.max("similarity").alias("similarity"), every("is_new").alias("is_new")
    )
    rank = row_number().over(
        Window.partitionBy("job_id").orderBy(desc("similarity"), "other_job_id")
    )
    return deduplicated.withColumn("place", rank).filter(col("place") <= n_candidates)


def _compute_z_order_keys(centred_points: np.ndarray, seed: int) -> list[bytes]:
    """Return each point's key on a randomly rotated Z-order curve by interleaving its coordinates' bits."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(centred_points.shape[1],) * 2)
    )
    coordinates = np.clip(
        (centred_points @ rotation + 1) * 2 ** (_CURVE_BITS - 1), 0, 2**_CURVE_BITS - 1
    ).astype(np.uint8)
    bit_planes = np.unpackbits(coordinates[:, None, :], axis=1)
    return [
        row.tobytes()
        for row in np.packbits(bit_planes.reshape(len(centred_points), -1), axis=1)
    ]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
