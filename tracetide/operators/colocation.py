"""Find colocated jobs: jobs that run on the same machine at the same time."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    sequence,
    shiftright,
    struct,
    when,
)

from tracetide.functions.numeric import power_of_two_floor
from tracetide.functions.records import duration, has_duration, all_not_null
from tracetide.functions.time import HOUR, MEASUREMENT_PERIOD, floor_period_index
from tracetide.operators.components import connected_components
from tracetide.operators.grid import TickGrid, ceil_to_tick
from tracetide.operators.intervals import (
    explode_to_periods,
    find_colocation_intervals,
    merge_intervals,
)
from tracetide.operators.joins import lookup_table
from tracetide.operators.records import union_all
from tracetide.sources.workspace import materialize

_PAIR_KEYS = ["member_a", "member_b"]
# A slice of this many ticks contains few distinct intervals, regardless of its record count.
_TICKS_PER_SLICE = 64


def compute_colocation_time(usage: DataFrame) -> DataFrame:
    """Return the shared machine count, total overlap and first overlap time for each pair of colocated jobs."""
    overlaps = find_colocation_intervals(
        _build_placement_intervals(usage, HOUR),
        "machine_id",
        "job_id",
        MEASUREMENT_PERIOD,
    )
    return overlaps.groupBy(
        col("member_a").alias("job_a"), col("member_b").alias("job_b")
    ).agg(
        count_distinct("machine_id").alias("n_machines"),
        F.sum(duration()).alias("shared_us"),
        F.min("start_time").alias("first_shared"),
    )


def find_colocation_edges(
    usage: DataFrame,
    grid: TickGrid,
    min_ticks: int,
    min_share: float,
    min_bucket_size: int = 16,
) -> DataFrame:
    """Return edges between jobs colocated for at least ``min_ticks`` ticks and ``min_share`` of each job's ticks.

    The result has the same connected components as the full edge set, but omits many redundant edges:

    1. Jobs with similar placement intervals are bucketed. In buckets of ``min_bucket_size`` or more, each job is
       compared only with the bucket's representative. Jobs connected this way form groups (``is_crowd``), and
       pairs within a group are never generated.
    2. Groups and ungrouped jobs are compared if their durations are close enough. For two ungrouped jobs, this
       result is final.
    3. A group's overlap is an upper bound on that of any of its jobs, so its jobs are compared individually only
       where the group as a whole meets the thresholds.

    Records are widened to whole steps and merged, so two jobs that are colocated for days produce one row.
    """
    if not 0 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {min_share!r}")
    slice_length = _TICKS_PER_SLICE * grid.step
    placements = _build_placement_intervals(
        usage.filter(grid.is_hit()).withColumns(grid.whole_steps()), slice_length
    )
    members = materialize(
        _with_member(placements, min_ticks * grid.step, min_share, slice_length)
    )

    seed_edges = materialize(
        _to_edges(
            _filter_by_min_overlap(
                _find_overlaps_with_representatives(members, grid, min_bucket_size),
                slice_length,
            )
        )
    )
    if seed_edges.isEmpty():
        return _to_edges(_find_colocated_pairs(members, grid))
    grouped_members = materialize(_with_representative(members, seed_edges))
    group_placements = merge_intervals(
        grouped_members, ["machine_id", "team"], slice_length=slice_length
    )
    candidate_pairs = materialize(
        _find_colocated_pairs(
            materialize(group_placements.withColumnRenamed("team", "member")), grid
        )
    )
    has_group = col("member_a.is_crowd") | col("member_b.is_crowd")
    cross_group_pairs = _filter_by_min_overlap(
        _find_cross_group_overlaps(
            candidate_pairs.filter(has_group), grouped_members, slice_length
        ),
        slice_length,
    )
    return union_all(
        seed_edges,
        _to_edges(candidate_pairs.filter(~has_group)),
        _to_edges(cross_group_pairs),
    )


def find_job_groups(edges: DataFrame) -> DataFrame:
    """Label each job in ``edges`` with its connected component's ID (the smallest job ID) and size."""
    components = connected_components(edges, "job_a", "job_b").toDF(
        "job_id", "component_id"
    )
    component_sizes = lookup_table(
        components.groupBy("component_id").agg(count("*").alias("component_size"))
    )
    return components.join(component_sizes, "component_id").select(
        "job_id", "component_id", "component_size"
    )


def _build_placement_intervals(usage: DataFrame, slice_length: int) -> DataFrame:
    """Merge usage records into disjoint intervals per machine and job."""
    keys = ["machine_id", "job_id"]
    return materialize(
        merge_intervals(
            usage.filter(all_not_null(*keys)), keys, slice_length=slice_length
        )
    )


def _with_member(
    placements: DataFrame, min_overlap: int, min_share: float, slice_length: int
) -> DataFrame:
    """Keep jobs active for at least ``min_overlap``, and add a ``member`` struct with each job's matching criteria.

    Jobs whose ``length_class`` (a log-scale duration bin) differs by more than one cannot share an edge.
    """
    job_intervals = merge_intervals(placements, ["job_id"], slice_length=slice_length)
    job_durations = job_intervals.groupBy("job_id").agg(
        F.sum(duration()).alias("present")
    )
    class_width = math.log(1.01 / min_share) if min_share else math.inf
    member = struct(
        "job_id",
        floor(ln("present") / class_width).alias("length_class"),
        "present",
        greatest(min_share * col("present"), lit(min_overlap)).alias("needed"),
        lit(False).alias("is_crowd"),
    )
    eligible_jobs = lookup_table(job_durations.filter(col("present") >= min_overlap))
    return placements.join(eligible_jobs, "job_id").select(
        "machine_id", "start_time", "end_time", member.alias("member")
    )


def _with_representative(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``team``: a representative with the loosest criteria in the group and length class, or the member if ungrouped."""
    components = lookup_table(connected_components(edges, "job_a", "job_b"))
    with_component = members.join(
        components, col("member.job_id") == col("node"), "left"
    )
    with_length_class = with_component.withColumn(
        "length_class", col("member.length_class")
    )
    group_bounds = (
        with_length_class.filter(all_not_null("component"))
        .groupBy("component", "length_class")
        .agg(
            F.max("member.present").alias("present"),
            F.min("member.needed").alias("needed"),
        )
    )
    group_struct = expr(
        "struct(component AS job_id, length_class, present, needed, true AS is_crowd)"
    )
    representative = when(all_not_null("component"), group_struct).otherwise(
        col("member")
    )
    with_bounds = with_length_class.join(
        lookup_table(group_bounds), ["component", "length_class"], "left"
    )
    return with_bounds.select(*members.columns, representative.alias("team"))


def _explode_length_bands(members: DataFrame) -> DataFrame:
    """Replicate each placement into two bands, so that equal or adjacent length classes share a join key."""
    return members.withColumn(
        "band", explode(expr("array(member.length_class, member.length_class + 1)"))
    )


def _find_overlaps_with_representatives(
    members: DataFrame, grid: TickGrid, min_bucket_size: int
) -> DataFrame:
    """Intersect placements with their bucket's representative, bucketing by aligned tick blocks of 25-100% of their length."""
    block_size = col("size")
    n_ticks = power_of_two_floor(floor_period_index(duration(), grid.step))
    block_sizes = array(n_ticks * grid.step, shiftright(n_ticks, 1) * grid.step)
    with_block_size = _explode_length_bands(members).withColumn(
        "size", explode(array_remove(block_sizes, 0))
    )
    first_block = ceil_to_tick("start_time", grid.start, block_size)
    last_block = col("end_time") - block_size
    blocks = with_block_size.withColumn(
        "block",
        explode(
            when(
                first_block <= last_block, sequence(first_block, last_block, block_size)
            )
        ),
    )
    bucket_keys = ["machine_id", "band", "size", "block"]
    representatives = blocks.groupBy(*bucket_keys).agg(
        F.min(_placement_struct()).alias("a"), count("*").alias("n")
    )
    large_buckets = lookup_table(representatives.filter(col("n") >= min_bucket_size))
    return _intersect_placements(
        blocks.select(*bucket_keys, _placement_struct().alias("b"))
        .join(large_buckets, bucket_keys)
        .filter("a != b")
    )


def _find_colocated_pairs(members: DataFrame, grid: TickGrid) -> DataFrame:
    """Return member pairs with enough overlap, excluding pairs within a group. The band is part of the join key."""
    banded_members = _explode_length_bands(members).withColumn(
        "place", struct("machine_id", "band")
    )
    overlaps = find_colocation_intervals(
        banded_members, "place", "member", grid.step
    ).filter(
        "place.band = greatest(member_a.length_class, member_b.length_class) AND member_a.job_id != member_b.job_id"
    )
    return _filter_by_min_overlap(overlaps, _TICKS_PER_SLICE * grid.step)


def _find_cross_group_overlaps(
    group_pairs: DataFrame, grouped_members: DataFrame, slice_length: int
) -> DataFrame:
    slices = explode_to_periods(grouped_members, slice_length).select(
        "machine_id", "period", "team", _placement_struct()
    )
    left, right = (
        slices.toDF("machine_id", "period", f"member_{side}", side) for side in "ab"
    )
    return _intersect_placements(
        group_pairs.join(left, "member_a").join(
            right, ["machine_id", "period", "member_b"]
        )
    )


def _placement_struct() -> Column:
    return struct("member", "start_time", "end_time")


def _intersect_placements(placement_pairs: DataFrame) -> DataFrame:
    return placement_pairs.selectExpr(
        "a.member AS member_a",
        "b.member AS member_b",
        "greatest(a.start_time, b.start_time) AS start_time",
        "least(a.end_time, b.end_time) AS end_time",
    ).filter(has_duration())


def _filter_by_min_overlap(overlaps: DataFrame, slice_length: int) -> DataFrame:
    """Return the pairs whose overlap, merged across all machines, meets both members' thresholds."""
    required_overlap = greatest("member_a.needed", "member_b.needed")
    candidates = overlaps.filter(
        least("member_a.present", "member_b.present") >= required_overlap
    )
    by_pair = merge_intervals(
        candidates, _PAIR_KEYS, slice_length=slice_length
    ).groupBy(*_PAIR_KEYS)
    return (
        by_pair.agg(F.sum(duration()).alias("shared"))
        .filter(col("shared") >= required_overlap)
        .drop("shared")
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("member_a.job_id AS job_a", "member_b.job_id AS job_b")
