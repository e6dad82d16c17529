"""Filtering, sorting, deduplicating and sampling usage records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from tracetide.functions import all_of
from tracetide.functions.numeric import hash_bucket
from tracetide.functions.records import (
    bounds_in_seconds,
    is_active_at,
    all_not_null,
    sums,
)
from tracetide.functions.time import SECOND, floor_period_index
from tracetide.operators.joins import lookup_table, bloom_prefilter
from tracetide.operators.scans import running_sum, prefix_scan
from tracetide.schema import (
    ID_COLUMNS,
    METRICS,
    RECORD_COLUMNS,
    RECORD_KEY,
    SERIES_METRICS,
    TASK_KEY,
)

_NULL_START_BLOCK = -(2**63)
_SAMPLE_BUCKETS = 1_000_000


def filter_by_job(usage: DataFrame, job_id: int | None) -> DataFrame:
    """Return the records of one job, or all records if ``job_id`` is None."""
    return usage if job_id is None else usage.filter(col("job_id") == job_id)


def filter_by_instant(usage: DataFrame, instant: int) -> DataFrame:
    """Return the records that are active at ``instant``, given in microseconds."""
    return usage.filter(is_active_at(instant))


def to_extract_format(usage: DataFrame, *extra_cols: str) -> DataFrame:
    """Project records to the extract schema: ``file_no``, ``st`` and ``et`` in seconds, ids and metrics."""
    return usage.select(
        "file_no", *bounds_in_seconds(), *ID_COLUMNS, *METRICS, *extra_cols
    )


def with_start_rank(usage: DataFrame) -> DataFrame:
    """Add ``start_rank``: 1 plus the number of records in the same file that start earlier, nulls first.

    Only a file's distinct start times are ranked, in one-minute blocks, so a large file causes no oversized task.
    """
    start_counts = usage.groupBy(
        col("file_no").alias("file"), col("start_time").alias("start")
    ).count()
    minute_block = coalesce(
        floor_period_index("start", 60 * SECOND), lit(_NULL_START_BLOCK)
    )
    running_counts = prefix_scan(
        start_counts, ["file"], ["start"], minute_block, n_so_far=running_sum("count")
    )
    ranks = lookup_table(
        running_counts.selectExpr("file", "start", "n_so_far - count + 1 AS start_rank")
    )
    join_condition = (col("file_no") == col("file")) & col("start_time").eqNullSafe(
        col("start")
    )
    return usage.join(ranks, join_condition).drop("file", "start")


def sort_by_file_and_start(usage: DataFrame) -> DataFrame:
    """Return records in the extract schema with their ``start_rank``, sorted by file and start time.

    Ties are broken by input order, which also lets the sort spread any number of equal records across tasks.
    """
    ranked = with_start_rank(
        usage.withColumn("position", monotonically_increasing_id())
    )
    ordered = ranked.orderBy("file_no", "start_rank", "position")
    return to_extract_format(ordered, "start_rank")


def sum_resources(usage: DataFrame) -> DataFrame:
    """Sum the series metrics into a single row. A metric with no values sums to null."""
    return usage.agg(*sums(SERIES_METRICS))


def with_time_stamp(df: DataFrame, instant: int) -> DataFrame:
    """Append ``instant`` as the last column, ``time_stamp``."""
    return df.withColumn("time_stamp", lit(instant).cast("long"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def run_sql(
    usage: DataFrame, view_name: str, query: str, **parameters: object
) -> DataFrame:
    """Register the records as a temporary view and run a SQL query, binding its ``:name`` parameters."""
    usage.createOrReplaceTempView(view_name)
    return usage.sparkSession.sql(query, args=parameters)


def filter_by_keys(records: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the records with (``semi``) or without (``anti``) a match in ``keys``, using null-safe equality."""
    join_condition = all_of(
        col(name).eqNullSafe(col(f"key_{name}")) for name in keys.columns
    )
    return records.join(
        keys.toDF(*[f"key_{name}" for name in keys.columns]), join_condition, how
    )


def lookup_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match the checkpointed ``keys``, shuffling few unmatched rows."""
    return filter_by_keys(prefilter_by_keys(df, keys), keys, "semi")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows of a large table that match ``keys``, plus a few false positives, without shuffling it.

    A range predicate on the first key column is pushed down to the scan, which skips row groups outside the range.
    """
    first_key = col(keys.columns[0])
    min_key, max_key, has_null = keys.agg(
        F.min(first_key), F.max(first_key), bool_or(first_key.isNull())
    ).first()
    in_range = df.filter(
        first_key.between(min_key, max_key) | (first_key.isNull() & lit(bool(has_null)))
    )
    return bloom_prefilter(in_range, keys)


def deduplicate(usage: DataFrame) -> DataFrame:
    """Keep one whole record per job, task, machine and start time, adding ``n_copies`` and ``n_versions``.

    The record from the latest file is kept, with ties broken by latest end time, then by greatest metrics.
    A key-only pass finds the few duplicate keys, and only their records are compared. The comparison uses
    partial aggregation before the shuffle, so a key may have any number of copies or versions.
    """
    duplicate_keys = lookup_table(
        usage.groupBy(*RECORD_KEY).count().filter(col("count") > 1).drop("count")
    )
    versions = (
        filter_by_keys(usage, duplicate_keys, "semi")
        .groupBy(*RECORD_COLUMNS)
        .agg(F.max("file_no").alias("file_no"), count("*").alias("n_copies"))
    )
    latest_versions = versions.groupBy(*RECORD_KEY).agg(
        F.max(struct("file_no", "end_time", *METRICS)).alias("winner"),
        F.sum("n_copies").alias("n_copies"),
        count("*").alias("n_versions"),
    )
    unique_records = filter_by_keys(usage, duplicate_keys, "anti").selectExpr(
        *RECORD_COLUMNS, "file_no", "1L AS n_copies", "1L AS n_versions"
    )
    return unique_records.unionByName(
        latest_versions.select("*", "winner.*").drop("winner")
    )


def sample_tasks(usage: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all records for a random fraction of tasks, sampled deterministically by hashing task key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction!r}")
    bucket = hash_bucket(_SAMPLE_BUCKETS, *TASK_KEY, lit(seed).cast("long"))
    return usage.filter(
        all_not_null(*TASK_KEY) & (bucket < round(fraction * _SAMPLE_BUCKETS))
    )
