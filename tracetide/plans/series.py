"""Jobs that resample interval records into regular time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracetide.functions.names import format_series_path
from tracetide.functions.records import all_not_null
from tracetide.functions.time import SECOND
from tracetide.maintenance.indexed_trace import IndexedTrace
from tracetide.maintenance.intake import compute_listing_checksum
from tracetide.operators import jobs, records, requests, series
from tracetide.operators.bounds import bounds_of_index, file_bounds
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.plans.bounds import JOIN_TICKS_TO_PARTS_SQL
from tracetide.schema import SERIES_COLUMNS, SERIES_SCHEMA
from tracetide.sources.named_files import to_csv_line, write_named_files
from tracetide.sources.results import CLUSTER_SCOPE, Results
from tracetide.sources.saved_results import read_any_index, read_csv_in_order
from tracetide.sources.sinks import (
    write_bucketed_table,
    write_csv_file,
    write_versioned_table,
)
from tracetide.sources.tables import read_table, read_usage
from tracetide.sources.workspace import make_unique_folder_path, materialize


def cluster_usage_series(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.STEP_S,
    index_file: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Build and write the regular time series of cluster-wide CPU, memory and disk usage.

    If ``index_file`` is given (with file numbers or in two-column format), the grid is derived from it and the
    trace is scanned only once.
    """
    return job_usage_series(
        spark,
        data_dir,
        job_id=None,
        step_s=step_s,
        index_file=index_file,
        results_dir=results_dir,
    )


CLUSTER_USAGE_SERIES_SQL = sql.series_query(defaults.STEP_S)


def job_usage_series(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int | None = defaults.JOB_ID,
    step_s: int = defaults.STEP_S,
    index_file: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Build and write one job's series on the full trace's grid, so series of different jobs are aligned."""
    usage_df = read_usage(spark, data_dir)
    grid = TickGrid.covering(
        bounds_of_index(read_any_index(spark, index_file)) if index_file else usage_df,
        step_s,
    )
    path = Results.at(spark, results_dir, data_dir).series_file(grid.step, job_id)
    return write_csv_file(
        series.build_resource_series(records.filter_by_job(usage_df, job_id), grid),
        path,
        ["time_stamp"],
    )


JOB_USAGE_SERIES_SQL = sql.series_query(
    defaults.STEP_S, condition=f"job_id = {defaults.JOB_ID}"
)


def sink_single_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.OVERVIEW_STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Write a low-resolution cluster series to a single CSV file, and return its rows with their positions."""
    results = Results.at(spark, results_dir, data_dir)
    cluster_usage_series(spark, data_dir, step_s=step_s, results_dir=results.root)
    return read_csv_in_order(spark, results.series_file(step_s * SECOND), SERIES_SCHEMA)


SINK_SINGLE_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY time_stamp) - 1 AS row_pos, * FROM ({sql.series_query(defaults.OVERVIEW_STEP_S)})
"""


def union_results(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    step_s: int = defaults.STEP_S,
) -> DataFrame:
    """Union one job's series with the cluster series, labeled by ``scope``, for comparison plots."""
    usage_df = read_usage(spark, data_dir)
    grid = TickGrid.covering(usage_df, step_s)
    usage_by_scope = {"all": usage_df, "job": records.filter_by_job(usage_df, job_id)}
    return records.union_all(
        *[
            series.build_resource_series(df, grid).withColumn("scope", lit(scope))
            for scope, df in usage_by_scope.items()
        ]
    )


UNION_RESULTS_SQL = f"""
SELECT *, 'all' AS scope FROM ({CLUSTER_USAGE_SERIES_SQL}) UNION ALL SELECT *, 'job' FROM ({JOB_USAGE_SERIES_SQL})
"""


def all_jobs_series(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Build a sparse series (active ticks only) for every job in one run, and write them bucketed by job."""
    usage_df = read_usage(spark, data_dir)
    job_series_df = series.sum_by_tick(
        usage_df, TickGrid.covering(usage_df, step_s), ["job_id"]
    )
    path = Results.at(spark, results_dir, data_dir).table("job_series")
    return write_bucketed_table(
        job_series_df.select("job_id", "n_records", *SERIES_COLUMNS),
        path,
        "job_id",
        ["time_stamp"],
    )


ALL_JOBS_SERIES_SQL = f"""
SELECT job_id, count(*) AS n_records, {sql.SUMS}, time_stamp
FROM ({sql.grid(defaults.STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE} GROUP BY ALL
"""


def machine_usage_series(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Build a dense series for every machine, the usual input for host load analysis."""
    usage_df = read_usage(spark, data_dir)
    return series.build_machine_series(usage_df, TickGrid.covering(usage_df, step_s))


MACHINE_USAGE_SERIES_SQL = f"""
SELECT machines.machine_id, count(start_time) AS n_records, {sql.SUMS}, time_stamp
FROM (SELECT DISTINCT machine_id FROM task_usage) machines
JOIN ({sql.grid(defaults.STEP_S)}) ON machines.machine_id IS NOT NULL
LEFT JOIN task_usage ON task_usage.machine_id = machines.machine_id AND {sql.IS_ACTIVE}
GROUP BY ALL
"""


def longest_jobs_aligned_series(
    spark: SparkSession,
    data_dir: str,
    *,
    n_jobs: int = 20,
    step_s: int = defaults.STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Write a series file for each of the ``n_jobs`` longest-running jobs, aligned on the same grid."""
    usage_df = read_usage(spark, data_dir)
    lifetimes_df = materialize(jobs.compute_job_lifetimes(usage_df))
    grid = TickGrid.covering(lifetimes_df, step_s)
    aligned_df = materialize(
        series.build_aligned_job_series(
            usage_df, grid, jobs.get_longest_running_job_ids(lifetimes_df, n_jobs)
        )
    )
    output_dir = Results.at(spark, results_dir, data_dir).root
    write_named_files(
        aligned_df,
        output_dir,
        format_series_path("job_id", grid.step),
        to_csv_line(SERIES_COLUMNS),
        ["time_stamp"],
    )
    return aligned_df


LONGEST_JOBS_ALIGNED_SERIES_SQL = f"""
WITH chosen AS (
    SELECT job_id,
        row_number() OVER (ORDER BY max(end_time) - min(start_time) DESC, count(*) DESC, job_id)::INT AS job_rank
    FROM task_usage WHERE job_id IS NOT NULL GROUP BY job_id HAVING max(end_time) - min(start_time) IS NOT NULL
)
SELECT chosen.job_id, job_rank, {sql.SUMS}, time_stamp
FROM chosen JOIN ({sql.grid(defaults.STEP_S)}) ON job_rank <= 20
LEFT JOIN task_usage ON task_usage.job_id = chosen.job_id AND {sql.IS_ACTIVE}
GROUP BY ALL
"""


def multi_step_series(
    spark: SparkSession,
    data_dir: str,
    *,
    steps_s: Sequence[int] = defaults.ALL_STEPS_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Build the cluster series at several resolutions in one run, and write one file per resolution."""
    series_df = materialize(
        series.build_multi_step_series(read_usage(spark, data_dir), steps_s)
    )
    path_col = format_series_path(
        lit(CLUSTER_SCOPE), col("step_s").cast("long") * SECOND
    )
    output_dir = Results.at(spark, results_dir, data_dir).root
    write_named_files(
        series_df, output_dir, path_col, to_csv_line(SERIES_COLUMNS), ["time_stamp"]
    )
    return series_df


MULTI_STEP_SERIES_SQL = " UNION ALL ".join(
    f"SELECT {step_s} AS step_s, * FROM ({sql.series_query(step_s)})"
    for step_s in defaults.ALL_STEPS_S
)


def series_by_part(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.FINE_STEP_S
) -> DataFrame:
    """Return the cluster series as partial sums per input file. A tick has multiple rows where files overlap."""
    usage_df = read_usage(spark, data_dir)
    file_bounds_df = materialize(file_bounds(usage_df))
    return series.build_series_by_file(
        usage_df, file_bounds_df, TickGrid.covering(file_bounds_df, step_s)
    )


SERIES_BY_PART_SQL = f"""
SELECT {sql.SUMS}, time_stamp, covering.file_no
FROM ({JOIN_TICKS_TO_PARTS_SQL}) covering
LEFT JOIN task_usage ON task_usage.file_no = covering.file_no AND {sql.IS_ACTIVE}
GROUP BY ALL
"""


def time_range_series(
    spark: SparkSession,
    data_dir: str,
    *,
    from_s: int = 259_200,
    to_s: int = 345_600,
    step_s: int = 10,
    state_dir: str | None = None,
) -> DataFrame:
    """Build a high-resolution series for a time range, reading only the stored files that overlap it.

    The first run stores and indexes the trace. Later runs with the same ``state_dir`` rescan the input only
    if its file listing has changed, and then ingest the new files.
    """
    grid = TickGrid.between(from_s, to_s, step_s)
    trace = IndexedTrace(
        spark, state_dir or make_unique_folder_path(spark, "indexed_trace")
    )
    # Compute the checksum before reading, so a file that arrives in between triggers a rescan on the next run.
    listing_checksum = compute_listing_checksum(spark, data_dir)
    trace.store(read_usage(spark, data_dir), listing_checksum)
    return series.build_resource_series(trace.read_range(grid.start, grid.stop), grid)


TIME_RANGE_SERIES_SQL = f"""
SELECT {sql.SUMS}, time_stamp
FROM range(259200000000, 345600000000, 10000000) ticks(time_stamp) LEFT JOIN task_usage ON {sql.IS_ACTIVE}
GROUP BY time_stamp
"""


def requested_series_batch(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Process a batch of series requests; write the series bucketed by request, and rejected requests with reasons."""
    usage_df = read_usage(spark, data_dir)
    results = Results.at(spark, results_dir, data_dir)
    requests_df = read_table(spark, data_dir, "series_requests")
    validated_df = requests.validate_requests(requests_df, usage_df)
    write_versioned_table(
        validated_df.filter(all_not_null("reason")).select(
            *requests_df.columns, "reason"
        ),
        results.table("rejected_requests"),
    )
    series_df = requests.build_requested_series(validated_df, usage_df)
    return write_bucketed_table(
        series_df, results.table("requested_series"), "request_id", ["time_stamp"]
    )


REQUESTED_SERIES_BATCH_SQL = f"""
WITH ticks AS (
    SELECT request_id, job_id AS wanted_job,
        unnest(range(coalesce(from_time, t0), coalesce(to_time, t1), step_s::BIGINT * 1000000)) AS time_stamp
    FROM series_requests JOIN (SELECT {sql.HORIZON} FROM task_usage) ON step_s > 0
), answers AS (
    SELECT request_id, time_stamp, {sql.SUMS} FROM ticks JOIN task_usage ON {sql.IS_ACTIVE}
    WHERE wanted_job IS NULL OR wanted_job = job_id GROUP BY ALL
)
SELECT request_id, {sql.format_each("{0}")}, time_stamp FROM ticks LEFT JOIN answers USING (request_id, time_stamp)
"""


def time_weighted_series(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Compute the time-weighted average of cluster usage per step, so short records between ticks are included."""
    usage_df = read_usage(spark, data_dir)
    return series.time_weighted_series(usage_df, TickGrid.covering(usage_df, step_s))


_OVERLAP_SQL = (
    "(least(end_time, time_stamp + 600000000) - greatest(start_time, time_stamp))"
)
TIME_WEIGHTED_SERIES_SQL = f"""
SELECT {sql.format_each(f"sum({sql.finite_or_null('{0}')} * {_OVERLAP_SQL} / 600e6) AS {{0}}")}, time_stamp, count(start_time) AS n_records
FROM ({sql.grid(defaults.STEP_S)})
LEFT JOIN (FROM task_usage WHERE start_time < end_time) ON start_time < time_stamp + 600000000 AND time_stamp < end_time
GROUP BY time_stamp
"""


def cluster_usage_step_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster's exact CPU and memory usage as a step function, which preserves every peak."""
    return series.build_step_function(
        read_usage(spark, data_dir), ["mean_cpu_usage", "canonical_memory_usage"]
    )


CLUSTER_USAGE_STEP_FUNCTION_SQL = f"""
WITH records AS (FROM task_usage WHERE start_time < end_time), pieces AS (
    SELECT valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to
    FROM (SELECT start_time AS valid_from FROM records UNION SELECT end_time FROM records)
    QUALIFY valid_to IS NOT NULL
)
SELECT valid_from, valid_to, count(start_time) AS n_records, sum({sql.finite_or_null("mean_cpu_usage")}) AS mean_cpu_usage,
    sum({sql.finite_or_null("canonical_memory_usage")}) AS canonical_memory_usage
FROM pieces LEFT JOIN records ON start_time <= valid_from AND valid_from < end_time GROUP BY ALL
"""


def active_counts_series(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Count the active jobs, tasks and machines at each tick."""
    usage_df = read_usage(spark, data_dir)
    return series.count_active_by_tick(usage_df, TickGrid.covering(usage_df, step_s))


ACTIVE_COUNTS_SERIES_SQL = f"""
SELECT time_stamp, count(start_time) AS n_records, count(DISTINCT job_id) AS n_jobs,
    count(DISTINCT job_id || '/' || task_index) AS n_tasks, count(DISTINCT machine_id) AS n_machines
FROM ({sql.grid(defaults.STEP_S)}) LEFT JOIN task_usage ON {sql.IS_ACTIVE} GROUP BY time_stamp
"""
