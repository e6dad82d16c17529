"""Jobs that read existing directories: raw files with an index, a job extract, or a download.

If no such directory is provided, each job generates one from the tables, then delegates to the function above it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, lit, zeroifnull

from tracetide.functions.names import PART_NAME_PATTERN, escape_name
from tracetide.functions.records import (
    bounds_in_seconds,
    count_records,
    interval_bounds_aggs,
)
from tracetide.functions.time import step_micros
from tracetide.operators import bounds, jobs, records, series
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.schema import RECORD_COLUMNS, SERIES_COLUMNS
from tracetide.sources import usage_csv
from tracetide.sources.results import Results
from tracetide.sources.saved_results import read_bounds_index, read_extract
from tracetide.sources.sinks import (
    write_csv_file,
    write_csv_folder,
    write_csv_per_input_file,
    write_versioned_table,
)
from tracetide.sources.tables import resolve_input_folder, read_usage
from tracetide.sources.workspace import make_unique_folder_path, materialize


def save_name_ordered_index(
    spark: SparkSession, input_dir: str, index_file: str
) -> None:
    """Write the two-column index (``st``, ``et``) of a raw directory: one row per input file, sorted by file name."""
    file_names_df = usage_csv.create_file_names_df(
        spark, usage_csv.list_part_files(spark, input_dir)
    )
    bounds_df = (
        usage_csv.read_matching_files(spark, input_dir)
        .groupBy("file_name")
        .agg(*interval_bounds_aggs())
    )
    index_df = file_names_df.join(bounds_df, "file_name", "left").select(
        "file_name", *bounds_in_seconds()
    )
    write_csv_file(index_df, index_file, ["file_name"], columns=["st", "et"])


def series_from_indexed_folder(
    spark: SparkSession,
    input_dir: str,
    index_file: str,
    results_dir: str,
    step_s: int,
    job_id: int | None = None,
    from_s: int | None = None,
    to_s: int | None = None,
) -> DataFrame:
    """Write the series on the index's grid, skipping files whose indexed bounds cover no tick.

    The returned DataFrame adds ``n_files``, the number of files covering each tick. An optional time range filters
    the grid's ticks. The index is never modified. If it does not have one row per file, or a scanned file's bounds
    differ from its index row, the index is unsafe for file pruning and all files are scanned.
    """
    step_micros(step_s)
    index_df = read_bounds_index(spark, index_file)
    bounds_df = bounds.exact_bounds_of_index(index_df).withColumnRenamed(
        "row_pos", "file_no"
    )
    grid = TickGrid.covering(bounds_df, step_s).within(from_s, to_s)
    file_names = sorted(usage_csv.list_part_files(spark, input_dir))
    index_rows = bounds_df.withColumn("hit", grid.is_hit()).collect()
    usage_df = usage_csv.read_matching_files(spark, input_dir)
    preaggregated_df = None
    if len(index_rows) == len(file_names):
        expected_bounds = {
            (file_names[row.file_no], row.st, row.et) for row in index_rows if row.hit
        }
        pruned_df = usage_df.filter(
            col("file_name").isin([name for name, *_ in expected_bounds])
        )
        preaggregated_df = materialize(
            series.preaggregate_usage(pruned_df, job_id, "file_name")
        )
        actual_bounds_df = (
            preaggregated_df.groupBy("file_name")
            .agg(*interval_bounds_aggs())
            .select("file_name", *bounds_in_seconds())
        )
        if set(map(tuple, actual_bounds_df.collect())) != expected_bounds:
            preaggregated_df = None
    if preaggregated_df is None:
        preaggregated_df = series.preaggregate_usage(usage_df, job_id, "file_name")
    path = Results(results_dir).series_file(grid.step, job_id)
    series_df = write_csv_file(
        series.build_resource_series(preaggregated_df, grid), path, ["time_stamp"]
    )
    file_counts_df = (
        bounds.files_at_ticks(bounds_df, grid).groupBy("time_stamp").count()
    )
    return series_df.join(file_counts_df, "time_stamp", "left").select(
        *SERIES_COLUMNS, zeroifnull("count").alias("n_files")
    )


def indexed_folder_series(
    spark: SparkSession,
    data_dir: str,
    *,
    index_file: str | None = None,
    step_s: int = defaults.OVERVIEW_STEP_S,
    job_id: int | None = None,
    from_s: int | None = None,
    to_s: int | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Build a series from raw files, using their two-column index to skip files that cover no tick."""
    step_micros(step_s)
    input_dir = resolve_input_folder(spark, data_dir)
    results = Results.at(spark, results_dir, f"{data_dir}/usage_lines")
    if index_file is None:
        save_name_ordered_index(
            spark, input_dir, index_file := results.bounds_file("by_name")
        )
    return series_from_indexed_folder(
        spark, input_dir, index_file, results.root, step_s, job_id, from_s, to_s
    )


INDEXED_FOLDER_SERIES_SQL = f"""
WITH records AS (FROM ({sql.PARSED_LINES}) WHERE {sql.IS_PART_FILE}),
    files AS (SELECT min(start_time) AS start_time, max(end_time) AS end_time FROM records GROUP BY file_name)
SELECT *, (SELECT count(*) FROM files WHERE {sql.IS_ACTIVE}) AS n_files
FROM ({sql.series_query(defaults.OVERVIEW_STEP_S, "records")})
"""


def profile_from_job_folder(
    spark: SparkSession, job_dir: str, results_dir: str, job_id: int, step_s: int
) -> DataFrame:
    """Write a job's per-file totals and profile using only its extract, which also determines the grid."""
    results = Results(results_dir)
    profile_file = results.profile_file(step_micros(step_s), job_id)
    extract_df = materialize(
        read_extract(spark, job_dir).withColumn("job_id", lit(job_id).cast("long"))
    )
    totals_df = materialize(jobs.totals(extract_df, ["file_name", "job_id"]))
    write_csv_folder(
        totals_df,
        results.job_folder(job_id, "totals"),
        escape_name("file_name"),
        totals_df.columns[1:],
        [],
    )
    profile_df = jobs.build_dense_profile(
        extract_df, TickGrid.covering(extract_df, step_s), job_id
    )
    return write_csv_file(profile_df, profile_file, ["time_stamp"])


def job_folder_to_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    job_dir: str | None = None,
    step_s: int = defaults.MEASUREMENT_STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Write a job's per-file totals and dense profile from its saved extract instead of the full trace."""
    if job_dir is None:
        extract_df = materialize(
            records.to_extract_format(
                records.filter_by_job(read_usage(spark, data_dir), job_id)
            )
        )
        write_csv_per_input_file(
            extract_df,
            job_dir := make_unique_folder_path(spark, "extract"),
            ["st", "task_index"],
        )
    results = Results.at(spark, results_dir, f"{data_dir}/extracts")
    return profile_from_job_folder(spark, job_dir, results.root, job_id, step_s)


JOB_FOLDER_TO_PROFILE_SQL = f"""
WITH own AS (FROM task_usage WHERE job_id = {defaults.JOB_ID})
SELECT {defaults.JOB_ID} AS job_id, {sql.TOTALS}, time_stamp
FROM ({sql.grid(defaults.MEASUREMENT_STEP_S, "own")}) LEFT JOIN own ON {sql.IS_ACTIVE} GROUP BY time_stamp
"""


def load_download(
    spark: SparkSession,
    input_dir: str,
    results_dir: str,
    name_pattern: str | None = None,
) -> DataFrame:
    """Ingest files whose names fully match a regex (standard part files by default) and return a per-file summary.

    Compression is inferred from the file extension. Records are written to the ``downloaded_usage`` table, the
    names of skipped files to ``files_left_out``, and each file's time bounds to ``bounds/downloaded.csv``.
    """
    results = Results(results_dir)
    pattern = name_pattern or PART_NAME_PATTERN
    write_versioned_table(
        usage_csv.files_left_out(spark, input_dir, pattern),
        results.table("files_left_out"),
    )
    usage_df = usage_csv.read_matching_files(spark, input_dir, pattern).select(
        *RECORD_COLUMNS, "file_name"
    )
    grouped_by_file = write_versioned_table(
        usage_df, results.table("downloaded_usage")
    ).groupBy("file_name")
    file_stats_df = grouped_by_file.agg(
        count_records(),
        count_distinct("job_id").alias("n_jobs"),
        *interval_bounds_aggs(),
    )
    summary_df = materialize(
        file_stats_df.select("file_name", "n_records", "n_jobs", *bounds_in_seconds())
    )
    sort_keys = [asc_nulls_last("st"), "file_name"]
    write_csv_file(
        summary_df,
        results.bounds_file("downloaded"),
        sort_keys,
        columns=["file_name", "st", "et"],
    )
    return summary_df


def load_compressed_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    name_pattern: str | None = "(?s).*",
    results_dir: str | None = None,
) -> DataFrame:
    """Load a download directory into a typed table, including compressed files and files with nonstandard names."""
    results = Results.at(spark, results_dir, f"{data_dir}/usage_lines")
    return load_download(
        spark,
        resolve_input_folder(spark, data_dir, as_download=True),
        results.root,
        name_pattern,
    )


LOAD_COMPRESSED_FOLDER_SQL = f"""
SELECT file_name || if(file_no % 2 = 0, '.gz', '') AS file_name, count(*) AS n_records,
    count(DISTINCT job_id) AS n_jobs, {sql.BOUNDS}
FROM ({sql.PARSED_LINES}) GROUP BY 1
"""
