"""Spark jobs that extract, aggregate and catalog the cluster jobs in the trace."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.operators import jobs, records
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.plans.records import SORT_RECORDS_SQL
from tracetide.sources.results import Results
from tracetide.sources.saved_results import read_csv_per_input_file
from tracetide.sources.sinks import (
    write_csv_file,
    write_csv_per_input_file,
    write_versioned_table,
)
from tracetide.sources.tables import read_usage
from tracetide.sources.workspace import materialize


def job_usage_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    results_dir: str | None = None,
) -> DataFrame:
    """Write one job's records to one time-ordered CSV per input file, and return them with their per-file rank."""
    job_records = materialize(
        records.filter_by_job(read_usage(spark, data_dir), job_id)
    )
    output_dir = Results.at(spark, results_dir, data_dir).job_folder(job_id, "extracts")
    write_csv_per_input_file(
        records.to_extract_format(job_records), output_dir, ["st", "task_index"]
    )
    return records.to_extract_format(records.with_start_rank(job_records), "start_rank")


JOB_USAGE_EXTRACT_SQL = f"{SORT_RECORDS_SQL} WHERE job_id = {defaults.JOB_ID}"


def job_usage_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    results_dir: str | None = None,
) -> DataFrame:
    """Aggregate one job's records by input file and write one CSV of totals per file."""
    job_records = records.filter_by_job(read_usage(spark, data_dir), job_id)
    totals = materialize(jobs.totals(job_records, ["file_no", "job_id"]))
    output_dir = Results.at(spark, results_dir, data_dir).job_folder(job_id, "totals")
    write_csv_per_input_file(totals, output_dir, ["job_id"])
    return totals


JOB_USAGE_TOTALS_SQL = f"""
SELECT file_no, job_id, {sql.TOTALS} FROM task_usage WHERE job_id = {defaults.JOB_ID} GROUP BY ALL
"""


def job_profile_series(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    step_s: int = defaults.MEASUREMENT_STEP_S,
    results_dir: str | None = None,
) -> DataFrame:
    """Build and write one job's full profile: record counts and all 15 metric sums at each tick where it is active."""
    usage = read_usage(spark, data_dir)
    grid = TickGrid.covering(usage, step_s)
    path = Results.at(spark, results_dir, data_dir).profile_file(grid.step, job_id)
    return write_csv_file(
        jobs.profiles(records.filter_by_job(usage, job_id), grid), path, ["time_stamp"]
    )


JOB_PROFILE_SERIES_SQL = f"""
SELECT job_id, {sql.TOTALS}, time_stamp
FROM ({sql.grid(defaults.MEASUREMENT_STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE}
WHERE job_id = {defaults.JOB_ID} GROUP BY ALL
"""


def job_catalog(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Build and write the job catalog, with each job's record count and duration in days."""
    path = Results.at(spark, results_dir, data_dir).table("job_catalog")
    return write_versioned_table(jobs.catalog(read_usage(spark, data_dir)), path)


JOB_CATALOG_SQL = f"SELECT job_id, count(*) AS n_records, {sql.RUNNING_DAYS} FROM task_usage GROUP BY job_id"


def agg_running_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each job's earliest start and latest end."""
    return jobs.catalog(read_usage(spark, data_dir)).drop("n_records")


AGG_RUNNING_DAYS_SQL = (
    f"SELECT job_id, {sql.RUNNING_DAYS} FROM task_usage GROUP BY job_id"
)


def agg_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole trace by job, returning two counts and the sum of each metric."""
    return jobs.totals(read_usage(spark, data_dir))


AGG_BY_JOB_SQL = f"SELECT job_id, {sql.TOTALS} FROM task_usage GROUP BY job_id"


def agg_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by input file and job, to show which files contain each job."""
    return jobs.count_job_records_per_file(read_usage(spark, data_dir))


AGG_JOB_COUNTS_SQL = (
    "SELECT file_no, job_id, count(*) AS n_records FROM task_usage GROUP BY ALL"
)


def sink_per_part_csv(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Write one CSV of per-job record counts for each input file, sorted by job ID, and read the output back."""
    output_dir = Results.at(spark, results_dir, data_dir).table("file_contents")
    write_csv_per_input_file(
        materialize(agg_job_counts(spark, data_dir)), output_dir, ["job_id"]
    )
    return materialize(
        read_csv_per_input_file(
            spark, output_dir, "job_id bigint, n_records bigint"
        ).drop("file_name")
    )


SINK_PER_PART_CSV_SQL = AGG_JOB_COUNTS_SQL


def union_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct job IDs across all input files."""
    return jobs.get_distinct_job_ids(read_usage(spark, data_dir))


UNION_JOB_IDS_SQL = "SELECT DISTINCT job_id FROM task_usage"
