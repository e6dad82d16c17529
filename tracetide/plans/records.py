"""Jobs that filter, sort, deduplicate or sample usage records."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.functions.records import count_records
from tracetide.functions.time import SECOND
from tracetide.operators import records
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.plans import defaults, sql
from tracetide.schema import INTEGER_COLUMNS, METRICS, SERIES_METRICS, TASK_KEY
from tracetide.session import create_child_session
from tracetide.sources.results import Results
from tracetide.sources.sinks import write_versioned_table
from tracetide.sources.tables import read_usage

_INSTANT_US = defaults.INSTANT_S * SECOND
_SUMS_SQL = ", ".join(f"sum({name}) AS {name}" for name in SERIES_METRICS)

RESOURCES_AT_INSTANT = f"""
WITH active AS (SELECT * FROM usage WHERE start_time <= :instant AND end_time > :instant)
SELECT 'all' AS scope, {_SUMS_SQL}, CAST(:instant AS BIGINT) AS time_stamp FROM active
UNION ALL
SELECT 'job', {_SUMS_SQL}, CAST(:instant AS BIGINT) FROM active WHERE job_id = :job_id
"""


def project_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the extract format, with times in seconds."""
    return records.to_extract_format(read_usage(spark, data_dir))


PROJECT_USAGE_SQL = """
SELECT file_no, start_time / 1e6 AS st, end_time / 1e6 AS et, * EXCLUDE (file_no, start_time, end_time)
FROM task_usage
"""


def sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all records by input file and start time, and rank each record within its file."""
    return records.sort_by_file_and_start(read_usage(spark, data_dir))


SORT_RECORDS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY file_no ORDER BY st NULLS FIRST) AS start_rank FROM ({PROJECT_USAGE_SQL})
"""


def filter_job(
    spark: SparkSession, data_dir: str, *, job_id: int = defaults.JOB_ID
) -> DataFrame:
    """Return the records of one job."""
    return records.filter_by_job(read_usage(spark, data_dir), job_id)


FILTER_JOB_SQL = f"SELECT * FROM task_usage WHERE job_id = {defaults.JOB_ID}"


def filter_active_at(
    spark: SparkSession, data_dir: str, *, instant_s: int = defaults.INSTANT_S
) -> DataFrame:
    """Return a point-in-time snapshot of the cluster: all records active at ``instant_s``."""
    return records.filter_by_instant(read_usage(spark, data_dir), instant_s * SECOND)


FILTER_ACTIVE_AT_SQL = f"SELECT * FROM task_usage WHERE start_time <= {_INSTANT_US} AND {_INSTANT_US} < end_time"


def filter_job_active_at(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    instant_s: int = defaults.INSTANT_S,
) -> DataFrame:
    """Return a point-in-time snapshot of one job: its records active at ``instant_s``."""
    return records.filter_by_job(
        filter_active_at(spark, data_dir, instant_s=instant_s), job_id
    )


FILTER_JOB_ACTIVE_AT_SQL = f"{FILTER_ACTIVE_AT_SQL} AND job_id = {defaults.JOB_ID}"


def agg_resource_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five series metrics over all records, regardless of their timestamps."""
    return records.sum_resources(read_usage(spark, data_dir))


AGG_RESOURCE_SUMS_SQL = f"SELECT {sql.SUMS} FROM task_usage"


def tag_time_stamp(
    spark: SparkSession, data_dir: str, *, instant_s: int = defaults.INSTANT_S
) -> DataFrame:
    """Compute a single row of the cluster series at an arbitrary timestamp."""
    snapshot_df = filter_active_at(spark, data_dir, instant_s=instant_s)
    return records.with_time_stamp(
        records.sum_resources(snapshot_df), instant_s * SECOND
    )


TAG_TIME_STAMP_SQL = (
    f"SELECT {sql.SUMS}, {_INSTANT_US} AS time_stamp FROM ({FILTER_ACTIVE_AT_SQL})"
)


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = RESOURCES_AT_INSTANT,
    view_name: str = "usage",
    instant_s: int = defaults.INSTANT_S,
    job_id: int = defaults.JOB_ID,
) -> DataFrame:
    """Run a SQL query on the trace. It may use the parameters ``:instant`` (in microseconds) and ``:job_id``.

    The view is registered in a separate session, so concurrent calls cannot overwrite each other's views.
    """
    usage_df = read_usage(create_child_session(spark, {}), data_dir)
    return records.run_sql(
        usage_df, view_name, text, instant=instant_s * SECOND, job_id=job_id
    )


SQL_OVER_VIEW_SQL = f"""
SELECT 'all' AS scope, * FROM ({TAG_TIME_STAMP_SQL})
UNION ALL SELECT 'job', {sql.SUMS}, {_INSTANT_US} FROM ({FILTER_JOB_ACTIVE_AT_SQL})
"""


def join_ticks_to_records(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Resample the trace at task level by exploding each record into one row per tick it covers."""
    usage_df = read_usage(spark, data_dir)
    return explode_to_ticks(
        usage_df.select(*INTEGER_COLUMNS, *SERIES_METRICS),
        TickGrid.covering(usage_df, step_s),
    )


JOIN_TICKS_TO_RECORDS_SQL = f"""
SELECT {sql.format_each("{0}", INTEGER_COLUMNS + SERIES_METRICS)}, time_stamp
FROM ({sql.grid(defaults.STEP_S)}) JOIN task_usage ON {sql.IS_ACTIVE}
"""


def dedup_usage_records(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated trace with one record per measurement, so duplicates do not inflate the sums."""
    path = Results.at(spark, results_dir, data_dir).table("deduplicated_usage")
    return write_versioned_table(records.deduplicate(read_usage(spark, data_dir)), path)


DEDUP_USAGE_RECORDS_SQL = f"""
SELECT *, count(*) OVER same_key AS n_copies,
    count(DISTINCT (end_time, {sql.format_each("{0}", METRICS)})) OVER same_key AS n_versions
FROM task_usage
WINDOW same_key AS (PARTITION BY job_id, task_index, machine_id, start_time)
QUALIFY row_number() OVER (
    same_key ORDER BY {sql.format_each("{0} DESC NULLS LAST", ("file_no", "end_time", *METRICS))}
) = 1
"""


def sample_whole_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 0,
    results_dir: str | None = None,
) -> DataFrame:
    """Write a deterministic sample of tasks with all their records, and return the record count per sampled task.

    The sample uses the data directory layout, so it can serve as input to any other job.
    """
    path = Results.at(spark, results_dir, data_dir).table("sample/task_usage.parquet")
    sample_df = write_versioned_table(
        records.sample_tasks(read_usage(spark, data_dir), fraction, seed), path
    )
    return sample_df.groupBy(*TASK_KEY).agg(count_records())


TASK_SIZES_SQL = """
SELECT job_id, task_index, count(*) AS n_records FROM task_usage
WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY ALL
"""
