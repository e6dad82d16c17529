"""Jobs that incrementally maintain stored tables.

Each job stores its tables under ``state_dir`` and can be rerun on the same directory after an interruption or when
new data arrives. Tables that store the records themselves ingest new input files, but raise ``ChangedInputError``
for modified ones. Without ``state_dir``, a job starts from empty state in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracetide.maintenance.corrected_trace import CorrectedTrace
from tracetide.maintenance.job_catalog import JobCatalog
from tracetide.maintenance.saved_series import RefreshableSeries, StagedSeries
from tracetide.operators import resends
from tracetide.plans import defaults, sql
from tracetide.schema import RECORD_COLUMNS, RECORD_KEY
from tracetide.sources.sinks import write_csv_file
from tracetide.sources.tables import read_table, read_usage
from tracetide.sources.workspace import make_unique_folder_path

_MERGE_CTES = """latest AS (
    SELECT * EXCLUDE (resend_id) FROM usage_resends
    WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id, task_index, machine_id, start_time ORDER BY delivery_no DESC, resend_id DESC
    ) = 1
), merged AS (
    SELECT *, EXISTS (
        FROM latest WHERE latest.job_id = old.job_id AND latest.task_index = old.task_index
            AND latest.start_time = old.start_time AND latest.machine_id IS NOT DISTINCT FROM old.machine_id
    ) AS replaced
    FROM task_usage old
    UNION ALL BY NAME SELECT *, false AS replaced FROM latest
)"""


def resend_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge: count each delivery's resent records by outcome, without writing anything."""
    return resends.count_merge_outcomes(
        read_usage(spark, data_dir), read_table(spark, data_dir, "usage_resends")
    )


_NULL_SAFE_EQUALS_TEMPLATE = "old.{0} IS NOT DISTINCT FROM new.{0}"
_COUNT_OUTCOME_TEMPLATE = "count(*) FILTER (outcome = '{0}') AS n_{0}"
_OUTCOMES = ("rejected", "outdated", "added", "corrected", "unchanged")
RESEND_OUTCOMES_SQL = f"""
SELECT delivery_no, count(*) AS n_resends, {sql.format_each(_COUNT_OUTCOME_TEMPLATE, _OUTCOMES)}
FROM (
    SELECT delivery_no, CASE
        WHEN job_id IS NULL OR task_index IS NULL OR start_time IS NULL THEN 'rejected'
        WHEN row_number() OVER (
            PARTITION BY job_id, task_index, machine_id, start_time ORDER BY delivery_no DESC, resend_id DESC
        ) > 1 THEN 'outdated'
        WHEN EXISTS (FROM task_usage old WHERE {sql.format_each(_NULL_SAFE_EQUALS_TEMPLATE, RECORD_COLUMNS, " AND ")}) THEN 'unchanged'
        WHEN EXISTS (FROM task_usage old WHERE {sql.format_each(_NULL_SAFE_EQUALS_TEMPLATE, RECORD_KEY, " AND ")}) THEN 'corrected'
        ELSE 'added' END AS outcome
    FROM usage_resends new
) GROUP BY delivery_no
"""


def upsert_resent_records(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Store the trace, upsert corrected and late-arriving records into it, and return the merged records."""
    trace = CorrectedTrace(
        spark, state_dir or make_unique_folder_path(spark, "corrected_trace")
    )
    trace.load(read_usage(spark, data_dir))
    trace.merge(read_table(spark, data_dir, "usage_resends"))
    return trace.read()


UPSERT_RESENT_RECORDS_SQL = (
    f"WITH {_MERGE_CTES} SELECT * EXCLUDE (replaced) FROM merged WHERE NOT replaced"
)


def refresh_series_after_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.STEP_S,
    state_dir: str | None = None,
) -> DataFrame:
    """Write the cluster series, then refresh only the ticks affected by corrected and late-arriving records."""
    usage_df = read_usage(spark, data_dir)
    series = RefreshableSeries(
        spark, state_dir or make_unique_folder_path(spark, "refreshable_series")
    )
    series.build(usage_df, step_s)
    series.refresh(usage_df, read_table(spark, data_dir, "usage_resends"))
    return series.read()


REFRESH_SERIES_AFTER_RESENDS_SQL = f"""
WITH {_MERGE_CTES}
SELECT {sql.format_each("sum({0}) FILTER (NOT replaced) AS {0}")}, time_stamp,
    count(*) FILTER (replaced OR delivery_no IS NOT NULL) > 0 AS touched
FROM ({sql.grid(defaults.STEP_S)}) LEFT JOIN merged ON {sql.IS_ACTIVE} GROUP BY time_stamp
"""


def resume_cluster_series(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.MEASUREMENT_STEP_S,
    files_per_stage: int = 100,
    stop_after: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Compute the cluster series in checkpointed stages: run ``stop_after`` stages, resume, and write the result."""
    usage_df = read_usage(spark, data_dir)
    checkpoint_dir = state_dir or make_unique_folder_path(spark, "staged_series")
    StagedSeries(spark, checkpoint_dir, step_s, files_per_stage).run(
        usage_df, max_stages=stop_after
    )
    resumed_series = StagedSeries(spark, checkpoint_dir, step_s, files_per_stage)
    resumed_series.run(usage_df)
    return write_csv_file(
        resumed_series.read(), f"{checkpoint_dir}/series.csv", ["time_stamp"]
    )


RESUME_CLUSTER_SERIES_SQL = f"""
SELECT {sql.SUMS}, time_stamp, count(start_time) AS n_records
FROM ({sql.grid(defaults.MEASUREMENT_STEP_S)}) LEFT JOIN task_usage ON {sql.IS_ACTIVE} GROUP BY time_stamp
"""


def merge_job_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new_file: int = 400,
    state_dir: str | None = None,
) -> DataFrame:
    """Build the job catalog from the old files, merge in the new files, and return each job with its merge status."""
    usage_df = read_usage(spark, data_dir)
    is_new = col("file_no") >= first_new_file
    catalog = JobCatalog(
        spark, state_dir or make_unique_folder_path(spark, "job_catalog")
    )
    catalog.merge(usage_df.filter(~is_new))
    n_previous_merges = catalog.n_merges
    catalog.merge(usage_df.filter(is_new))
    return catalog.read(since=n_previous_merges)


MERGE_JOB_CATALOG_SQL = f"""
SELECT job_id, count(*) AS n_records, min(start_time) AS first_start, max(end_time) AS last_end, {sql.RUNNING_DAYS},
    CASE WHEN min(file_no) >= 400 THEN 'inserted' WHEN max(file_no) >= 400 THEN 'updated' ELSE 'unchanged' END
        AS status
FROM task_usage GROUP BY job_id
"""
