"""Jobs that ingest and validate the raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tracetide.functions.names import FILES_PER_TRACE
from tracetide.functions.records import all_not_null
from tracetide.functions.time import step_micros
from tracetide.maintenance.usage_table import UsageTable
from tracetide.operators import bounds, quality, series
from tracetide.operators.grid import TickGrid
from tracetide.plans import defaults, sql
from tracetide.schema import RECORD_COLUMNS
from tracetide.sources import usage_csv
from tracetide.sources.results import Results
from tracetide.sources.sinks import write_csv_file, write_versioned_table
from tracetide.sources.tables import resolve_input_folder, read_usage_lines
from tracetide.sources.workspace import make_unique_folder_path, materialize


def series_from_folder(
    spark: SparkSession,
    input_dir: str,
    results_dir: str,
    step_s: int,
    job_id: int | None = None,
) -> DataFrame:
    """Run the main pipeline: read a folder of raw files, then write the bounds index and the time series.

    The series covers one job if ``job_id`` is given, otherwise the whole cluster. CSV parsing dominates the cost,
    so the folder is read once and the pre-aggregated records are materialized for both outputs.
    """
    results = Results(results_dir)
    series_file = results.series_file(step_micros(step_s), job_id)
    records = materialize(
        series.preaggregate_usage(usage_csv.read_part_files(spark, input_dir), job_id)
    )
    index = write_csv_file(
        bounds.bounds_index(bounds.file_bounds(records)),
        results.bounds_file(),
        ["row_pos"],
    )
    grid = TickGrid.covering(bounds.bounds_of_index(index), step_s)
    return write_csv_file(
        series.build_resource_series(records, grid), series_file, ["time_stamp"]
    )


def csv_folder_to_series(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.STEP_S,
    job_id: int | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Build and write the bounds index and the time series from the raw input files."""
    step_micros(step_s)
    results = Results.at(spark, results_dir, f"{data_dir}/usage_lines")
    return series_from_folder(
        spark, resolve_input_folder(spark, data_dir), results.root, step_s, job_id
    )


CSV_FOLDER_TO_SERIES_SQL = f"""
WITH records AS (FROM ({sql.PARSED_LINES}) WHERE {sql.IS_PART_FILE}) {sql.series_query(defaults.STEP_S, "records")}
"""


def scan_usage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the input folder as usage records, adding the source file name and number."""
    return usage_csv.read_usage_folder(spark, resolve_input_folder(spark, data_dir))


SCAN_USAGE_CSV_SQL = f"SELECT {sql.format_each('{0}', RECORD_COLUMNS)}, file_name, file_no FROM ({sql.PARSED_LINES})"


def scan_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the files that match the part file naming pattern. These form the trace used by all other jobs."""
    return usage_csv.read_part_files(spark, resolve_input_folder(spark, data_dir))


SCAN_PARTS_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM ({SCAN_USAGE_CSV_SQL}) WHERE {sql.IS_PART_FILE}"
)


def input_folder_inventory(
    spark: SparkSession, data_dir: str, *, n_files: int = FILES_PER_TRACE
) -> DataFrame:
    """Report which input files are present, missing or unexpected (``stray``), as a check before a run."""
    return quality.build_folder_inventory(read_usage_lines(spark, data_dir), n_files)


INPUT_FOLDER_INVENTORY_SQL = """
SELECT file_name, file_no,
    CASE WHEN file_no IS NULL THEN 'stray' WHEN count(line) > 0 THEN 'present' ELSE 'missing' END AS status,
    count(line) AS n_lines, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes
FROM (SELECT printf('part-%05d-of-00500.csv', no) AS file_name, no::INT AS file_no FROM range(500) files(no))
FULL JOIN usage_lines USING (file_name)
GROUP BY file_name, file_no
"""


def validate_usage_lines(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Write valid input lines to a typed table, quarantine invalid ones and return their rejection reasons.

    Both outputs are written in a single pass, as the partitions ``verdict=accepted`` and ``verdict=quarantined``.
    Only quarantined rows retain the raw line.
    """
    is_rejected = all_not_null("reason")
    validated_lines = usage_csv.parse_lines(
        read_usage_lines(spark, data_dir)
    ).withColumns(
        {
            "line": when(is_rejected, col("line")),
            "verdict": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    saved_lines = write_versioned_table(
        validated_lines,
        Results.at(spark, results_dir, data_dir).table("checked_lines"),
        ["verdict"],
    )
    return saved_lines.filter(col("verdict") == "quarantined").select(
        "line_id", "file_name", "reason"
    )


VALIDATE_USAGE_LINES_SQL = f"SELECT line_id, file_name, reason FROM ({sql.VALIDATED_LINES}) WHERE reason IS NOT NULL"


def load_usage_table(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_below: int = 300,
    second_load_from: int = 250,
    state_dir: str | None = None,
) -> DataFrame:
    """Load input files into a day-partitioned table in two batches that may overlap, and return a daily summary."""
    input_dir = resolve_input_folder(spark, data_dir)
    table = UsageTable(
        spark, state_dir or make_unique_folder_path(spark, "usage_table")
    )
    table.load(input_dir, below=first_load_below)
    table.load(input_dir, first=second_load_from)
    return table.daily_summary()


LOAD_USAGE_TABLE_SQL = f"""
SELECT {sql.period_no("start_time", 86_400)} AS day_no, count(*) AS n_records, count(DISTINCT file_name) AS n_files,
    count(DISTINCT job_id) AS n_jobs, sum({sql.finite_or_null("mean_cpu_usage")}) AS cpu_sum
FROM ({sql.PARSED_LINES}) WHERE {sql.IS_PART_FILE} GROUP BY day_no
"""
