"""Jobs that compute the time bounds of the trace and its input files."""

from pyspark.sql import DataFrame, SparkSession

from tracetide.functions import names, time
from tracetide.functions.records import bounds_in_seconds, all_not_null
from tracetide.operators import bounds
from tracetide.operators.grid import TickGrid, compute_horizon, compute_time_extent
from tracetide.plans import defaults, sql
from tracetide.schema import TIME_COLUMNS
from tracetide.sources.results import Results
from tracetide.sources.saved_results import read_bounds_index
from tracetide.sources.sinks import write_csv_file
from tracetide.sources.tables import read_usage
from tracetide.sources.workspace import materialize

_FILE_BOUNDS_SQL = f"SELECT file_no, {sql.BOUNDS} FROM task_usage GROUP BY file_no"


def sort_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort input files by earliest start time. Late records can make this differ from file number order."""
    return bounds.bounds_index(bounds.file_bounds(read_usage(spark, data_dir))).orderBy(
        "row_pos"
    )


SORT_BOUNDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY st NULLS LAST, file_no) - 1 AS row_pos FROM ({_FILE_BOUNDS_SQL})
"""


def part_time_bounds(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Build and write the bounds index: the earliest start and latest end of each input file, sorted by start."""
    path = Results.at(spark, results_dir, data_dir).bounds_file()
    return write_csv_file(sort_bounds(spark, data_dir), path, ["row_pos"])


PART_TIME_BOUNDS_SQL = SORT_BOUNDS_SQL


def job_time_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    job_id: int = defaults.JOB_ID,
    results_dir: str | None = None,
) -> DataFrame:
    """Compute and write one job's start and end times within each input file."""
    path = Results.at(spark, results_dir, data_dir).bounds_file(job_id)
    return write_csv_file(
        bounds.in_seconds(bounds.job_bounds(read_usage(spark, data_dir), job_id)),
        path,
        ["file_no"],
    )


JOB_TIME_BOUNDS_SQL = f"""
SELECT file_no, {sql.BOUNDS}
FROM (SELECT DISTINCT file_no FROM task_usage)
LEFT JOIN (FROM task_usage WHERE job_id = {defaults.JOB_ID}) USING (file_no)
GROUP BY file_no
"""


def scan_bounds_index(
    spark: SparkSession,
    data_dir: str,
    *,
    index_file: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Read a two-column bounds index, adding row positions and bounds in microseconds.

    If ``index_file`` is not given, build and write the index from the trace first.
    """
    if index_file is None:
        index_file = Results.at(spark, results_dir, data_dir).bounds_file("two_columns")
        non_null_bounds = bounds.file_bounds(read_usage(spark, data_dir)).filter(
            all_not_null(*TIME_COLUMNS)
        )
        write_csv_file(
            non_null_bounds.select(*bounds_in_seconds()), index_file, ["st", "et"]
        )
    return read_bounds_index(spark, index_file)


SCAN_BOUNDS_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY st, et) - 1 AS row_pos, st, et,
    trunc(st)::BIGINT * 1000000 AS start_us, trunc(et)::BIGINT * 1000000 AS end_us
FROM ({_FILE_BOUNDS_SQL}) WHERE st IS NOT NULL AND et IS NOT NULL
"""


def part_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each input file's time range overlaps or touches the next file's, or leaves a gap."""
    return bounds.overlaps(bounds.file_bounds(read_usage(spark, data_dir)))


PART_OVERLAP_SQL = f"""
SELECT *, lead(st) OVER (ORDER BY st NULLS LAST, file_no) AS next_st, next_st <= et AS overlaps_next
FROM ({_FILE_BOUNDS_SQL})
"""


def part_file_name(
    spark: SparkSession, data_dir: str, *, n_files: int = names.FILES_PER_TRACE
) -> DataFrame:
    """Return the number and name of each input file that contains records."""
    file_numbers = read_usage(spark, data_dir).select("file_no").distinct()
    return file_numbers.withColumn(
        "file_name", names.format_part_file_name("file_no", n_files)
    )


PART_FILE_NAME_SQL = "SELECT DISTINCT file_no, printf('part-%05d-of-00500.csv', file_no) AS file_name FROM task_usage"


def join_ticks_to_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    step_s: int = defaults.FINE_STEP_S,
    n_files: int = names.FILES_PER_TRACE,
) -> DataFrame:
    """Join each tick to the input files whose time bounds contain it."""
    file_bounds = materialize(bounds.file_bounds(read_usage(spark, data_dir)))
    tick_files = bounds.files_at_ticks(
        file_bounds, TickGrid.covering(file_bounds, step_s)
    )
    return tick_files.withColumn(
        "file_name", names.format_part_file_name("file_no", n_files)
    )


JOIN_TICKS_TO_PARTS_SQL = f"""
SELECT time_stamp, file_no, printf('part-%05d-of-00500.csv', file_no) AS file_name
FROM ({sql.grid(defaults.FINE_STEP_S)})
JOIN (SELECT file_no, min(start_time) AS start_time, max(end_time) AS end_time FROM task_usage GROUP BY file_no)
    ON {sql.IS_ACTIVE}
"""


def agg_time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start and the latest end of the whole trace, in seconds."""
    return compute_time_extent(read_usage(spark, data_dir))


AGG_TIME_EXTENT_SQL = f"SELECT {sql.BOUNDS} FROM task_usage"


def agg_horizon(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Return the time extent of the whole trace and a summary of the tick grid derived from it."""
    return compute_horizon(read_usage(spark, data_dir), step_s)


AGG_HORIZON_SQL = f"""
SELECT {sql.BOUNDS}, {sql.HORIZON}, (SELECT count(*) FROM ({sql.grid(defaults.STEP_S)})) AS n_ticks FROM task_usage
"""


def tick_grid(
    spark: SparkSession, data_dir: str, *, step_s: int = defaults.STEP_S
) -> DataFrame:
    """Return the ticks shared by all of the trace's time series at the given step size."""
    return TickGrid.covering(read_usage(spark, data_dir), step_s).ticks(spark)


TICK_GRID_SQL = sql.grid(defaults.STEP_S)


def micros_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's start and end times in both microseconds and fractional seconds."""
    return read_usage(spark, data_dir).select(*TIME_COLUMNS, *bounds_in_seconds())


MICROS_TO_SECONDS_SQL = "SELECT start_time, end_time, start_time / 1e6 AS st, end_time / 1e6 AS et FROM task_usage"


def seconds_to_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add microsecond bounds to the bounds index, truncated to whole seconds as in the tick grid."""
    micros_columns = {
        "start_us": time.seconds_to_micros("st"),
        "end_us": time.seconds_to_micros("et"),
    }
    return sort_bounds(spark, data_dir).withColumns(micros_columns)


SECONDS_TO_MICROS_SQL = f"""
SELECT *, trunc(st)::BIGINT * 1000000 AS start_us, trunc(et)::BIGINT * 1000000 AS end_us FROM ({SORT_BOUNDS_SQL})
"""
