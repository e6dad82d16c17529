"""Jobs that repair saved series files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracetide.functions.names import escape_path
from tracetide.operators.repair import build_damage_report, fill_gaps, regularize_series
from tracetide.plans import sql
from tracetide.schema import SERIES_COLUMNS, SERIES_METRICS
from tracetide.sources.results import Results
from tracetide.sources.saved_results import parse_series_lines
from tracetide.sources.sinks import write_csv_folder
from tracetide.sources.tables import read_series_lines
from tracetide.sources.workspace import materialize


def repair_series(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Replace NaN with null, sum duplicate ticks and add missing ones; write each series sorted, with ``time_s``."""
    repaired_df = materialize(
        regularize_series(parse_series_lines(read_series_lines(spark, data_dir))).drop(
            "step"
        )
    )
    output_dir = Results.at(spark, results_dir, data_dir).repaired_folder()
    write_csv_folder(
        repaired_df,
        output_dir,
        escape_path("file_path"),
        [*SERIES_COLUMNS, "time_s"],
        ["time_stamp"],
    )
    return repaired_df


_READINGS_SQL = ", ".join(
    f"{sql.finite_or_null(f'numbers[{pos}]')} AS {name}"
    for pos, name in enumerate(SERIES_METRICS, 1)
)
_SERIES_CTES = rf"""lines AS (
    SELECT file_path, try_cast(regexp_extract(file_path, '^resources/[^/]+/(\d+)_ms\.csv$', 1) AS BIGINT) AS step,
        [CASE WHEN regexp_full_match(field, ' *{sql.NUMBER_PATTERN} *') THEN try_cast(field AS DOUBLE) END
         FOR field IN string_split(line, ',')] AS numbers
    FROM series_lines
), present AS (
    SELECT file_path, step, {_READINGS_SQL}, try_cast(numbers[6] AS BIGINT) AS time_stamp
    FROM lines WHERE step > 0 AND len(numbers) = 6 AND numbers[6] = floor(numbers[6]) AND time_stamp IS NOT NULL
), expected AS (
    SELECT file_path, unnest(generate_series(min(time_stamp), max(time_stamp), step)) AS time_stamp, true AS on_grid
    FROM present GROUP BY file_path, step
)"""
REPAIR_SERIES_SQL = f"""
WITH {_SERIES_CTES}
SELECT file_path, {sql.SUMS}, time_stamp, time_stamp / 1e6 AS time_s
FROM expected FULL JOIN present USING (file_path, time_stamp) GROUP BY file_path, time_stamp
"""


def series_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a repair: count invalid lines and duplicate, missing and off-grid ticks in each series file."""
    lines_df = read_series_lines(spark, data_dir)
    return build_damage_report(lines_df, parse_series_lines(lines_df))


SERIES_DAMAGE_REPORT_SQL = f"""
WITH {_SERIES_CTES}, ticks AS (
    SELECT file_path, time_stamp, on_grid, count(step) AS n_rows
    FROM expected FULL JOIN present USING (file_path, time_stamp) GROUP BY ALL
)
SELECT file_path, n_lines, (n_lines - coalesce(sum(n_rows), 0))::BIGINT AS n_dropped_lines,
    count(*) FILTER (n_rows > 0) AS n_ticks, count(*) FILTER (n_rows > 1) AS n_split_ticks,
    count(*) FILTER (n_rows = 0) AS n_missing_ticks, count(time_stamp) - count(on_grid) AS n_off_grid_ticks
FROM (SELECT file_path, count(*) AS n_lines FROM series_lines GROUP BY ALL) LEFT JOIN ticks USING (file_path)
GROUP BY file_path, n_lines
"""


def fill_series_gaps(
    spark: SparkSession, data_dir: str, *, policies: Sequence[str] = ("zero", "forward")
) -> DataFrame:
    """Repair saved series and impute missing values with zero fill or forward fill."""
    return fill_gaps(
        regularize_series(parse_series_lines(read_series_lines(spark, data_dir))),
        policies,
    )


FILL_SERIES_GAPS_SQL = f"""
WITH repaired AS ({REPAIR_SERIES_SQL})
SELECT file_path, 'zero' AS policy, {sql.format_each("coalesce({0}, 0) AS {0}")}, time_stamp FROM repaired
UNION ALL
SELECT file_path, 'forward', {sql.format_each("last_value({0} IGNORE NULLS) OVER so_far")}, time_stamp FROM repaired
WINDOW so_far AS (PARTITION BY file_path ORDER BY time_stamp)
"""
