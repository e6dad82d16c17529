"""Shared SQL fragments for the ``*_SQL`` reference queries defined next to the jobs.

A constant named after a job is the DuckDB query for that job's output with default parameters; other constants
cover only the part that SQL can express. The queries favor clarity over performance, using non-equi joins and
unpartitioned windows. Spark never runs them: the tests use them to compute the jobs' expected results.
"""

from collections.abc import Iterable

from tracetide.schema import INTEGER_COLUMNS, METRICS, RECORD_COLUMNS, SERIES_METRICS


def format_each(
    template: str, names: Iterable[str] = SERIES_METRICS, separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def grid(step_s: int | str, source: str = "task_usage") -> str:
    """Build a query for the tick grid covering the records in ``source``."""
    return f"""SELECT unnest(range(t0, t1, {step_s}::BIGINT * 1000000)) AS time_stamp
        FROM (SELECT {HORIZON} FROM {source})"""


def series_query(
    step_s: int | str, source: str = "task_usage", condition: str = "true"
) -> str:
    """Build a query for the series of records matching ``condition``, on the grid of the unfiltered ``source``."""
    return f"""SELECT {SUMS}, time_stamp
        FROM ({grid(step_s, source)}) LEFT JOIN (FROM {source} WHERE {condition}) ON {IS_ACTIVE} GROUP BY time_stamp"""


def loads_query(step_s: int, group_key: str | None = None) -> str:
    """Build a query for the CPU load at each tick, either cluster-wide or per job or machine."""
    return f"""SELECT {f'{group_key},' if group_key else ''} time_stamp, sum(mean_cpu_usage) AS cpu_load
        FROM ({grid(step_s)}) JOIN task_usage ON {IS_ACTIVE}
        WHERE isfinite(mean_cpu_usage) AND {group_key or 'time_stamp'} IS NOT NULL GROUP BY ALL"""


def islands_query(keys: str, gap: int = 0) -> str:
    """Build a gaps-and-islands query: per key, records at most ``gap`` apart share an ``island`` number."""
    return f"""SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY start_time) AS island FROM (
        SELECT *, coalesce(start_time > {gap} + max(end_time) OVER (
            PARTITION BY {keys} ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true)::INT AS opens
        FROM task_usage WHERE start_time < end_time AND {format_each("{0} IS NOT NULL", keys.split(","), " AND ")})"""


def segments_query(keys: str) -> str:
    """Build a query for the segments between each key's consecutive interval endpoints, with overlap ``depth``."""
    return f"""WITH records AS (
            FROM task_usage WHERE start_time < end_time AND {format_each("{0} IS NOT NULL", keys.split(","), " AND ")}
        ), edges AS (
            SELECT {keys}, start_time AS instant, 1 AS change FROM records
            UNION ALL SELECT {keys}, end_time, -1 FROM records
        )
        SELECT {keys}, instant, lead(instant) OVER w - instant AS length, sum(sum(change)) OVER w AS depth
        FROM edges GROUP BY {keys}, instant WINDOW w AS (PARTITION BY {keys} ORDER BY instant)"""


def finite_or_null(expr: str) -> str:
    """Build an expression that casts finite values to double and returns null otherwise."""
    return f"CASE WHEN isfinite({expr}) THEN {expr}::DOUBLE END"


def period_no(timestamp_expr: str, period_s: int) -> str:
    """Build an expression for the index of the period containing a timestamp."""
    return f"floor(({timestamp_expr}) / {period_s}e6)::BIGINT"


HORIZON = "min(start_time) // 1000000 * 1000000 AS t0, max(end_time) // 1000000 * 1000000 AS t1"
IS_ACTIVE = "start_time <= time_stamp AND time_stamp < end_time"
BOUNDS = "min(start_time) / 1e6 AS st, max(end_time) / 1e6 AS et"
RUNNING_DAYS = "(max(end_time) - min(start_time)) / 86400e6 AS running_days"
SUMS = format_each("sum({0}) AS {0}")
TOTALS = f"count(task_index) AS n_task_index, count(machine_id) AS n_machine_id, {format_each('sum({0}) AS {0}', METRICS)}"
VALID_JOB_RECORDS = (
    "(FROM task_usage WHERE job_id IS NOT NULL AND start_time < end_time)"
)
CPU_TIME = f"{finite_or_null('mean_cpu_usage')} * (end_time - start_time)"

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
IS_PART_FILE = r"regexp_full_match(file_name, 'part-\d{5}-of-\d{5}\.csv')"


def _parse_field(position: int, name: str) -> str:
    pattern, sql_type = (
        (r"[+-]?\d+", "BIGINT")
        if name in INTEGER_COLUMNS
        else (f" *({NUMBER_PATTERN}|NaN) *", "FLOAT")
    )
    field_expr = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {sql_type}) END AS {name}"


PARSED_LINES = rf"""SELECT *, {", ".join(_parse_field(*field) for field in enumerate(RECORD_COLUMNS, start=1))},
        CASE WHEN {IS_PART_FILE} THEN file_name[6:10]::INT END AS file_no
    FROM (
        SELECT *, [regexp_replace(field, '^"(.*)"$', '\1')
                   FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM usage_lines WHERE regexp_matches(line, '\S')
    )"""

VALIDATED_LINES = f"""SELECT *, CASE
        WHEN len(fields) <> 20 THEN 'field_count'
        WHEN {" OR ".join(f"(fields[{pos}] <> '' AND {name} IS NULL)" for pos, name in enumerate(RECORD_COLUMNS, 1))}
            THEN 'bad_number'
        WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_time'
        WHEN end_time < start_time THEN 'inverted_interval' END AS reason
    FROM ({PARSED_LINES})"""
