"""Column names and schemas for usage records and the files derived from them.

A usage record holds the resource usage of one task on one machine from ``start_time`` (inclusive) to ``end_time``
(exclusive). Times are microsecond offsets from the trace origin, not calendar timestamps. All fields are nullable.
"""

TIME_COLUMNS = ("start_time", "end_time")
ID_COLUMNS = ("job_id", "task_index", "machine_id")
INTEGER_COLUMNS = TIME_COLUMNS + ID_COLUMNS

# The 15 metrics of a record, in input file column order.
METRICS = (
    "mean_cpu_usage",
    "canonical_memory_usage",
    "assignment_memory",
    "unmapped_cache_usage",
    "page_cache_usage",
    "max_mem_usage",
    "mean_disk_io_time",
    "mean_local_disk_space",
    "max_cpu_usage",
    "max_disk_io_time",
    "cpi",
    "mai",
    "sampling_portion",
    "agg_type",
    "sampled_cpu_usage",
)

# The five metrics summed in a resource series, in series file column order.
SERIES_METRICS = (
    "mean_cpu_usage",
    "canonical_memory_usage",
    "assignment_memory",
    "mean_disk_io_time",
    "mean_local_disk_space",
)

RECORD_COLUMNS = INTEGER_COLUMNS + METRICS
SERIES_COLUMNS = (*SERIES_METRICS, "time_stamp")

TASK_KEY = ("job_id", "task_index")
RECORD_KEY = (*ID_COLUMNS, "start_time")


def columns_ddl(columns: tuple[str, ...], sql_type: str) -> str:
    """Build a DDL schema string that declares all ``columns`` as ``sql_type``."""
    return ", ".join(f"{name} {sql_type}" for name in columns)


RECORD_SCHEMA = (
    f"{columns_ddl(INTEGER_COLUMNS, 'bigint')}, {columns_ddl(METRICS, 'float')}"
)
USAGE_SCHEMA = f"{RECORD_SCHEMA}, file_no int"
RESEND_SCHEMA = f"resend_id bigint, delivery_no int, {USAGE_SCHEMA}"
SERIES_SCHEMA = f"{columns_ddl(SERIES_METRICS, 'double')}, time_stamp bigint"
