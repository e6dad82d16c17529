"""Readers for the input tables in a data folder.

A data folder holds Parquet tables named ``TABLE.parquet``. It may instead hold raw files: a folder of input
files can be read as ``task_usage`` and ``usage_lines``, a job's extract as ``task_usage``, and a results
folder as ``series_lines``.
"""

from pyspark.sql import DataFrame, SparkSession

from tracetide.schema import RECORD_COLUMNS, RESEND_SCHEMA, USAGE_SCHEMA
from tracetide.sources import usage_csv
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.saved_results import read_extract, read_series_folder_lines
from tracetide.sources.workspace import make_unique_folder_path

TABLE_SCHEMAS = {
    "task_usage": USAGE_SCHEMA,
    "usage_resends": RESEND_SCHEMA,
    "usage_lines": "line_id bigint, file_name string, line string",
    "series_lines": "line_id bigint, file_path string, line string",
    "series_requests": "request_id bigint, job_id bigint, step_s int, from_time bigint, to_time bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its predefined schema, using the latest version if it is versioned."""
    path = f"{data_dir}/{table_name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        FileSystem(spark, path).latest_version(path)
    )


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usage trace: the 20 record columns plus the ``file_no`` of each record's source file."""
    if _table_exists(spark, data_dir, "task_usage"):
        return read_table(spark, data_dir, "task_usage")
    if not FileSystem(spark, data_dir).find(data_dir, "part-*-of-*.csv"):
        raise FileNotFoundError(
            f"{data_dir} holds neither task_usage.parquet nor input files"
        )
    if usage_csv.has_timestamps_in_seconds(spark, data_dir):
        return (
            read_extract(spark, data_dir)
            .filter("file_no IS NOT NULL")
            .select(*RECORD_COLUMNS, "file_no")
        )
    return usage_csv.read_part_files(spark, data_dir)


def read_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input lines with their ``file_name`` and a ``line_id`` that orders them within each file."""
    if _table_exists(spark, data_dir, "usage_lines"):
        return read_table(spark, data_dir, "usage_lines")
    return usage_csv.read_numbered_lines(spark, data_dir)


def read_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of saved series files with their ``file_path``."""
    if _table_exists(spark, data_dir, "series_lines"):
        return read_table(spark, data_dir, "series_lines")
    return read_series_folder_lines(spark, data_dir)


def resolve_input_folder(
    spark: SparkSession, data_dir: str, *, as_download: bool = False
) -> str:
    """Return the folder of raw input files, first exporting them to the shared folder if they are stored as a table."""
    if _table_exists(spark, data_dir, "usage_lines"):
        write_fn = usage_csv.write_download if as_download else usage_csv.write_lines
        return write_fn(
            read_table(spark, data_dir, "usage_lines"),
            make_unique_folder_path(spark, "input"),
        )
    return data_dir


def _table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return FileSystem(spark, data_dir).exists(f"{data_dir}/{table_name}.parquet")
