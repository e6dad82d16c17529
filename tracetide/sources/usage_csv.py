"""Read and write the raw input folder: headerless CSV files with one usage record per line."""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tracetide.functions import parsing
from tracetide.functions.names import (
    PART_NAME_PATTERN,
    decode_uri,
    escape_compressed_name,
    escape_name,
    parse_part_file_no,
    unescape_name,
)
from tracetide.functions.records import all_not_null
from tracetide.operators.joins import lookup_table
from tracetide.schema import INTEGER_COLUMNS, METRICS, RECORD_COLUMNS, RECORD_SCHEMA
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.named_files import write_named_files

_FORMAT_DETECTION_SAMPLE_LINES = 100


def list_part_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the name of each part file in a folder to its file number, including empty files."""
    matches = (
        re.fullmatch(PART_NAME_PATTERN, name)
        for name in FileSystem(spark, folder).find(folder)
    )
    return {match[0]: int(match[1]) for match in matches if match}


def create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column from the given names."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(names), pa.string())})
    )


def files_left_out(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each file that :func:`read_matching_files` skips, including hidden files."""
    files_df = create_file_names_df(spark, FileSystem(spark, folder).find(folder))
    escaped_name = col("file_name")
    name = unescape_name(escaped_name)
    return files_df.filter(
        escaped_name.rlike(r"\A[._]") | ~_matches_full_pattern(name, pattern)
    ).select(name.alias("file_name"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` in a folder with its ``file_name``. Filters on the name prune whole files."""
    return _select_lines_with_file_name(spark.read.text(folder))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but add the 1-based line number within each file as ``line_id``.

    A first pass counts the lines in each file split, so no file has to be numbered by a single task.
    """
    split_key = struct(
        xxhash64("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("byte"),
    )
    lines = _select_lines_with_file_name(
        spark.read.text(folder),
        split_key.alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    split_stats_df = lines.groupBy("split").agg(
        count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("split.file").orderBy("split.byte")
    )
    offsets_df = lookup_table(
        split_stats_df.select("split", (last_line_no - col("last_row")).alias("shift"))
    )
    return lines.join(offsets_df, "split").selectExpr(
        "row + shift AS line_id", "file_name", "line"
    )


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in the folder."""
    return _select_lines_with_file_name(spark.readStream.text(folder))


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write ``lines`` (``file_name``, ``line_id``, ``line``) back out as text files and return the folder path."""
    write_named_files(lines, folder, escape_name("file_name"), col("line"), ["line_id"])
    return folder


def write_download(lines: DataFrame, folder: str) -> str:
    """Like :func:`write_lines`, but gzip even-numbered part files to simulate a partially decompressed download.

    Any other file is also compressed if its name has a compression extension.
    """
    suffix = when(parse_part_file_no("file_name") % 2 == 0, ".gz").otherwise("")
    write_named_files(
        lines,
        folder,
        escape_compressed_name(concat("file_name", suffix)),
        col("line"),
        ["line_id"],
    )
    return folder


def read_usage_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in a folder, with ``file_name`` and ``file_no`` (null for non-part files)."""
    lines = read_lines(spark, folder).withColumn(
        "file_no", parse_part_file_no("file_name")
    )
    return parse_lines(lines).select(*RECORD_COLUMNS, "file_name", "file_no")


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of the part files in a folder, with ``file_no``. Other files are not opened."""
    return (
        read_usage_folder(spark, folder)
        .filter(all_not_null("file_no"))
        .drop("file_name")
    )


def read_matching_files(
    spark: SparkSession, folder: str, pattern: str = PART_NAME_PATTERN
) -> DataFrame:
    """Like :func:`read_usage_folder`, but open only files whose names fully match the regex ``pattern``."""
    return read_usage_folder(spark, folder).filter(
        _matches_full_pattern(col("file_name"), pattern)
    )


def has_timestamps_in_seconds(spark: SparkSession, folder: str) -> bool:
    """Check whether the first lines of a folder's part files have timestamps, all in decimal seconds.

    Extracts use decimal seconds, whereas raw traces use integer timestamps.
    """
    lines = read_lines(spark, folder).filter(
        _matches_full_pattern(col("file_name"), PART_NAME_PATTERN)
    )
    timestamps = {
        ts
        for row in lines.take(_FORMAT_DETECTION_SAMPLE_LINES)
        for ts in row.line.split(",")[:2]
    } - {""}
    return bool(timestamps) and all(
        re.fullmatch(r"-?[0-9]+\.[0-9]+([eE][+-]?[0-9]+)?", ts) for ts in timestamps
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line``, adding the 20 record columns and the first rejection ``reason``, if any.

    A missing, empty or unparseable field becomes null without affecting the others; extra fields are ignored.
    Simple lines go straight to Spark's CSV parser. Only the rest are split and have their invalid fields blanked first.
    """
    line = col("line")
    fields = col("fields")
    sanitized_fields = col("readable")
    needs_sanitizing = ~parsing.is_simple_csv_line(
        line, len(INTEGER_COLUMNS), len(METRICS)
    )
    sanitized_df = (
        lines.filter(~parsing.is_blank(line))
        .withColumn("fields", when(needs_sanitizing, parsing.split_csv_fields(line)))
        .withColumn(
            "readable",
            transform(F.slice(fields, 1, len(RECORD_COLUMNS)), _blank_if_unparseable),
        )
    )
    parsed = parsing.evaluate_once(
        record=from_csv(
            coalesce(array_join(sanitized_fields, ","), line), RECORD_SCHEMA
        ),
        flaw=when(array_size(fields) != len(RECORD_COLUMNS), "field_count").when(
            sanitized_fields != fields, "bad_number"
        ),
    )
    start = col("record.start_time")
    end = col("record.end_time")
    interval_error = when(start.isNull() | end.isNull(), "missing_time").when(
        end < start, "inverted_interval"
    )
    return sanitized_df.select(*lines.columns, parsed).select(
        *lines.columns, "record.*", coalesce("flaw", interval_error).alias("reason")
    )


def _blank_if_unparseable(field: Column, index: Column) -> Column:
    is_parseable = when(
        index < len(INTEGER_COLUMNS), parsing.is_integer(field)
    ).otherwise(parsing.is_reading(field))
    return when(is_parseable, field).otherwise("")


def _matches_full_pattern(name: Column, pattern: str) -> Column:
    return name.rlike(rf"\A(?:{pattern})\z")


def _select_lines_with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    file_name = unescape_name(decode_uri("_metadata.file_name"))
    return text_df.select(
        file_name.alias("file_name"), col("value").alias("line"), *extra_cols
    )
