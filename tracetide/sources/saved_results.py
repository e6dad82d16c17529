"""Readers for previously saved result files: bounds indexes, extracts and series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tracetide.functions import parsing
from tracetide.functions.names import decode_uri, parse_part_file_no, parse_series_step
from tracetide.functions.numeric import finite
from tracetide.functions.time import seconds_to_nearest_micros, seconds_to_micros
from tracetide.schema import (
    ID_COLUMNS,
    METRICS,
    SERIES_COLUMNS,
    SERIES_METRICS,
    TIME_COLUMNS,
    columns_ddl,
)
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.workspace import materialize


def read_csv_in_order(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a small CSV file, such as an index or a series, adding the zero-based line position as ``row_pos``."""
    sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
    df = (
        spark.read.schema(schema)
        .csv(path, mode="FAILFAST")
        .withColumn("place", sort_key)
    )
    row_pos = row_number().over(Window.orderBy("place")).cast("long") - 1
    return df.select(row_pos.alias("row_pos"), "*").drop("place")


def read_csv_per_input_file(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder of CSV files named after input files, prepending ``file_no`` and appending ``file_name``."""
    df = spark.read.schema(schema).csv(FileSystem(spark, folder).settled(folder))
    file_name = col("_metadata.file_name")
    return df.select(
        parse_part_file_no(file_name).alias("file_no"),
        "*",
        decode_uri(file_name).alias("file_name"),
    )


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's extract with ``file_no`` and ``file_name``, converting times from seconds to microseconds."""
    schema = f"{columns_ddl(TIME_COLUMNS, 'double')}, {columns_ddl(ID_COLUMNS, 'bigint')}, {columns_ddl(METRICS, 'float')}"
    extract_df = read_csv_per_input_file(spark, folder, schema)
    return extract_df.withColumns(
        {name: seconds_to_nearest_micros(name) for name in TIME_COLUMNS}
    )


def read_any_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a bounds index with file numbers, as the jobs write it, or with two columns. Raise on any other format."""
    if all(row.value.count(",") == 1 for row in spark.read.text(path).take(1)):
        return read_bounds_index(spark, path)
    index_df = spark.read.schema(
        "file_no int, st double, et double, row_pos bigint"
    ).csv(path, mode="FAILFAST")
    # Materialize eagerly so that Spark validates every field, not just those left after column pruning.
    return materialize(index_df)


def read_bounds_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column bounds index in seconds, adding line positions and the whole-second bounds in microseconds."""
    index_df = materialize(read_csv_in_order(spark, path, "st double, et double"))
    return index_df.withColumns(
        {"start_us": seconds_to_micros("st"), "end_us": seconds_to_micros("et")}
    )


def read_series_folder_lines(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read each ``line`` of the series files in a results folder, with its ``file_path`` relative to that folder."""
    text_df = spark.read.text(
        f"{results_dir}/resources", recursiveFileLookup=True, pathGlobFilter="*_ms.csv"
    )
    file_path = substring_index(decode_uri("_metadata.file_path"), "/", -3)
    return text_df.select(file_path.alias("file_path"), col("value").alias("line"))


def parse_series_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into series rows with their ``file_path`` and the ``step`` encoded in it, in microseconds.

    Lines are dropped if the file name is not a series name, or if they lack exactly six fields or an integer
    timestamp. Empty, malformed and non-finite metric values become null.
    """
    fields, tick = col("fields"), col("tick")
    split_cols = parsing.evaluate_once(
        step=parse_series_step("file_path"), fields=split("line", ",")
    )
    numeric_cols = parsing.evaluate_once(
        sums=transform(
            fields, lambda field: when(parsing.is_reading(field), field.cast("double"))
        ),
        tick=parsing.parse_exact_decimal(get(fields, len(SERIES_METRICS))),
    )
    metric_cols = [
        finite(get("sums", index)).alias(name)
        for index, name in enumerate(SERIES_METRICS)
    ]
    return (
        lines_df.select("file_path", split_cols)
        .filter((col("step") > 0) & (size(fields) == len(SERIES_COLUMNS)))
        .select("file_path", "step", numeric_cols)
        .filter(tick.try_cast("long") == tick)
        .select(
            "file_path", "step", *metric_cols, tick.try_cast("long").alias("time_stamp")
        )
    )
