"""Result writers: named text files for users and scripts, and Parquet for outputs that scale with the data.

CSV files have no header, and nulls are written as empty fields. Output is written to a staging folder and then
renamed into place, so a rerun replaces the previous output only after it succeeds.
"""

import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracetide.functions.names import format_part_file_name
from tracetide.functions.numeric import hash_bucket
from tracetide.session import get_shuffle_partitions
from tracetide.sources.filesystem import FileSystem
from tracetide.sources.named_files import (
    TEXT_FILE_OPTIONS,
    to_csv_line,
    write_named_files,
)
from tracetide.sources.workspace import materialize

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_file(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Write one sorted CSV file, atomically replacing any existing one, and return a materialized copy of its rows.

    A single task writes the file, so use this only for small results, with one row per tick or per input file.
    """
    spark = df.sparkSession
    folder = posixpath.dirname(path)
    fs = FileSystem(spark, path)
    with fs.staging(folder) as staging_dir:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by).select(*columns)
        sorted_df.write.options(
            **TEXT_FILE_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
        ).csv(staging_dir)
        (part_file,) = fs.find(staging_dir, "part-*")
        fs.move(f"{staging_dir}/{part_file}", path, replace=True)
    return materialize(spark.read.schema(sorted_df.schema).csv(path))


def write_csv_folder(
    df: DataFrame,
    folder: str,
    file_name: Column,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Replace ``folder`` with one sorted CSV file per ``file_name``. ``df`` should be checkpointed."""
    with FileSystem(df.sparkSession, folder).replacing(folder) as staging_dir:
        write_named_files(df, staging_dir, file_name, to_csv_line(columns), order_by)


def write_csv_per_input_file(
    df: DataFrame, folder: str, order_by: Sequence[str]
) -> None:
    """Write one CSV file per ``file_no``, named after that input file, using :func:`write_csv_folder`."""
    write_csv_folder(
        df,
        folder,
        format_part_file_name("file_no"),
        df.drop("file_no").columns,
        order_by,
    )


def write_versioned_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the next version of a Parquet table and return a snapshot that stays readable after later writes."""
    with FileSystem(df.sparkSession, path).new_version(path) as (
        staging_dir,
        version_path,
    ):
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`write_versioned_table`."""
    return spark.read.parquet(FileSystem(spark, path).latest_version(path))


def write_bucketed_table(
    df: DataFrame, path: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Write the next version of a hash-bucketed Parquet table for :func:`lookup_by_key` and return the saved rows.

    Partitioning by key would create millions of small files. Instead, keys are hashed into as many buckets as the
    session has shuffle partitions, and sorted within each file. A lookup prunes to one bucket and skips row groups
    using their statistics. The bucket count is stored with the table.
    """
    spark = df.sparkSession
    n_buckets = get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("bucket", _bucket_id(n_buckets, col(key))).hint(
        "rebalance", "bucket"
    )
    fs = FileSystem(spark, path)
    with fs.new_version(path) as (staging_dir, version_path):
        bucketed_df.sortWithinPartitions("bucket", key, *order_by).write.partitionBy(
            "bucket"
        ).parquet(staging_dir)
        fs.publish_text(
            f"{staging_dir}/_layout.json",
            json.dumps([n_buckets, bucketed_df.schema.toDDL()]),
        )
    return spark.read.schema(bucketed_df.schema).parquet(version_path).drop("bucket")


def lookup_by_key(
    spark: SparkSession, path: str, key: str, value: int | None
) -> DataFrame:
    """Return the rows where ``key`` equals ``value`` in a table written by :func:`write_bucketed_table`."""
    fs = FileSystem(spark, path)
    key_value = lit(value).cast("long")
    version_path = fs.latest_version(path)
    n_buckets, schema = json.loads(fs.read_text(f"{version_path}/_layout.json"))
    df = spark.read.schema(schema).parquet(version_path)
    return df.filter(
        (col("bucket") == _bucket_id(n_buckets, key_value))
        & col(key).eqNullSafe(key_value)
    ).drop("bucket")


def _bucket_id(n_buckets: int, key: Column) -> Column:
    return hash_bucket(n_buckets, key.cast("long")).cast("int")
