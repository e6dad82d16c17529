"""Write many sorted text files with custom file names, which Spark's writers do not support.

Lines are range-partitioned, so a large file is sorted and written in parallel as multiple parts. A commit stage,
also on the executors, renames a file's only part or concatenates its parts. Each file therefore appears
atomically, task retries are idempotent, and the driver does no per-file work.
"""

import posixpath
import shutil
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, concat_ws, expr, sort_array

from tracetide.session import get_shuffle_partitions
from tracetide.sources.filesystem import FileSystem

# Never split text files by record count. On local disk, skip hidden checksum files, which edits would invalidate.
TEXT_FILE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_RENAME_THREADS = 8
_COPY_BUFFER_BYTES = 8 << 20


def to_csv_line(columns: Sequence[str]) -> Column:
    """Format numeric columns as a CSV line for :func:`write_named_files`."""
    return concat_ws(
        ",", *[expr(f"coalesce(string(`{name}`), '')") for name in columns]
    )


def write_named_files(
    df: DataFrame, folder: str, file_name: Column, line: Column, order_by: Sequence[str]
) -> None:
    """Write each row's ``line`` to the file given by ``file_name``, a path relative to ``folder``.

    Existing files with the same name are overwritten; others are left intact. Names ending in ``.gz`` are gzipped.
    Range partitioning scans ``df`` twice, so it should be materialized or checkpointed. Tasks write through Arrow.
    If Arrow has no client for the file system, this falls back to Spark's writer, which costs one rename per file.
    """
    fs = FileSystem(df.sparkSession, folder)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    lines_df = df.select(file_name.alias("name"), *order_by, line.alias("text"))
    with fs.staging(folder) as staging_dir:
        fs.make_folder(staging_dir)
        try:
            store, drafts = pyarrow.fs.FileSystem.from_uri(fs.uri(staging_dir))
        except (OSError, pa.ArrowException):
            _write_and_rename(lines_df, order_by, fs, staging_dir)
            return
        # Cost depends on file count as much as data size, so set explicit partition counts to prevent AQE coalescing.
        sorted_df = lines_df.repartitionByRange(
            n_partitions, "name", *order_by
        ).sortWithinPartitions("name", *order_by)
        parts_df = sorted_df.select("name", "text").mapInArrow(
            partial(_write_partition, store, drafts), "name string, piece string"
        )
        files_df = (
            parts_df.repartition(n_partitions, "name")
            .groupBy("name")
            .agg(sort_array(collect_list("piece")))
        )
        files_df.foreach(lambda row: _commit_file(store, drafts, *row))


def _write_partition(
    store: pyarrow.fs.FileSystem, drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_names, part_paths = [], []
    for file_name, runs in groupby(_iter_runs_by_name(batches), itemgetter(0)):
        file_names.append(file_name)
        part_paths.append(
            f"{drafts}/{TaskContext.get().partitionId():010d}-{uuid4().hex}"
        )
        with store.open_output_stream(
            part_paths[-1], "gzip" if file_name.endswith(".gz") else None
        ) as stream:
            for _, lines in runs:
                stream.write("\n".join([*lines.to_pylist(), ""]).encode())
    if file_names:
        yield pa.record_batch({"name": file_names, "piece": part_paths})


def _iter_runs_by_name(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        run_ends = runs.run_ends.to_pylist()
        for file_name, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_name, batch["text"][start:end]


def _commit_file(
    store: pyarrow.fs.FileSystem, drafts: str, file_name: str, part_paths: Sequence[str]
) -> None:
    staged_path = part_paths[0]
    target_path = f"{posixpath.dirname(drafts)}/{file_name}"
    if len(part_paths) > 1:
        staged_path = f"{drafts}/{uuid4().hex}"
        with store.open_output_stream(staged_path, None) as output_stream:
            for part_path in part_paths:
                with store.open_input_stream(part_path, None) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
    store.create_dir(posixpath.dirname(target_path))
    try:
        store.move(staged_path, target_path)
    except FileNotFoundError:
        # A previous attempt of this task may have already moved the file.
        if not store.get_file_info(target_path).is_file:
            raise


def _write_and_rename(
    lines_df: DataFrame, order_by: Sequence[str], fs: FileSystem, staging_dir: str
) -> None:
    def move_to_target(part_path: str) -> None:
        file_name = unquote(part_path.split("/")[1].removeprefix("name="))
        fs.move(
            f"{staging_dir}/{part_path}",
            f"{posixpath.dirname(staging_dir)}/{file_name}",
            replace=True,
        )

    is_compressed = col("name").endswith(".gz")
    for codec, codec_df in (
        ("none", lines_df.filter(~is_compressed)),
        ("gzip", lines_df.filter(is_compressed)),
    ):
        sorted_df = codec_df.repartition(
            get_shuffle_partitions(lines_df.sparkSession), "name"
        ).sortWithinPartitions("name", *order_by)
        writer = (
            sorted_df.select("text", "name")
            .write.options(**TEXT_FILE_OPTIONS)
            .partitionBy("name")
        )
        writer.text(f"{staging_dir}/{codec}", compression=codec)
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(move_to_target, fs.find(staging_dir, "*/name=*/part-*")))
