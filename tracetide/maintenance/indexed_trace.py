"""A trace partitioned by input file, with a min/max time index for partition pruning in range queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, str_to_map

from tracetide.functions.numeric import hash_bucket
from tracetide.functions.records import all_not_null
from tracetide.maintenance.intake import (
    FileManifest,
    find_new_manifest_entries,
    filter_by_files,
)
from tracetide.operators.bounds import file_bounds
from tracetide.schema import RECORD_KEY, TIME_COLUMNS, USAGE_SCHEMA
from tracetide.session import get_shuffle_partitions
from tracetide.sources.stored_table import VersionedTable

_ROWS_PER_PARTITION = 4_000_000


class IndexedTrace:
    """A trace with one partition and one index entry per input file. The index is committed with the records.

    The index stores each file's actual time bounds instead of relying on file order, so it covers late records too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, USAGE_SCHEMA, col("file_no"))

    def store(self, usage: DataFrame, fingerprint: int | None = None) -> None:
        """Store and index new input files. Skip reading the input if ``fingerprint`` matches the previous call's."""
        progress = self.table.progress
        if fingerprint is not None and fingerprint == progress.get("stamp"):
            return
        manifest = progress.get("receipts", {})
        new_entries = find_new_manifest_entries(usage, manifest, self.table.path)
        records = filter_by_files(usage, new_entries)
        bounds = (
            file_bounds(records)
            .filter(all_not_null(*TIME_COLUMNS))
            .select("file_no", *TIME_COLUMNS)
            .collect()
        )
        index = sorted([*progress.get("bounds_index", []), *map(list, bounds)])
        self.table.append(
            _repartition_by_file(records, new_entries),
            bounds_index=index,
            receipts=manifest | new_entries,
            stamp=fingerprint,
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the files whose bounds overlap a time range in microseconds. Other files are pruned before listing."""
        index = self.table.progress["bounds_index"]
        return self.table.read(
            file_no
            for file_no, min_start, max_end in index
            if min_start < stop and max_end > start
        )


def _repartition_by_file(records: DataFrame, manifest: FileManifest) -> DataFrame:
    """Repartition by input file, salting large files across multiple tasks in proportion to their row count."""
    bucket_counts = [
        f"{file_no}:{n_rows // _ROWS_PER_PARTITION + 1}"
        for file_no, (n_rows, _) in manifest.items()
    ]
    n_buckets = str_to_map(lit(",".join(bucket_counts)))[
        col("file_no").cast("string")
    ].cast("int")
    return records.repartition(
        get_shuffle_partitions(records.sparkSession),
        "file_no",
        hash_bucket(n_buckets, *RECORD_KEY),
    )
