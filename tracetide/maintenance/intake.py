"""File manifests that track ingested input files, so that a rerun neither skips nor duplicates any."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

# Maps each file number (as a string) to [row count, checksum].
FileManifest = dict[str, list[int]]


class ChangedInputError(ValueError):
    """Raised when the input is inconsistent with previously ingested data."""


def build_manifest(usage: DataFrame) -> FileManifest:
    """Compute each input file's row count and checksum. The checksum covers all columns and ignores row order."""
    summary = usage.groupBy("file_no").agg(count("*"), F.sum(F.hash(*usage.columns)))
    return {
        str(file_no): [n_rows, checksum]
        for file_no, n_rows, checksum in summary.collect()
    }


def find_new_manifest_entries(
    usage: DataFrame, ingested: FileManifest, path: str
) -> FileManifest:
    """Return entries for files not yet ingested into ``path``. Ingested files may be missing but must not change."""
    incoming = build_manifest(usage)
    if changed_files := sorted(
        int(file_no)
        for file_no, entry in incoming.items()
        if ingested.get(file_no, entry) != entry
    ):
        raise ChangedInputError(
            f"input files {changed_files} have changed since {path} took them in; use a new folder"
        )
    return {
        file_no: entry for file_no, entry in incoming.items() if file_no not in ingested
    }


def filter_by_files(usage: DataFrame, files: Iterable[str | int]) -> DataFrame:
    """Return the records from the given input files."""
    in_list = ", ".join(str(int(file_no)) for file_no in files)
    return usage.filter(f"file_no IN ({in_list})" if in_list else "false")


def compute_listing_checksum(spark: SparkSession, folder: str) -> int | None:
    """Checksum the paths, sizes and modification times of all files under a folder, without opening them."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]
