"""A persisted job catalog that is updated incrementally from new input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tracetide.functions.records import interval_bounds_aggs, running_days, sums
from tracetide.functions.time import day_no
from tracetide.maintenance.intake import filter_by_files
from tracetide.maintenance.keyed_table import KeyedTable
from tracetide.operators.jobs import compute_job_lifetimes

_SCHEMA = "job_id bigint, n_records bigint, start_time bigint, end_time bigint, first_merge int, last_merge int"


class JobCatalog:
    """A table with one row per job. Each commit records the ingested files to prevent double counting."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, day_no("end_time"), ["job_id"])

    @property
    def n_merges(self) -> int:
        """The number of merges that ingested new files."""
        return self.table.progress.get("n_merges", 0)

    def merge(self, usage: DataFrame) -> list[int]:
        """Merge new input files into the catalog and return their numbers. ``usage`` must contain complete files."""
        ingested_files = set(self.table.progress.get("files", []))
        new_files = sorted(
            {file_no for (file_no,) in usage.select("file_no").distinct().collect()}
            - ingested_files
        )
        if new_files:
            merge_no = self.n_merges + 1
            records = filter_by_files(usage, new_files)
            updates = compute_job_lifetimes(records).withColumns(
                dict.fromkeys(("first_merge", "last_merge"), lit(merge_no))
            )
            files = sorted(ingested_files.union(new_files))
            self.table.revise(
                updates, ["job_id"], _merge_entries, files=files, n_merges=merge_no
            )
        return new_files

    def read(self, since: int = 0) -> DataFrame:
        """Return the catalog with each job's ``status``: inserted, updated or unchanged after merge ``since``."""
        status = (
            when(col("first_merge") > since, "inserted")
            .when(col("last_merge") > since, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            "job_id",
            "n_records",
            col("start_time").alias("first_start"),
            col("end_time").alias("last_end"),
            running_days(),
            status.alias("status"),
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("job_id").agg(
        *sums(["n_records"]),
        *interval_bounds_aggs(),
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    )
