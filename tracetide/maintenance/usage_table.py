"""Ingestion of the raw input folder into a typed table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tracetide.functions.numeric import finite
from tracetide.functions.records import count_records
from tracetide.functions.time import day_no
from tracetide.schema import RECORD_SCHEMA
from tracetide.sources.stored_table import VersionedTable
from tracetide.sources.usage_csv import list_part_files, read_usage_folder


class UsageTable:
    """Usage records with their source ``file_name``, partitioned by day. Reloading a file replaces its records."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, f"{RECORD_SCHEMA}, file_name string", day_no("start_time")
        )

    def load(self, folder: str, first: int = 0, below: float = math.inf) -> None:
        """Load the files in ``folder`` that match the part-file naming pattern and are numbered in ``[first, below)``.

        New files are appended. A day partition is rewritten only if it contains records from a reloaded file.
        """
        spark = self.table.spark
        file_names = {
            name
            for name, file_no in list_part_files(spark, folder).items()
            if first <= file_no < below
        }
        if not file_names:
            return
        is_selected = col("file_name").isin(sorted(file_names))
        loaded_files = set(self.table.progress.get("files", []))
        stale_days = (
            self.table.partitions_of(self.read().filter(is_selected))
            if file_names & loaded_files
            else set()
        )
        retained_records = self.table.read(stale_days).filter(~is_selected)
        new_records = (
            read_usage_folder(spark, folder).filter(is_selected).drop("file_no")
        )
        self.table.commit(
            retained_records.unionByName(new_records),
            stale_days,
            files=sorted(loaded_files | file_names),
        )

    def read(self) -> DataFrame:
        """Return all stored records."""
        return self.table.read()

    def daily_summary(self) -> DataFrame:
        """Return each day's record, file and job counts and the sum of its finite CPU readings."""
        return (
            self.read()
            .groupBy(day_no("start_time").alias("day_no"))
            .agg(
                count_records(),
                count_distinct("file_name").alias("n_files"),
                count_distinct("job_id").alias("n_jobs"),
                F.sum(finite("mean_cpu_usage")).alias("cpu_sum"),
            )
        )
