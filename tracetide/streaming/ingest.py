"""Exactly-once ingestion of incoming files and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from tracetide.functions.records import all_not_null
from tracetide.functions.time import day_no
from tracetide.operators.records import prefilter_by_keys
from tracetide.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tracetide.session import (
    create_child_session,
    get_partitions_for_rows,
    with_settings,
)
from tracetide.sources.stored_table import VersionedTable
from tracetide.sources.usage_csv import parse_lines
from tracetide.sources.workspace import cached
from tracetide.streaming.base import StreamJob, lacks_batch

# Each task holds the distinct records it scans in memory, where they take ten times their Parquet size.
_SCAN_BYTES_PER_TASK = 16 * 2**20


class CsvIngestStream(StreamJob):
    """Appends valid CSV lines to a typed table partitioned by day, and rejected lines to :attr:`quarantine`."""

    input_columns = ("file_name", "line")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{RECORD_SCHEMA}, file_name string", day_no("start_time")
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", "file_name string, line string, reason string"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return parse_lines(source).withColumn(
            "line", when(all_not_null("reason"), col("line"))
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            if lacks_batch(self.quarantine, batch_no):
                self.quarantine.commit(
                    batch.filter(all_not_null("reason")), batch_no=batch_no
                )
            self.table.append(batch.filter(~all_not_null("reason")), batch_no=batch_no)

    def file_summary(self) -> DataFrame:
        """Return each file's accepted and quarantined line counts and its earliest accepted start time."""
        lines_df = self.table.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            count_if(~all_not_null("reason")).alias("n_accepted"),
            count("reason").alias("n_quarantined"),
            F.min("start_time").alias("first_start"),
        )


class DeduplicationStream(StreamJob):
    """Deduplicates records, appending only the first occurrence of each. Null equals null, and NaN equals NaN.

    Duplicates share a start time, so the lookup of stored records is limited to the batch's start time range.
    The batch is shuffled once: a single aggregation deduplicates both within the batch and against the table.
    """

    input_columns = RECORD_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RECORD_SCHEMA, day_no("start_time"))

    def source_session(self) -> SparkSession:
        """Return a session that caps input partition size, so a large batch gets more tasks instead of larger ones."""
        return create_child_session(
            self.table.spark,
            {"spark.sql.files.maxPartitionBytes": _SCAN_BYTES_PER_TASK},
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        incoming_df = batch.to(self.table.schema)
        day = day_no("start_time")
        counts_by_day = dict(incoming_df.groupBy(day).count().collect())
        flagged_df = incoming_df.withColumn("is_new", lit(True))
        if overlapping_days := self.table.partitions & counts_by_day.keys():
            possible_duplicates_df = incoming_df.filter(
                day.isNull() | day.isin(*overlapping_days)
            )
            existing_df = prefilter_by_keys(
                self.table.read(overlapping_days), possible_duplicates_df
            )
            flagged_df = flagged_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
        num_partitions = get_partitions_for_rows(
            batch.sparkSession, sum(counts_by_day.values())
        )
        grouped = with_settings(
            flagged_df, {"spark.sql.shuffle.partitions": num_partitions}
        ).groupBy(*RECORD_COLUMNS)
        self.table.append(
            grouped.agg(bool_and("is_new").alias("is_new")).filter("is_new"),
            batch_no=batch_no,
        )
