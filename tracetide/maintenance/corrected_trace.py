"""A persisted trace that merges corrected and late-arriving deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracetide.functions.records import all_not_null
from tracetide.functions.time import day_no
from tracetide.maintenance.intake import find_new_manifest_entries, filter_by_files
from tracetide.operators.resends import (
    has_record_key,
    get_latest_versions,
    drop_superseded_records,
)
from tracetide.schema import RESEND_SCHEMA, USAGE_SCHEMA
from tracetide.sources.stored_table import VersionedTable
from tracetide.sources.workspace import materialize


class CorrectedTrace:
    """The latest version of every record, partitioned by day. Resends are merged on write, so reads are plain scans.

    A resent record keeps its ``delivery_no`` and ``resend_id``, so that only a later resend can replace it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{USAGE_SCHEMA}, delivery_no int, resend_id bigint"
        self.table = VersionedTable(
            spark, f"{path}/records", schema, day_no("start_time")
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", RESEND_SCHEMA, col("delivery_no")
        )

    def load(self, usage: DataFrame) -> None:
        """Append new input files, skipping records that a resend has already superseded."""
        manifest = self.table.progress.get("receipts", {})
        if new_entries := find_new_manifest_entries(usage, manifest, self.table.path):
            records = drop_superseded_records(
                filter_by_files(usage, new_entries),
                self.table.read().filter(all_not_null("resend_id")),
            )
            initial_versions = records.withColumns(
                dict.fromkeys(("delivery_no", "resend_id"), lit(None).cast("int"))
            )
            self.table.append(initial_versions, receipts=manifest | new_entries)

    def merge(self, resends: DataFrame) -> None:
        """Merge deliveries in ``delivery_no`` order, one commit each, and quarantine resends without a record key.

        Only day partitions that receive a newer version are rewritten, so replaying a delivery does not change the trace.
        """
        self.quarantine.upsert(resends.filter(~has_record_key()), ["resend_id"])
        for (delivery_no,) in sorted(
            resends.select("delivery_no").distinct().collect()
        ):
            self._fold_in(resends.filter(col("delivery_no") == delivery_no))

    def read(self) -> DataFrame:
        """Return the latest version of every record, with ``delivery_no`` set for resent records."""
        return self.table.read().drop("resend_id")

    def _fold_in(self, delivery: DataFrame) -> None:
        stored_resends = self.table.read().filter(all_not_null("resend_id"))
        # is_stored breaks ties between duplicates of a resend in favour of the stored copy.
        candidates = stored_resends.withColumn("is_stored", lit(True)).unionByName(
            delivery.withColumn("is_stored", lit(False))
        )
        updates = materialize(
            get_latest_versions(candidates).filter("NOT is_stored").drop("is_stored")
        )
        if affected_days := self.table.partitions_of(updates):
            self.table.append(
                drop_superseded_records(
                    self.table.read(affected_days), updates
                ).unionByName(updates),
                affected_days,
            )
