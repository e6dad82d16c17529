"""Persisted cluster time series that support incremental refresh or resumable computation."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracetide.functions.records import overlaps_range, sums
from tracetide.functions.time import SECOND, day_no, step_micros
from tracetide.maintenance.intake import filter_by_files, build_manifest
from tracetide.operators.grid import TickGrid, explode_to_ticks
from tracetide.operators.joins import broadcast_if_small
from tracetide.operators.resends import (
    get_latest_versions,
    drop_superseded_records,
    get_superseded_records,
)
from tracetide.operators.series import (
    reindex_to_grid,
    build_resource_series,
    sum_by_tick,
)
from tracetide.schema import (
    RECORD_KEY,
    SERIES_COLUMNS,
    SERIES_METRICS,
    SERIES_SCHEMA,
    TIME_COLUMNS,
)
from tracetide.sources.stored_table import VersionedTable
from tracetide.sources.workspace import materialize


class RefreshableSeries:
    """A cluster time series partitioned by day. The ``touched`` column flags ticks revised by resends."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, f"{SERIES_SCHEMA}, touched boolean", day_no("time_stamp")
        )

    def build(self, usage: DataFrame, step_s: int) -> None:
        """Build and save the series from the uncorrected trace, unless the input matches the stored manifest."""
        grid = _get_validated_grid(self.table, usage, step_s)
        manifest = build_manifest(usage)
        if manifest != self.table.progress.get("receipts"):
            series = build_resource_series(usage, grid).withColumn(
                "touched", lit(False)
            )
            self.table.commit(
                series, self.table.partitions, grid=asdict(grid), receipts=manifest
            )

    def refresh(self, usage: DataFrame, resends: DataFrame) -> None:
        """Recompute the ticks where a superseded record or its resend is active. Pass all resends received so far.

        Ticks affected by an earlier resend that has since been superseded are also recomputed from scratch.
        Applying deltas would not be idempotent, and could neither remove a NaN from a sum nor reset it to null.
        Only records that are active at an affected tick are deduplicated against the resends.
        """
        grid = TickGrid(**self.table.progress["grid"])
        latest_resends = materialize(get_latest_versions(resends))
        changed_intervals = (
            get_superseded_records(usage, latest_resends)
            .select(*TIME_COLUMNS)
            .union(latest_resends.select(*TIME_COLUMNS))
        )
        touched_ticks = explode_to_ticks(changed_intervals, grid).select(
            "time_stamp", lit(True).alias("touched")
        )
        previously_touched = (
            self.read().filter("touched").select("time_stamp", lit(False))
        )
        affected_ticks = materialize(
            touched_ticks.union(previously_touched)
            .groupBy("time_stamp")
            .agg(F.max("touched").alias("touched"))
        )
        first_tick, last_tick = affected_ticks.agg(
            F.min("time_stamp"), F.max("time_stamp")
        ).first()
        if first_tick is None:
            return

        def explode_to_affected_ticks(records: DataFrame) -> DataFrame:
            exploded = explode_to_ticks(
                records.filter(overlaps_range(first_tick, last_tick + 1)), grid
            )
            matched = exploded.join(
                broadcast_if_small(affected_ticks, grid.n_ticks), "time_stamp", "semi"
            )
            return matched.select(*RECORD_KEY, *SERIES_COLUMNS)

        corrected = drop_superseded_records(
            explode_to_affected_ticks(usage), latest_resends
        ).union(explode_to_affected_ticks(latest_resends))
        per_tick = corrected.unionByName(
            affected_ticks, allowMissingColumns=True
        ).groupBy("time_stamp")
        self.table.upsert(
            per_tick.agg(*sums(SERIES_METRICS), F.max("touched").alias("touched")),
            ["time_stamp"],
        )

    def read(self) -> DataFrame:
        """Return the current series."""
        return self.table.read()


class StagedSeries:
    """A cluster time series computed in checkpointed stages, each covering a group of input files.

    A stage's partial sums and manifest entries are committed atomically, so a restart neither counts a partial
    stage nor repeats a completed one. A stage is recomputed if its files change. Stages aggregate over an unbounded
    grid, so later records do not invalidate them unless the grid's first tick is no longer aligned with theirs.
    """

    def __init__(
        self, spark: SparkSession, path: str, step_s: int, files_per_stage: int = 100
    ):
        self.table = VersionedTable(
            spark, path, f"{SERIES_SCHEMA}, n_records bigint, stage int", col("stage")
        )
        self.step_s = step_s
        self.files_per_stage = files_per_stage

    def run(self, usage: DataFrame, max_stages: int | None = None) -> list[int]:
        """Run up to ``max_stages`` pending stages in order and return the stages completed by this call."""
        grid = _get_validated_grid(self.table, usage, self.step_s)
        progress = self.table.progress
        if (
            progress.get("files_per_stage", self.files_per_stage)
            != self.files_per_stage
        ):
            raise ValueError(
                f"{self.table.path} was begun with {progress['files_per_stage']} files per stage"
            )
        incoming = {
            file_no: [*entry, grid.start % grid.step]
            for file_no, entry in build_manifest(usage).items()
        }
        ingested = progress.get("receipts", {})
        pending = sorted(
            {
                self._stage_of(file_no)
                for file_no in incoming | ingested
                if incoming.get(file_no) != ingested.get(file_no)
            }
        )
        stages_to_run = pending[:max_stages]
        for n_done, stage in enumerate(stages_to_run, start=1):
            stage_manifest = {
                file_no: entry
                for file_no, entry in incoming.items()
                if self._stage_of(file_no) == stage
            }
            ingested = {
                file_no: entry
                for file_no, entry in ingested.items()
                if self._stage_of(file_no) != stage
            } | stage_manifest
            partial_sums = sum_by_tick(
                filter_by_files(usage, stage_manifest),
                TickGrid.endless(grid.start // SECOND, self.step_s),
            )
            self.table.commit(
                partial_sums.withColumn("stage", lit(stage)),
                [stage],
                grid=asdict(grid),
                files_per_stage=self.files_per_stage,
                receipts=ingested,
                pending=pending[n_done:],
            )
        return stages_to_run

    def read(self) -> DataFrame:
        """Return the full series with ``n_records``, one row per tick. Raise ``RuntimeError`` if stages are pending."""
        progress = self.table.progress
        if not progress:
            return self.table.read().drop("stage")
        if progress["pending"]:
            raise RuntimeError(
                f"stages {progress['pending']} of {self.table.path} are not finished"
            )
        per_tick = (
            self.table.read()
            .groupBy("time_stamp")
            .agg(*sums([*SERIES_METRICS, "n_records"]))
        )
        series = reindex_to_grid(per_tick, TickGrid(**progress["grid"]), ["n_records"])
        return series.select(*SERIES_COLUMNS, "n_records")

    def _stage_of(self, file_no: str) -> int:
        return int(file_no) // self.files_per_stage


def _get_validated_grid(
    table: VersionedTable, usage: DataFrame, step_s: int
) -> TickGrid:
    """The trace's grid, which must have the step that the table was begun with."""
    if table.exists and (stored_step := table.progress["grid"]["step"]) != step_micros(
        step_s
    ):
        raise ValueError(
            f"{table.path} was begun with a step of {stored_step} microseconds"
        )
    return TickGrid.covering(usage, step_s)
