"""A versioned Parquet table with partition-level updates and atomic commits."""

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tracetide.sources.filesystem import FileSystem
from tracetide.sources.workspace import cached

Partition = int | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
RETAINED_VERSIONS_CONF_KEY = "spark.tracetide.keptVersions"


class VersionedTable:
    """A table of Parquet folders under ``data/``, with numbered manifests under ``commits/`` listing the active ones.

    A commit writes its data folders first and its manifest last. Readers use the latest manifest, so they never
    see a partial commit, and an interrupted commit can safely be retried. The manifest also stores the caller's
    ``progress``, such as the last batch applied, which is therefore always consistent with the data.

    ``partition`` maps each row to an integer, such as its day; a commit rewrites only the affected partitions.
    Each file is sorted by ``order``. Concurrent writers are not supported.

    A writer deletes the superseded folders that it wrote itself after ``spark.tracetide.keptVersions`` further
    commits (32 by default), which bounds storage during a long run. Folders left by previous runs are never
    deleted, only listed by :meth:`unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)
        self._partition, self._order = partition, order
        self._files = FileSystem(spark, path)
        self._note = {"version": 0, "folders": [], "progress": {}}
        self._retired: list[list[str]] = []

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._latest()["version"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that writers have recorded with their commits."""
        return self._latest()["progress"]

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._latest()["folders"]}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of the rows in ``df``."""
        if self._partition is None:
            return {0}
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later commits do not affect it."""
        folders = self._latest()["folders"]
        if partitions is not None:
            selected_partitions = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected_partitions
            ]
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/data/{folder}" for folder in folders]
        )

    def commit(
        self, df: DataFrame, replacing: Iterable[Partition] = (), **progress: Any
    ) -> None:
        """Add the rows of ``df``, overwrite the partitions in ``replacing``, and record ``progress``.

        The rows are rebalanced, which coalesces a small partition into one file and splits a large one.
        """
        self._publish(
            self._labelled(df).hint("rebalance", "partition"), set(replacing), progress
        )

    def append(
        self, df: DataFrame, replacing: Iterable[Partition] = (), **progress: Any
    ) -> None:
        """Like :meth:`commit`, but without a shuffle, for large inputs. Each task writes a file per partition it holds."""
        self._publish(self._labelled(df), set(replacing), progress)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``updates_df``.

        ``updates_df`` is scanned twice, so pass unaggregated rows and aggregate in ``combine``.
        """
        affected_partitions = self.partitions_of(updates_df)
        self.commit(
            combine(self.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
            **progress,
        )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], **progress: Any
    ) -> None:
        """Upsert ``updates_df``, replacing rows that match on non-null ``keys`` and inserting the rest."""
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            unchanged_df = self.read(affected_partitions).join(
                updates_df, list(keys), "anti"
            )
            self.commit(
                unchanged_df.unionByName(updates_df), affected_partitions, **progress
            )

    def compact(self, partitions: Iterable[Partition]) -> None:
        """Rewrite ``partitions`` to compact the small files left by repeated appends."""
        selected_partitions = set(partitions)
        self.commit(self.read(selected_partitions), selected_partitions)

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest manifest does not reference. They can be deleted once no reader uses them."""
        unreferenced = set(
            self._files.find(f"{self.path}/data", "*/partition=*")
        ) - set(self._latest()["folders"])
        return sorted(f"{self.path}/data/{folder}" for folder in unreferenced)

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn(
            "partition", lit(0) if self._partition is None else self._partition
        )

    def _publish(
        self,
        df: DataFrame,
        replaced_partitions: set[Partition],
        progress: dict[str, Any],
    ) -> None:
        previous_manifest = self._latest()
        version = previous_manifest["version"] + 1
        output_dir = self._files.claim(f"{self.path}/data", f"{version:08d}")
        df.sortWithinPartitions("partition", *self._order).write.partitionBy(
            "partition"
        ).parquet(output_dir)
        folders = [
            folder
            for folder in previous_manifest["folders"]
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        folders += self._files.find(
            f"{self.path}/data", f"{posixpath.basename(output_dir)}/partition=*"
        )
        manifest = {
            "version": version,
            "folders": folders,
            "progress": previous_manifest["progress"] | progress,
        }
        self._files.publish_text(self._note_path(version), json.dumps(manifest))
        self._note = manifest
        self._retire({*previous_manifest["folders"]} - {*folders})

    def _retire(self, folders: Iterable[str]) -> None:
        self._retired.append([f"{self.path}/data/{folder}" for folder in folders])
        while len(self._retired) > int(
            self.spark.conf.get(RETAINED_VERSIONS_CONF_KEY, "32")
        ):
            for folder in filter(self._files.owns, self._retired.pop(0)):
                self._files.discard(folder)

    def _latest(self) -> dict[str, Any]:
        """Return the latest manifest, listing ``commits/`` only if none is cached or the cached one is stale."""
        version = self._note["version"]
        if version == 0 or self._files.exists(self._note_path(version + 1)):
            manifest_files = self._files.find(f"{self.path}/commits", "*.json")
            if manifest_files:
                self._note = json.loads(
                    self._files.read_text(f"{self.path}/commits/{manifest_files[-1]}")
                )
        return self._note

    def _note_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"


def _parse_partition_value(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
