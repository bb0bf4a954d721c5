"""Merge-on-read upserts by key on plain Parquet.

Each upsert writes only the changed rows to a new version directory, so its cost scales with the
batch size rather than the table size. Reads return the latest row per key. A version is visible
only after Spark commits it, so an interrupted upsert is applied either fully or not at all.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from sightmill.common.ordering import top_n_per_group
from sightmill.common.sizing import create_small_df
from sightmill.storage import is_committed, list_folder, replace_table


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per non-null ``key``, optionally merged on top of a ``base`` DataFrame.

    The table is compacted into a full snapshot every ``compact_every`` upserts to bound read
    cost. Versions older than the latest snapshot are no longer read and may be expired.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str]
    base: DataFrame | None = None
    partition_by: Sequence[str] = ()
    compact_every: int = 50

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows. ``changes`` must contain at most one row per key.

        Versions start at 0. Streaming jobs pass their batch id as ``version``, so replaying a
        batch after a restart is idempotent.
        """
        snapshot_version, change_versions = self._versions()
        version = (
            max([snapshot_version, *change_versions]) + 1
            if version is None
            else version
        )
        changed_rows = changes.select(*StructType.fromDDL(self.columns).names)
        replace_table(changed_rows, self._path("changes", version), *self.partition_by)
        if version - snapshot_version >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot. Consider calling this after a large upsert."""
        _, change_versions = self._versions()
        if change_versions:
            replace_table(
                self.read(),
                self._path("snapshots", change_versions[-1]),
                *self.partition_by,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_version, change_versions = self._versions()
        snapshot = (
            self.base
            if snapshot_version < 0
            else self._load("snapshots", [snapshot_version]).drop("version")
        )
        if not change_versions:
            return (
                create_small_df(self.spark, [], self.columns)
                if snapshot is None
                else snapshot
            )
        changes = self._load("changes", change_versions)
        latest_changes = top_n_per_group(changes, self.key, [desc("version")], 1).drop(
            "version", "rank"
        )
        if snapshot is None:
            return latest_changes
        return snapshot.join(
            changes.select(*self.key), list(self.key), "anti"
        ).unionByName(latest_changes)

    def _versions(self) -> tuple[int, list[int]]:
        """Return the committed versions of the latest snapshot (-1 if none) and later changes."""
        dir_names = list_folder(self.spark, f"{self.folder}/snapshots")
        version_strings = (name.removeprefix("version=") for name in dir_names)
        candidate_versions = sorted(
            map(int, filter(str.isdigit, version_strings)), reverse=True
        )
        snapshot_version = next(
            (v for v in candidate_versions if self._is_committed("snapshots", v)), -1
        )
        change_versions = takewhile(
            lambda v: self._is_committed("changes", v), count(snapshot_version + 1)
        )
        return snapshot_version, list(change_versions)

    def _load(self, subdir: str, versions: Sequence[int]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.columns}, version bigint")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{subdir}"
        )
        return reader.parquet(*(self._path(subdir, v) for v in versions)).select(
            *schema.names
        )

    def _is_committed(self, subdir: str, version: int) -> bool:
        return is_committed(self.spark, self._path(subdir, version))

    def _path(self, subdir: str, version: int) -> str:
        return f"{self.folder}/{subdir}/version={version}"
