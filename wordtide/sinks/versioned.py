"""Versioned Parquet tables for rows that change between batches.

Each write creates a new directory, versioned by batch ID, that becomes visible only when complete. Commits
are therefore atomic, a failed write leaves the table intact, and replayed batches are detected.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.workspace import make_unique_name

NO_VERSION = -1
# Upsert table versions up to this size are always compacted with the next batch.
ALWAYS_REWRITE_BYTES = 8 << 20


class _Version(NamedTuple):
    number: int
    # The version that this delta builds on, or NO_VERSION for a full snapshot.
    parent: int
    folder: Folder


class _VersionedTable:
    """Base class for tables stored as numbered version directories under one path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._root = Folder(spark, path)
        self._written: dict[int, Folder] = {}

    def version(self) -> int | None:
        """Return the latest committed version number, or None before the first write."""
        return max((version.number for version in self._live()), default=None)

    def _live(self) -> list[_Version]:
        """Return the latest committed version and its ancestors, oldest first."""
        committed = {}
        for folder in self._root.complete_children():
            _, number, _, parent, _ = folder.name.split("_")
            committed[int(number)] = _Version(int(number), int(parent), folder)
        live_versions = []
        number = max(committed, default=NO_VERSION)
        while number != NO_VERSION:
            live_versions.insert(0, committed[number])
            number = committed[number].parent
        return live_versions

    def _read(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return self.spark.read.schema(self.schema).parquet(
            *(version.folder.path for version in versions)
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        live_versions: Sequence[_Version],
        n_kept: int,
    ) -> None:
        """Commit ``df`` on top of the first ``n_kept`` live versions, unless the batch is already committed."""
        version_numbers = [NO_VERSION, *(version.number for version in live_versions)]
        new_version = version_numbers[-1] + 1 if batch_id is None else batch_id
        if new_version <= version_numbers[-1]:
            return
        folder = self._root / make_unique_name(
            f"version_{new_version}_on_{version_numbers[n_kept]}"
        )
        folder.write(df)
        # Retain the previously live versions for in-flight readers. Versions from earlier runs are also retained.
        for stale_version in self._written.keys() - version_numbers:
            self._written.pop(stale_version).discard()
        self._written[new_version] = folder


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame before the first write."""
        return self._read(self._live())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a new snapshot, which may be derived from ``read``. Already committed batches are skipped."""
        self._write(df.select(*self.schema.names), batch_id, self._live(), n_kept=0)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key, into which each batch is upserted exactly once.

    ``merge`` maps each non-key column to an associative and commutative aggregate, such as sum or max.
    Merged rows that do not satisfy the ``keep`` predicate are deleted.

    Parquet cannot be updated in place, and rewriting a large table for every small batch would make write
    cost grow with the history. A large version is therefore compacted only once the combined size of later
    versions reaches its own; until then, ``read`` merges them. This limits write amplification to one
    rewrite per row each time the table doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: dict[str, Column],
        keep: Column | None = None,
        sort_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._keep = keep
        self._sort_by = sort_by

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_versions = self._live()
        return (
            self.reduce(self._read(live_versions))
            if len(live_versions) > 1
            else self._read(live_versions)
        )

    def reduce(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate rows with the table's columns into one row per key and apply the ``keep`` predicate."""
        key_cols = [name for name in self.schema.names if name not in self._merge]
        merged_df = changes_df.groupBy(*key_cols).agg(
            *(expr.alias(name) for name, expr in self._merge.items())
        )
        filtered_df = merged_df if self._keep is None else merged_df.filter(self._keep)
        return filtered_df.select(*self.schema.names)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically merge the changes into the table. Already committed batches are skipped."""
        live_versions = self._live()
        n_kept = n_versions_left_alone(
            [version.folder.size() for version in live_versions]
        )
        changes_df = changes_df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if versions_to_compact := live_versions[n_kept:]:
            changes_df = changes_df.unionByName(self._read(versions_to_compact))
        df = self.reduce(changes_df)
        self._write(
            df.sortWithinPartitions(self._sort_by) if self._sort_by else df,
            batch_id,
            live_versions,
            n_kept,
        )


def n_versions_left_alone(sizes: Sequence[int]) -> int:
    """Return how many of the oldest versions can skip compaction.

    Each must exceed both ``ALWAYS_REWRITE_BYTES`` and the combined size of all later versions.
    """
    for index, size in enumerate(sizes):
        if size <= max(ALWAYS_REWRITE_BYTES, sum(sizes[index + 1 :])):
            return index
    return len(sizes)
