"""Update table partitions by staging and renaming, without writing directly to the table directory."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from wordtide.folder import Folder
from wordtide.workspace import make_unique_name

log = logging.getLogger(__name__)


class StagingArea:
    """A hidden sibling directory where partitions are fully written before being renamed into the table.

    Only data written by the current run is ever deleted. Partitions from earlier runs are archived under
    ``superseded`` when removed, and partial writes from killed runs remain under ``drafts``. Neither is
    visible to readers.
    """

    def __init__(self, table: Folder):
        self.table = table
        self.folder = table.parent / f".{table.name}.staging"

    def publish(self, df: DataFrame, *partition_cols: str, **options: str) -> list[str]:
        """Write ``df`` partitioned by ``partition_cols``, overwriting matching partitions, and return their names."""
        staged_dir, partitions = self._drafted(df, *partition_cols, **options)
        self.adopt(staged_dir, partitions)
        staged_dir.discard()
        return partitions

    def adopt(self, staged_dir: Folder, partitions: Iterable[str]) -> None:
        """Move the given partitions of a completed write into the table, replacing any that already exist."""
        for partition in partitions:
            target = self.table / partition
            self.retire(target)
            target.parent.create()
            (staged_dir / partition).rename(target)

    def extend(self, df: DataFrame, partition_col: str) -> None:
        """Append ``df`` partitioned by ``partition_col``. Existing partitions only receive fully written files."""
        staged_dir, partitions = self._drafted(df, partition_col)
        for partition in partitions:
            is_new = not (self.table / partition).exists()
            for path in (
                [partition] if is_new else staged_dir.matches(f"{partition}/*.parquet")
            ):
                (staged_dir / path).rename(self.table / path)
        staged_dir.discard()

    def replace(
        self, partitions: Iterable[str], df: DataFrame, *partition_cols: str
    ) -> None:
        """Overwrite the given partitions with ``df``, removing any that receive no rows."""
        for empty_partition in set(partitions) - set(self.publish(df, *partition_cols)):
            self.retire(self.table / empty_partition)

    def retire(self, folder: Folder) -> None:
        """Atomically move a directory out of the table, if it exists."""
        if not folder.exists():
            return
        archive_dir = (self.folder / "superseded").create() / make_unique_name(
            folder.name
        )
        folder.rename(archive_dir)
        if archive_dir.is_own():
            archive_dir.discard()
        else:
            log.info("%s is superseded and kept as %s", folder.path, archive_dir.path)

    def clear(self) -> None:
        """Delete this run's failed staged writes and warn about those of other runs. Do not call during a write."""
        for staged_dir in (self.folder / "drafts").glob("*"):
            if staged_dir.is_own():
                staged_dir.discard()
            else:
                log.warning("%s was left by another run", staged_dir.path)

    def _drafted(
        self, df: DataFrame, *partition_cols: str, **options: str
    ) -> tuple[Folder, list[str]]:
        staged_dir = self.folder / "drafts" / make_unique_name("write")
        staged_dir.write(df, *partition_cols, **options)
        return staged_dir, staged_dir.matches(
            "/".join(f"{column}=*" for column in partition_cols)
        )


class Journal:
    """A write-ahead log that makes multi-directory changes recoverable after an interruption.

    All data for a change is persisted as an entry before any target directory is modified. ``apply`` must be
    idempotent, because an entry is replayed until it has been applied successfully.
    """

    def __init__(self, folder: Folder, apply: Callable[[Folder], None]):
        self._folder = folder
        self._apply = apply

    def commit(self, label: str, *partition_by: str, **tables: DataFrame) -> None:
        """Write each table under its name in a new entry prefixed with ``label``, then apply the entry.

        Each table is partitioned by whichever ``partition_by`` columns it contains.
        """
        entry = self._folder / make_unique_name(label)
        for name, df in tables.items():
            (entry / name).write(
                df, *(column for column in partition_by if column in df.columns)
            )
        (entry / "prepared").create()
        self.finish()
        for name in tables:
            (entry / name).discard()

    def finish(self) -> None:
        """Apply all entries that are prepared but not yet marked as applied."""
        applied_names = {entry.name for entry in self.applied()}
        for entry in self._folder.glob("*/prepared"):
            if entry.name not in applied_names:
                self._apply(entry)
                (entry / "applied").create()

    def applied(self) -> list[Folder]:
        """Return the entries that were applied successfully."""
        return self._folder.glob("*/applied")
