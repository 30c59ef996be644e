"""The main streaming job: count the words in each batch, append the counts to a table, then commit the offsets."""

import json
import logging
import reprlib
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wordtide.folder import Folder
from wordtide.operators.lookup import Lookup
from wordtide.operators.positions import (
    resolve_saved_positions,
    filter_from_positions,
    get_latest_polls,
    with_idle_ranges,
)
from wordtide.operators.tally import (
    extract_offset_ranges,
    extract_read_bitmaps,
    tallied_words,
    aggregate_batch,
)
from wordtide.schemas import (
    BATCH_READS_SCHEMA,
    MESSAGE_KEY,
    PARTITION_KEY,
    POSITIONS_SCHEMA,
)
from wordtide.settings import MAX_FILES_PER_BATCH, PREVIEW_ROWS
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.counts import CountsTable, sum_batch_counts, to_stored_counts
from wordtide.sinks.ledger import Ledger
from wordtide.sinks.staging import Journal
from wordtide.sinks.versioned import SnapshotTable
from wordtide.streaming.base import StreamJob, UnsafeStartError, cached, with_batch_time

log = logging.getLogger(__name__)


class WordCountJob(StreamJob):
    """Appends per-batch word counts to ``counts``, then commits an offset range per known partition to ``ledger``.

    ``counts`` uses one of the schemas in ``wordtide.schemas``; with a ``topic`` column, words are counted
    per topic. The job starts from the first of these that exists: its checkpoint, the ledger's positions,
    ``initial_positions``, or the source's starting offsets.

    ``topics`` restricts counting to the given topics. When they change, the job creates a new checkpoint and resumes
    from the ledger, so an added topic is read from the beginning and a removed one keeps its position.

    Without a checkpoint, the job fails to start if the table has batches newer than the ledger, as it could count
    their messages twice. ``trust_ledger`` skips this check and is intended for taking over another job's tables.

    A broker delivers complete offset ranges. File sources may contain duplicate or out-of-order rows, in which case
    recounting a missing batch exactly requires ``record_reads``, which saves every consumed offset to ``reads``.

    Spark's progress reports include each batch's message and payload counts as the observed metric 'batch'.
    """

    columns = (*MESSAGE_KEY, "payload")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counts: CountsTable,
        ledger: Ledger | None = None,
        *,
        topics: Sequence[str] | None = None,
        initial_positions: DataFrame | None = None,
        trust_ledger: bool = False,
        record_reads: bool = False,
        max_files: int = MAX_FILES_PER_BATCH,
    ):
        super().__init__(spark, folder)
        self.counts = counts
        self.ledger = ledger or Ledger(spark, self.table_path("ledger"))
        self.reads = BatchTable(
            spark, f"{self.ledger.folder.path}_reads", BATCH_READS_SCHEMA
        )
        self.folds = Journal(
            Folder(spark, f"{self.ledger.folder.path}_folds"), self._apply_fold
        )
        self.first_batch_id = 0
        self.start_positions: Lookup | None = None
        self._topics = None if topics is None else sorted(set(topics))
        self._initial_positions = initial_positions
        self._trust_ledger = trust_ledger
        self._record_reads = record_reads
        self._max_files = max_files
        self._is_recovered = False
        self._last_saved_id: int | None = None
        self._logged_topics: set[str] = set()
        if topics is not None:
            self.checkpoint = self._checkpoint_for_topics()

    def totals(self) -> DataFrame:
        """Return the ``total`` across all batches, per word or per topic and word."""
        self.folds.finish()
        return sum_batch_counts(self.counts)

    def stored_counts(self) -> DataFrame:
        """Return the counts with batch timestamps from the ledger, in the schema that audits and reports expect."""
        self.folds.finish()
        batch_ts_lookup = Lookup(
            self.ledger.read()
            .groupBy("batch_id")
            .agg(F.min("batch_ts").alias("cut_at")),
            ["batch_id"],
        )
        column_names = self.counts.schema.names
        time_col = col("batch_ts" if "batch_ts" in column_names else "cut_at")
        count_col = col(column_names[-1])
        joined_df = batch_ts_lookup.attach(self.counts.read(), "left")
        return joined_df.select(
            "batch_id",
            time_col.alias("batch_ts"),
            "word",
            count_col.alias("word_count"),
        )

    def last_folded_id(self) -> int:
        """Return the id of the last compacted batch, or -1 if no compaction has run."""
        return max(map(_parse_compacted_batch_id, self.folds.applied()), default=-1)

    def recover(
        self, polls: DataFrame | None = None, skip_backlog: bool = True
    ) -> None:
        """Resolve the first batch id and the starting offsets.

        Both are chosen when a checkpoint is created and stored with it, because a replayed batch must get the
        same id and the same rows even if the ledger has advanced.

        If the source's ``polls`` are given, an out-of-range position is reset to the earliest available offset. A job
        with no positions then starts at the latest offsets, unless ``skip_backlog`` is false.
        """
        if self._is_recovered:
            return
        self.folds.finish()
        start_table = SnapshotTable(
            self.spark, (self.checkpoint / "origin").path, POSITIONS_SCHEMA
        )
        if not self.has_checkpoint():
            first_batch_id, positions_df = self._choose_origin(polls, skip_backlog)
            if positions_df is not None or first_batch_id:
                start_table.replace(
                    (
                        start_table.read().limit(0)
                        if positions_df is None
                        else positions_df
                    ),
                    first_batch_id,
                )
        if (version := start_table.version()) is not None:
            self.first_batch_id = version
            self.start_positions = Lookup(
                start_table.read(), PARTITION_KEY, stored=True
            )
        self._log_positions()
        self._is_recovered = True

    def prepare(self, source: DataFrame) -> DataFrame:
        subscribed_df = (
            source
            if self._topics is None
            else source.filter(col("topic").isin(self._topics))
        )
        metrics = [count("*").alias("n_messages"), count("payload").alias("n_payloads")]
        return with_batch_time(subscribed_df).observe("batch", *metrics)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ledger_batch_id = self.first_batch_id + batch_id
        if self.ledger.has_written(ledger_batch_id):
            return
        if self.start_positions is not None:
            batch = filter_from_positions(batch, self.start_positions)
        with cached(
            aggregate_batch(
                batch, "topic" in self.counts.schema.names, self._record_reads
            )
        ) as agg_df:
            self._write_counts(tallied_words(agg_df), ledger_batch_id)
            if self._record_reads:
                self.reads.write(ledger_batch_id, extract_read_bitmaps(agg_df))
            self._save_position(extract_offset_ranges(agg_df), ledger_batch_id)
            if self._topics is None and self.start_positions is not None:
                self._log_unplaced(
                    row.topic
                    for row in extract_offset_ranges(agg_df)
                    .select("topic")
                    .distinct()
                    .collect()
                )

    def _checkpoint_for_topics(self) -> Folder:
        """Record each subscription change as a numbered marker and return the checkpoint folder for that number."""
        markers_dir = self.folder / "subscriptions"
        digest = sha256(json.dumps(self._topics).encode()).hexdigest()
        markers = markers_dir.glob("*")
        version = (
            len(markers) - 1
            if markers and markers[-1].name.endswith(digest)
            else len(markers)
        )
        (markers_dir / f"{version:06d}_{digest}").create()
        return self.folder / f"checkpoint_{version}" if version else self.checkpoint

    def _choose_origin(
        self, polls: DataFrame | None, skip_backlog: bool
    ) -> tuple[int, DataFrame | None]:
        last_counted_id = self.counts.last_batch_id()
        last_committed_id = self.ledger.last_batch_id()
        has_uncommitted = last_counted_id is not None and (
            last_committed_id is None or last_counted_id > last_committed_id
        )
        if has_uncommitted and not self._trust_ledger:
            raise UnsafeStartError(
                f"the table holds batch {last_counted_id}, but no saved position accounts for it"
            )
        next_id = 1 + max(
            last_id
            for last_id in (-1, last_counted_id, last_committed_id)
            if last_id is not None
        )
        saved_offsets_df = self.ledger.positions()
        start_offsets_df = (
            self._initial_positions if saved_offsets_df is None else saved_offsets_df
        )
        if polls is not None:
            start_offsets_df = _resolve_start_offsets(
                polls, start_offsets_df, skip_backlog
            )
        if start_offsets_df is saved_offsets_df:
            return next_id, saved_offsets_df
        # Commit the starting offsets as an empty batch, so they survive checkpoint loss before the first message.
        self.ledger.commit(next_id, with_idle_ranges(None, start_offsets_df))
        if not self.ledger.has_written(next_id):
            return next_id, None
        self._last_saved_id = next_id
        return next_id + 1, self.ledger.positions_after(next_id)

    def _log_positions(self) -> None:
        if (
            self._topics is None
            and self.start_positions is None
            and not log.isEnabledFor(logging.INFO)
        ):
            return
        positions_df = self.ledger.positions()
        for topic, partition_id, next_offset in (
            () if positions_df is None else positions_df.toLocalIterator()
        ):
            log.info(
                "loaded the position of %r partition %d: offset %d",
                topic,
                partition_id,
                next_offset,
            )
            self._logged_topics.add(topic)
        self._log_unplaced(self._topics or ())

    def _log_unplaced(self, topics: Iterable[str]) -> None:
        """Warn once per topic with no saved position: at startup if explicitly listed, otherwise on its first batch."""
        for topic in sorted(set(topics) - self._logged_topics):
            log.warning(
                "topic %r has no saved position and is read from its beginning", topic
            )
            self._logged_topics.add(topic)

    def _write_counts(self, totals: DataFrame, batch_id: int) -> None:
        # The preview populates the cache at full parallelism, so the coalesce below does not slow the aggregation.
        preview = totals.orderBy(desc("total"), "word", "topic").take(PREVIEW_ROWS)
        if not preview:
            log.info("batch %d has no words", batch_id)
            return
        self.counts.write(
            batch_id,
            to_stored_counts(totals, self.counts.schema).coalesce(self._max_files),
        )
        print(
            "\n".join([f"batch {batch_id}", *map(_format_preview_line, preview)]),
            flush=True,
        )

    def _save_position(self, ranges_df: DataFrame, batch_id: int) -> None:
        if self._last_saved_id == batch_id - 1 and self.ledger.has_written(
            batch_id - 1
        ):
            saved_offsets_df = self.ledger.positions_after(batch_id - 1)
        else:
            saved_offsets_df = self.ledger.positions()
        self.ledger.commit(batch_id, with_idle_ranges(ranges_df, saved_offsets_df))
        self._last_saved_id = batch_id

    def _apply_fold(self, entry: Folder) -> None:
        for name, table in (("counts", self.counts), ("ledger", self.ledger)):
            table.retire_through(_parse_compacted_batch_id(entry))
            table.write(
                _parse_compacted_batch_id(entry), (entry / name).read(table.schema)
            )
        self.reads.retire_through(_parse_compacted_batch_id(entry))


def _resolve_start_offsets(
    polls: DataFrame, saved_offsets_df: DataFrame | None, skip_backlog: bool
) -> DataFrame:
    latest_offsets_df = get_latest_polls(polls).select(
        *PARTITION_KEY, col("latest_offset").alias("next_offset")
    )
    if skip_backlog and (saved_offsets_df is None or saved_offsets_df.isEmpty()):
        return latest_offsets_df
    resolved_df = resolve_saved_positions(
        latest_offsets_df.limit(0) if saved_offsets_df is None else saved_offsets_df,
        polls,
    )
    for row in resolved_df.filter(
        col("saved_offset") != col("next_offset")
    ).toLocalIterator():
        n_lost = max(row.next_offset - row.saved_offset, 0)
        log.warning(
            "%r partition %d no longer holds offset %d and is reset to %d; %d offsets are lost",
            *row,
            n_lost,
        )
    return resolved_df


def _parse_compacted_batch_id(entry: Folder) -> int:
    return int(entry.name.partition("_")[0])


def _format_preview_line(row: Row) -> str:
    return f"{row.total:>12} {reprlib.repr(row.word)}" + (
        "" if row.topic is None else f" in {row.topic!r}"
    )
