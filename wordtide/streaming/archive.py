"""Archive the raw stream, so that batches can be recounted after their messages expire from the broker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.functions import blocks
from wordtide.functions.clock import SECONDS_PER_HOUR, bucket_number, utc_date
from wordtide.functions.text import safe_name
from wordtide.operators.coverage import build_coverage_bitmaps
from wordtide.operators.lookup import Lookup
from wordtide.operators.offsets import BLOCK_KEY, build_offset_bitmaps
from wordtide.operators.repair import proven_batches
from wordtide.schemas import DATE, LONG, MESSAGES_SCHEMA, STRING, build_schema
from wordtide.sinks.sliced import SlicedTable, collect_distinct_slices
from wordtide.sinks.staging import Journal, StagingArea
from wordtide.sinks.versioned import SnapshotTable
from wordtide.streaming.base import StreamJob, cached
from wordtide.workspace import materialize

ARCHIVE_PARTITION_SCHEMA = build_schema(
    topic_folder=STRING, arrival_date=DATE, batch=LONG
)
ARCHIVED_MESSAGES_SCHEMA = StructType([*MESSAGES_SCHEMA, *ARCHIVE_PARTITION_SCHEMA])
ARCHIVED_BLOCKS_SCHEMA = build_schema(
    topic=STRING, partition_id=LONG, block=LONG, present=LONG
)


class MessageArchive(StreamJob):
    """Stores deduplicated raw messages, partitioned by topic and UTC arrival date.

    A bitmap index holds one bit per archived message. Duplicates have the same arrival time, so a batch reads
    only the hourly index slices that its rows fall in, no matter how late a duplicate is delivered. Pruning does not
    modify the index, so a late duplicate of a pruned message is not archived again.

    Topic directory names are sanitized, so topics that differ only in case do not collide on any file system.
    """

    columns = tuple(MESSAGES_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = Folder(spark, self.table_path("messages")).create()
        self._staging = StagingArea(self.archive)
        self._index = SlicedTable(
            spark, self.table_path("index"), ARCHIVED_BLOCKS_SCHEMA
        )
        self._proven = SnapshotTable(
            spark, self.table_path("proven_batches"), build_schema(batch_id=LONG)
        )
        self._prunings = Journal(self.folder / "prunings", self._apply_pruning)

    def messages(self, topic: str | None = None) -> DataFrame:
        """Return archived messages with their ``arrival_date``. If ``topic`` is given, read only its partitions."""
        self._prunings.finish()
        df = self.archive.read(ARCHIVED_MESSAGES_SCHEMA)
        if topic is not None:
            df = df.filter(col("topic_folder") == safe_name(lit(topic)))
        return df.select(*MESSAGES_SCHEMA.names, "arrival_date")

    def inventory(self) -> DataFrame:
        """Return the message count, non-null payload count and total payload bytes per topic and arrival date."""
        return (
            self.messages()
            .groupBy("topic", "arrival_date")
            .agg(
                count("*").alias("n_messages"),
                count("payload").alias("n_payloads"),
                zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            )
        )

    def recountable(self, ledger: DataFrame) -> DataFrame:
        """Return the ledger without verified batches, which may have been pruned. Repairs must use only these rows."""
        return Lookup(self._proven.read(), ["batch_id"], stored=True).attach(
            ledger, "anti"
        )

    def prune(self, ledger: DataFrame, counts: DataFrame) -> DataFrame:
        """Delete messages covered only by verified batches, whose stored ``counts`` match a recount from the archive.

        Verified batches are recorded first, and only partitions with deletions are rewritten. Pruning is idempotent,
        and an interrupted run is completed the next time the archive is used.

        Returns the offset bitmaps of the remaining messages, in the format of ``build_offset_bitmaps``.
        """
        messages = self.messages()
        self._proven.replace(
            self._proven.read().union(
                proven_batches(counts, self.recountable(ledger), messages)
            )
        )
        verified = Lookup(
            self._proven.read().withColumn("proven", lit(True)),
            ["batch_id"],
            stored=True,
        )
        coverage = build_coverage_bitmaps(
            messages,
            verified.attach(ledger, "left").fillna({"proven": False}),
            ["proven"],
        )

        def covered_by(batch_filter: Column) -> Column:
            return zeroifnull(bit_or(when(batch_filter, col("covered"))))

        prunable = (
            covered_by(col("proven"))
            .bitwiseAND(bitwise_not(covered_by(~col("proven"))))
            .alias("present")
        )
        with Lookup(
            coverage.groupBy(*BLOCK_KEY).agg(prunable).filter(col("present") != 0),
            BLOCK_KEY,
        ) as deletions:
            archive_df = self.archive.read(ARCHIVED_MESSAGES_SCHEMA)
            bitmaps = materialize(_build_folder_bitmaps(archive_df, deletions))
            self._thin_out(archive_df, bitmaps, deletions)
        return (
            bitmaps.filter(col("staying") != 0)
            .groupBy(*BLOCK_KEY)
            .agg(bit_or("staying").alias("present"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sliced_df = batch.withColumn(
            "slice", bucket_number(col("arrived_at"), SECONDS_PER_HOUR)
        )
        offset_bit = blocks.single_slot_bitmap(blocks.slot_index(col("msg_offset")))
        agg_exprs = [bit_xor(offset_bit).alias("odd"), count("*").alias("n_rows")]
        with (
            cached(sliced_df) as messages,
            cached(build_offset_bitmaps(messages, ["slice"], agg_exprs)) as bitmaps,
        ):
            index_df = self._index.read_slices(
                collect_distinct_slices(bitmaps), batch_id - 1
            )
            index_by_block = index_df.join(bitmaps, list(BLOCK_KEY), "semi").groupBy(
                *BLOCK_KEY
            )
            with (
                Lookup(
                    index_by_block.agg(bit_or("present").alias("present")), BLOCK_KEY
                ) as archived_offsets,
                Lookup(
                    _find_candidate_duplicate_offsets(bitmaps), BLOCK_KEY
                ) as duplicate_candidates,
            ):
                new_df = _with_membership_flag(
                    _with_membership_flag(messages, archived_offsets)
                    .filter("NOT is_among")
                    .select(*MESSAGES_SCHEMA.names),
                    duplicate_candidates,
                )
                deduplicated_df = new_df.filter("NOT is_among").union(
                    new_df.filter("is_among").distinct()
                )
                self._store(deduplicated_df.drop("is_among"), batch_id)
            self._index.write(batch_id, bitmaps)

    def _thin_out(
        self, archive_df: DataFrame, partition_bitmaps: DataFrame, deletions: Lookup
    ) -> None:
        """Rewrite or remove the archive partitions that have messages to delete according to ``partition_bitmaps``."""
        partition_cols = ARCHIVE_PARTITION_SCHEMA.names
        n_retained = col("n_staying")
        partition_path = concat_ws(
            "/", *(concat(lit(f"{column}="), column) for column in partition_cols)
        )
        partition_counts = partition_bitmaps.groupBy(*partition_cols).agg(
            F.sum(bit_count("present")).alias("n_present"),
            F.sum(bit_count("staying")).alias("n_staying"),
        )
        with Lookup(
            partition_counts.filter(n_retained < col("n_present")), partition_cols
        ) as affected_partitions:
            if affected_partitions.table.isEmpty():
                return
            # Filtering the joined partitions enables dynamic partition pruning by topic, date and batch.
            rewrite_df = affected_partitions.attach(archive_df).filter(n_retained > 0)
            retained_df = (
                _with_membership_flag(rewrite_df, deletions)
                .filter("NOT is_among")
                .select(*ARCHIVED_MESSAGES_SCHEMA.names)
            )
            if not deletions.fits_broadcast:
                # The shuffle join has spread each archive partition across all tasks.
                retained_df = retained_df.hint("rebalance", *partition_cols)
            empty_partitions = affected_partitions.table.filter(n_retained == 0).select(
                partition_path.alias("name")
            )
            self._prunings.commit(
                "pruning",
                *partition_cols,
                emptied=empty_partitions,
                staying=retained_df,
            )

    def _apply_pruning(self, journal_entry: Folder) -> None:
        for row in (
            (journal_entry / "emptied")
            .read(build_schema(name=STRING))
            .toLocalIterator()
        ):
            self._staging.retire(self.archive / row.name)
        retained_dir = journal_entry / "staying"
        self._staging.adopt(
            retained_dir,
            retained_dir.matches(
                "/".join(f"{column}=*" for column in ARCHIVE_PARTITION_SCHEMA.names)
            ),
        )

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        partition_exprs = [safe_name(col("topic")), col("arrival_date"), lit(batch_id)]
        output_df = (
            messages.withColumn("arrival_date", utc_date(col("arrived_at")))
            .hint("rebalance", "topic", "arrival_date")
            .withColumns(
                dict(zip(ARCHIVE_PARTITION_SCHEMA.names, partition_exprs, strict=True))
            )
            .sortWithinPartitions(
                *ARCHIVE_PARTITION_SCHEMA.names, "partition_id", "msg_offset"
            )
        )
        self._staging.publish(output_df, *ARCHIVE_PARTITION_SCHEMA.names)


def _find_candidate_duplicate_offsets(batch_bitmaps: DataFrame) -> DataFrame:
    """Return bitmaps of possibly duplicated offsets, based on each block's ``n_rows`` and ``odd`` parity bitmap.

    If one duplicate per even-count offset accounts for all extra rows, only those offsets are duplicated. Otherwise,
    every offset present in the block is a candidate.
    """
    block_stats = batch_bitmaps.groupBy(*BLOCK_KEY).agg(
        bit_or("present").alias("present"),
        bit_xor("odd").alias("odd"),
        F.sum("n_rows").alias("n_rows"),
    )
    even_mask = col("present").bitwiseXOR(col("odd"))
    n_duplicates = col("n_rows") - bit_count("present")
    candidate_mask = when(n_duplicates == bit_count(even_mask), even_mask).otherwise(
        col("present")
    )
    return block_stats.filter(n_duplicates > 0).select(
        *BLOCK_KEY, candidate_mask.alias("present")
    )


def _build_folder_bitmaps(archive_df: DataFrame, deletions: Lookup) -> DataFrame:
    """Build bitmaps of the current (``present``) and retained (``staying``) offsets per archive partition and block."""
    deletions_df = _broadcast_if_small(deletions).withColumnRenamed("present", "spent")
    bitmaps = build_offset_bitmaps(archive_df, ARCHIVE_PARTITION_SCHEMA.names).join(
        deletions_df, list(BLOCK_KEY), "left"
    )
    # Messages without an arrival time are stored in null-date partitions, which are never rewritten.
    delete_mask = zeroifnull(when(col("arrival_date").isNotNull(), col("spent")))
    return bitmaps.withColumn(
        "staying", col("present").bitwiseAND(bitwise_not(delete_mask))
    ).drop("spent")


def _with_membership_flag(messages: DataFrame, bitmaps: Lookup) -> DataFrame:
    """Add an ``is_among`` column that is true if the message's offset is set in its block's ``present`` bitmap."""
    offset = col("msg_offset")
    joined_df = messages.withColumn("block", blocks.block_index(offset)).join(
        _broadcast_if_small(bitmaps), list(BLOCK_KEY), "left"
    )
    is_member = blocks.has_slot(zeroifnull("present"), blocks.slot_index(offset))
    return joined_df.select(*messages.columns, is_member.alias("is_among"))


def _broadcast_if_small(bitmaps: Lookup) -> DataFrame:
    # A block holds at most 64 messages, so there is no need to check for skewed join keys.
    return broadcast(bitmaps.table) if bitmaps.fits_broadcast else bitmaps.table
