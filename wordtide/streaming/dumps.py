"""Scheduled jobs that incrementally ingest exported message files from a landing directory.

Each call to ``load`` processes only the files that previous calls have not read, then stops.
"""

from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, shiftright, xxhash64

from wordtide.operators.counts import count_words
from wordtide.operators.lookup import Lookup
from wordtide.schemas import LONG, PARTITION_KEY, STRING, build_schema
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.counts import TopicCountsTable
from wordtide.sinks.sliced import SlicedTable, collect_distinct_slices
from wordtide.sources import dumps
from wordtide.sources.files import stream_lines
from wordtide.sources.replay import extract_origin
from wordtide.streaming.base import StreamJob, cached

QUARANTINE_SCHEMA = build_schema(
    batch_id=LONG, file_name=STRING, raw_line=STRING, reason=STRING
)
# Each slice of the messages table covers 2^20 offsets of one topic.
OFFSET_BUCKET_BITS = 20


class DumpJob(StreamJob):
    """Validates every line, writing invalid lines to ``quarantine`` and passing valid messages to ``accept``.

    Quarantined lines keep their raw text and source file path. For files written by ``land_lines``, the ``origins``
    lookup replaces that path with the captured file's name.
    """

    columns = ("file_name", "raw_line")

    def __init__(self, spark: SparkSession, folder: str, origins: Lookup | None = None):
        super().__init__(spark, folder)
        self._origins = origins
        self.quarantine = BatchTable(
            spark, self.table_path("quarantine"), QUARANTINE_SCHEMA
        )

    def load(self, landing_path: str) -> Self:
        """Process new files in the landing directory. Nothing is written if there are none."""
        return self.drain(stream_lines(self.spark, landing_path))

    @abstractmethod
    def accept(self, messages: DataFrame, batch_id: int) -> None:
        """Write the messages parsed from a batch's valid lines."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(dumps.parse_lines(batch)) as parsed_df:
            self.quarantine.write(
                batch_id,
                self._named(dumps.get_rejected_lines(parsed_df)).hint("rebalance"),
            )
            self.accept(dumps.get_valid_messages(parsed_df), batch_id)

    def _named(self, lines: DataFrame) -> DataFrame:
        if self._origins is None:
            return lines
        joined_df = self._origins.attach(
            lines.withColumn("origin", extract_origin(col("file_name"))), "left"
        )
        return joined_df.withColumn("file_name", coalesce("captured_name", "file_name"))


class DumpIngest(DumpJob):
    """Loads new messages into the ``messages`` table, deduplicating on all fields.

    The table is sliced by topic and offset range, so a batch reads only the existing slices that it overlaps.
    """

    def __init__(self, spark: SparkSession, folder: str, origins: Lookup | None = None):
        super().__init__(spark, folder, origins)
        self.messages = SlicedTable(
            spark, self.table_path("messages"), dumps.DUMP_MESSAGES_SCHEMA
        )

    def accept(self, messages: DataFrame, batch_id: int) -> None:
        offset_bounds = [
            F.min("msg_offset").alias("lowest"),
            F.max("msg_offset").alias("highest"),
        ]
        messages = messages.withColumn(
            "slice", xxhash64("topic", shiftright("msg_offset", OFFSET_BUCKET_BITS))
        )
        existing_df = self.messages.read_slices(
            collect_distinct_slices(messages), batch_id - 1
        )
        with Lookup(
            messages.groupBy(*PARTITION_KEY).agg(*offset_bounds), PARTITION_KEY
        ) as ranges:
            # Only existing messages within this batch's offset ranges can match, so shuffle only those.
            overlap_df = ranges.attach(existing_df).filter(
                col("msg_offset").between(col("lowest"), col("highest"))
            )
            self.messages.write(
                batch_id,
                _exclude_existing_messages(
                    messages, overlap_df.select(*messages.columns)
                ),
            )


class DumpWordCount(DumpJob):
    """Appends word counts for all valid lines to ``counts``, without deduplication."""

    def __init__(self, spark: SparkSession, folder: str, origins: Lookup | None = None):
        super().__init__(spark, folder, origins)
        self.counts = TopicCountsTable(spark, self.table_path("counts"))

    def accept(self, messages: DataFrame, batch_id: int) -> None:
        self.counts.append(batch_id, count_words(messages, ["topic"]))


def _exclude_existing_messages(
    messages: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return distinct messages not in ``existing_df``. Unlike an anti join, this deduplicates before the shuffle."""
    flagged_df = messages.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return (
        flagged_df.groupBy(*messages.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
