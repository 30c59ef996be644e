"""Deduplicate messages before counting words, no matter how late the duplicates are delivered.

No watermark can bound that delay, so a table stores one digest per message indefinitely. Duplicates have the same
event time, or the same arrival time if they have none, so a batch reads only the hourly slices that its rows fall in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from wordtide.functions.clock import SECONDS_PER_HOUR, bucket_number
from wordtide.functions.text import has_words
from wordtide.operators.counts import count_words
from wordtide.schemas import BINARY, MESSAGES_SCHEMA, PARTITION_KEY, build_schema
from wordtide.sinks.counts import TopicCountsTable
from wordtide.sinks.sliced import SlicedTable, collect_distinct_slices
from wordtide.streaming.base import StreamJob, cached


class DeduplicatedCounts(StreamJob):
    """Appends word counts to ``counts``, counting each message once despite broker redeliveries and producer retries.

    Within a partition, messages with a ``ts`` are deduplicated by timestamp, key and payload, regardless of offset.
    Messages without a ``ts`` are identified by their offset.
    """

    columns = tuple(MESSAGES_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = TopicCountsTable(spark, self.table_path("counts"))
        self._seen = SlicedTable(
            spark, self.table_path("digests"), build_schema(digest=BINARY)
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        event_time_micros = unix_micros("ts").alias("sent")
        fallback_offset = when(col("ts").isNull(), col("msg_offset")).alias("offset")
        dedup_key = struct(
            *PARTITION_KEY, event_time_micros, fallback_offset, "msg_key", "payload"
        )
        return source.filter(has_words(col("payload"))).select(
            bucket_number(coalesce("ts", "arrived_at"), SECONDS_PER_HOUR).alias(
                "slice"
            ),
            unhex(sha2(to_json(dedup_key), 256)).alias("digest"),
            "topic",
            "payload",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # distinct() deduplicates map-side before the shuffle, so heavily duplicated messages do not cause skew.
        with cached(batch.distinct()) as messages:
            seen_digests = self._seen.read_slices(
                collect_distinct_slices(messages), batch_id - 1
            )
            with cached(messages.join(seen_digests, "digest", "anti")) as new_messages:
                self.counts.append(batch_id, count_words(new_messages, ["topic"]))
                self._seen.write(batch_id, new_messages)
