"""Streaming jobs that track state per message key. Null keys are filtered out; an empty key is valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from wordtide.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    bucket_number,
    micros_between,
)
from wordtide.functions.text import word_total
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.counts import explode_words
from wordtide.operators.lookup import Lookup
from wordtide.schemas import LONG, PARTITION_KEY, STRING, TIMESTAMP, build_schema
from wordtide.sinks.sliced import collect_distinct_slices
from wordtide.sinks.versioned import UpsertTable
from wordtide.streaming.base import StreamJob

ACTIVITY_SCHEMA = build_schema(
    msg_key=STRING,
    slice=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_messages=LONG,
    n_words=LONG,
)
MESSAGE_STATE_SCHEMA = build_schema(msg_offset=LONG, payload=STRING)
COUNTED_MESSAGES_SCHEMA = build_schema(
    slice=LONG,
    topic=STRING,
    partition_id=LONG,
    msg_key=STRING,
    message=MESSAGE_STATE_SCHEMA,
)
TOPIC_TOTALS_SCHEMA = build_schema(topic=STRING, word=STRING, total=LONG)
STATE_KEY = (*PARTITION_KEY, "msg_key")
BUCKETED_STATE_KEY = ("slice", *STATE_KEY)
N_KEY_BUCKETS = 1 << 12


class KeySessions(StreamJob):
    """Sessionizes messages by key. A session ends after more than ``gap_seconds`` of inactivity.

    Rows are pre-aggregated by key and time bucket, with the bucket width equal to the gap. A bucket cannot span two
    sessions, so this is lossless: a late row can still merge two sessions, and even a hot key has one row per bucket.
    """

    columns = ("msg_key", "arrived_at", "payload")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 5 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._merge = {
            "first_at": F.min("first_at"),
            "last_at": F.max("last_at"),
            "n_messages": F.sum("n_messages"),
            "n_words": F.sum("n_words"),
        }
        self.activity = UpsertTable(
            spark, self.table_path("activity"), ACTIVITY_SCHEMA, self._merge
        )

    def sessions(self) -> DataFrame:
        """Return one row per session, including open ones. Each key's history is chunked by day for parallelism."""
        key_window = ChunkedWindow(
            ["msg_key"], ["slice"], bucket_number(col("first_at"), SECONDS_PER_DAY)
        )
        activity_df = key_window.max_before(
            self.activity.read(), col("last_at"), "last_before"
        )
        is_same_session = (
            micros_between(col("last_before"), col("first_at"))
            <= self._gap_seconds * MICROS_PER_SECOND
        )
        session_start = when(is_same_session, None).otherwise(col("slice"))
        return (
            key_window.max_before(activity_df, session_start, "last_opening")
            .groupBy(
                "msg_key", coalesce(session_start, "last_opening").alias("session")
            )
            .agg(*(agg_expr.alias(name) for name, agg_expr in self._merge.items()))
            .drop("session")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        arrival_time = col("arrived_at")
        return source.filter(col("msg_key").isNotNull()).select(
            "msg_key",
            bucket_number(arrival_time, self._gap_seconds).alias("slice"),
            arrival_time.alias("first_at"),
            arrival_time.alias("last_at"),
            lit(1).alias("n_messages"),
            word_total(col("payload")).alias("n_words"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.activity.upsert(batch, batch_id)


class LatestPerKeyCounts(StreamJob):
    """Maintains ``counts`` over only the latest message (highest offset) per key and partition.

    Spark's state store holds the latest message per key and emits it for the keys in the batch. Its words are
    added, and those of the key's previously counted message are retracted. A null payload is a tombstone: it deletes
    the key and is retained, so an older message that arrives late cannot restore it.

    The counted messages are stored in a table sorted by key hash bucket. Each batch filters on its own
    buckets when there are few of them, which enables Parquet data skipping.
    """

    columns = (*STATE_KEY, *MESSAGE_STATE_SCHEMA.names)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark,
            self.table_path("counts"),
            TOPIC_TOTALS_SCHEMA,
            {"total": F.sum("total")},
            keep=col("total") != 0,
        )
        self._counted = UpsertTable(
            spark,
            self.table_path("counted"),
            COUNTED_MESSAGES_SCHEMA,
            {"message": F.max("message")},
            sort_by="slice",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        keyed_df = source.filter(col("msg_key").isNotNull()).select(
            pmod(xxhash64(*STATE_KEY), lit(N_KEY_BUCKETS)).alias("slice"),
            *STATE_KEY,
            struct(*MESSAGE_STATE_SCHEMA.names).alias("message"),
        )
        return self._counted.reduce(keyed_df)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be fully consumed, because Spark only commits state as the batch is read.
        with Lookup(batch, BUCKETED_STATE_KEY) as batch_lookup:
            latest_msg = col("message")
            previous_msg = col("held")
            joined_df = batch_lookup.table.join(
                self._held(batch_lookup), list(BUCKETED_STATE_KEY), "left"
            )
            changed_df = joined_df.filter(
                ~latest_msg["msg_offset"].eqNullSafe(previous_msg["msg_offset"])
            )
            signed_payloads = stack(
                lit(2), latest_msg["payload"], lit(1), previous_msg["payload"], lit(-1)
            )
            deltas_df = explode_words(
                changed_df.select("topic", signed_payloads.alias("payload", "total")),
                ["topic", "total"],
            )
            # Upsert the counts first: after a crash between the writes, the messages to retract must still be available.
            self.counts.upsert(deltas_df, batch_id)
            self._counted.upsert(batch_lookup.table, batch_id)

    def _held(self, batch_lookup: Lookup) -> DataFrame:
        """Return previously counted messages as ``held``, filtered to the batch's keys if those can be broadcast."""
        counted_df = self._counted.read().withColumnRenamed("message", "held")
        if not batch_lookup.fits_broadcast:
            return counted_df
        bucket_ids = collect_distinct_slices(batch_lookup.table)
        if len(bucket_ids) < N_KEY_BUCKETS // 4:
            counted_df = counted_df.filter(col("slice").isin(bucket_ids))
        return batch_lookup.attach(counted_df, "semi")
