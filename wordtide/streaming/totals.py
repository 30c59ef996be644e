"""Streaming jobs that maintain running per-word aggregates over the lifetime of a stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, zeroifnull

from wordtide.operators.counts import count_words, explode_words
from wordtide.operators.lookup import Lookup
from wordtide.operators.ranking import LIST_LENGTH, most_frequent
from wordtide.schemas import INT, LONG, MESSAGE_KEY, STRING, TIMESTAMP, build_schema
from wordtide.sinks.versioned import SnapshotTable, UpsertTable
from wordtide.streaming.base import StreamJob, cached

WORD_TOTALS_SCHEMA = build_schema(
    word=STRING, total=LONG, first_seen=TIMESTAMP, last_seen=TIMESTAMP
)
NEW_WORDS_SCHEMA = build_schema(
    word=STRING,
    total=LONG,
    arrived_at=TIMESTAMP,
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
)
LEADERBOARD_SCHEMA = build_schema(topic=STRING, place=INT, word=STRING, total=LONG)
HEAVY_HITTERS_SCHEMA = build_schema(word=STRING, estimate=LONG, n_words=LONG)

# Sort order used to pick the earliest message.
FIRST_MESSAGE_COLUMNS = ("arrived_at", *MESSAGE_KEY)


class WordTotals(StreamJob):
    """Upserts every batch into ``totals``: each word's count and its first and last seen timestamps."""

    columns = ("arrived_at", "payload")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        merge_exprs = {
            "total": F.sum("total"),
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
        }
        self.totals = UpsertTable(
            spark, self.table_path("totals"), WORD_TOTALS_SCHEMA, merge_exprs
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_time = col("arrived_at")
        metric_cols = [
            lit(1).alias("total"),
            arrival_time.alias("first_seen"),
            arrival_time.alias("last_seen"),
        ]
        self.totals.upsert(explode_words(batch, metric_cols), batch_id)


class NewWords(StreamJob):
    """Maintains ``new_words``: the words not in ``known``, each with its total count and earliest message."""

    columns = (*FIRST_MESSAGE_COLUMNS, "payload")

    def __init__(self, spark: SparkSession, folder: str, known: DataFrame):
        super().__init__(spark, folder)
        first_message = F.min(struct(*FIRST_MESSAGE_COLUMNS))
        merge_exprs = {
            "total": F.sum("total"),
            **{name: first_message[name] for name in FIRST_MESSAGE_COLUMNS},
        }
        self.new_words = UpsertTable(
            spark, self.table_path("new_words"), NEW_WORDS_SCHEMA, merge_exprs
        )
        self._known = self.frozen_lookup(
            "known_words", known.select("word").distinct(), ["word"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Counts and timestamps use hash aggregation. Only messages at a new word's earliest timestamp need a sort.
        with cached(batch) as messages_df:
            words_df = explode_words(messages_df, FIRST_MESSAGE_COLUMNS)
            agg_exprs = [
                count("*").alias("total"),
                F.min("arrived_at").alias("arrived_at"),
            ]
            new_words_df = (
                words_df.groupBy("word")
                .agg(*agg_exprs)
                .join(self._known.table, "word", "anti")
            )
            with Lookup(new_words_df, ["word", "arrived_at"]) as first_seen_lookup:
                first_message = F.min(struct(*MESSAGE_KEY))
                by_word = first_seen_lookup.attach(words_df).groupBy(
                    *new_words_df.columns
                )
                self.new_words.upsert(
                    by_word.agg(
                        *(first_message[name].alias(name) for name in MESSAGE_KEY)
                    ),
                    batch_id,
                )


class TopicLeaderboard(StreamJob):
    """Publishes the running top ``k`` words per topic to ``leaders`` after every batch.

    Spark's state store holds all totals and emits those updated by a batch. Totals only increase, so the
    new top k can be computed from the updated rows and the previous top k, without scanning the full vocabulary.
    """

    columns = ("topic", "payload")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_LENGTH):
        super().__init__(spark, folder)
        self.leaders = SnapshotTable(
            spark, self.table_path("leaders"), LEADERBOARD_SCHEMA
        )
        self._k = k

    def prepare(self, source: DataFrame) -> DataFrame:
        return count_words(source, ["topic"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates_df = most_frequent(batch, ["topic"], self._k).unionByName(
            self.leaders.read()
        )
        latest_totals_df = candidates_df.groupBy("topic", "word").agg(
            F.max("total").alias("total")
        )
        # Replaying a batch is idempotent, but it must not be skipped: Spark only commits state as the batch is read.
        self.leaders.replace(most_frequent(latest_totals_df, ["topic"], self._k))


class HeavyHitters(StreamJob):
    """Tracks words whose relative frequency exceeds ``share``, using a fixed-size summary.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., 2012): add a batch to the counters,
    keep the top k + 1, and decrement them all by the smallest. Regardless of batch boundaries, an estimate
    undercounts by at most 1 / (k + 1) of all occurrences. This error bound is set to one eighth of ``share``.
    """

    columns = ("payload",)

    def __init__(self, spark: SparkSession, folder: str, share: float = 0.002):
        super().__init__(spark, folder)
        self.summary = SnapshotTable(
            spark, self.table_path("summary"), HEAVY_HITTERS_SCHEMA
        )
        self.n_counters = int(8 / share)
        self._share = share

    def heavy_words(self) -> DataFrame:
        """Return every word whose relative frequency reaches ``share``, and none below 75% of that threshold."""
        return self.summary.read().filter(
            col("estimate") >= 0.75 * self._share * col("n_words")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_df = self.summary.read()
        counters_df = (
            explode_words(batch, [lit(1).alias("estimate")])
            .unionByName(previous_df.drop("n_words"))
            .groupBy("word")
            .agg(F.sum("estimate").alias("estimate"))
        )
        # Every occurrence is either in the counters or was discarded earlier, so the total needs no second batch scan.
        n_discarded = previous_df.agg(
            zeroifnull(F.max("n_words") - F.sum("estimate"))
        ).scalar()
        n_words = counters_df.agg(F.sum("estimate")).scalar() + n_discarded
        top_df = counters_df.orderBy(desc("estimate"), "word").limit(
            self.n_counters + 1
        )
        global_window = Window.partitionBy()
        decrement = when(
            count("*").over(global_window) > self.n_counters,
            F.min("estimate").over(global_window),
        ).otherwise(0)
        self.summary.replace(
            top_df.withColumns(
                {"estimate": col("estimate") - decrement, "n_words": n_words}
            ),
            batch_id,
        )
