"""Traffic metrics for a log: batch sizes, idle periods and load distribution."""

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from wordtide.functions import blocks
from wordtide.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    arrival_minute,
    bucket_number,
    micros_between,
)
from wordtide.functions.text import has_words, word_total, words
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.counts import explode_words
from wordtide.schemas import MESSAGE_KEY, PARTITION_KEY
from wordtide.settings import MAX_FILES_PER_BATCH
from wordtide.workspace import materialize

CANDIDATE_INTERVALS = (10, 60, 300, 3600)
CANDIDATE_TOLERANCES = (
    10,
    SECONDS_PER_MINUTE,
    10 * SECONDS_PER_MINUTE,
    SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
)
DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_minute_metrics(messages: DataFrame) -> DataFrame:
    """Count the messages, payloads, words, distinct words and partitions for each minute with traffic."""
    # Prepend a null sentinel to each message's words, so one pass counts both messages and words.
    tokens = concat(array(lit(None)), coalesce(words(col("payload")), array()))
    is_sentinel = col("word").isNull()
    total = col("total")
    return (
        messages.select(
            arrival_minute(),
            *PARTITION_KEY,
            isnotnull("payload").alias("filled"),
            tokens.alias("items"),
        )
        .withColumn("word", explode_outer("items"))
        .groupBy(
            "minute_ts",
            "word",
            *(when(is_sentinel, col(name)) for name in PARTITION_KEY),
        )
        .agg(
            count("*").alias("total"),
            count_if(is_sentinel & col("filled")).alias("n_payloads"),
        )
        .groupBy("minute_ts")
        .agg(
            F.sum(when(is_sentinel, total)).alias("n_messages"),
            F.sum("n_payloads").alias("n_payloads"),
            F.sum(when(is_sentinel, 0).otherwise(total)).alias("n_words"),
            count("word").alias("n_distinct_words"),
            count_if(is_sentinel).cast("int").alias("n_partitions"),
        )
    )


def find_periods_without_words(messages: DataFrame) -> DataFrame:
    """Return maximal runs of minutes without words. ``n_messages`` distinguishes no traffic (0) from blank messages.

    No rows are generated for minutes without traffic. The rest are grouped by the last preceding minute with
    words, so each group contains one period's blank minutes and the minute with words that ends it.
    """
    minute = col("minute")
    minute_has_words = col("wordy")
    minute_stats = materialize(
        messages.groupBy(
            bucket_number(col("arrived_at"), SECONDS_PER_MINUTE).alias("minute")
        ).agg(
            count("*").alias("n_rows"),
            bool_or(has_words(col("payload"))).alias("wordy"),
        )
    )
    minute_window = ChunkedWindow(
        [], ["minute"], floor(minute / (SECONDS_PER_DAY // SECONDS_PER_MINUTE))
    )
    return (
        minute_window.max_before(
            minute_stats, when(minute_has_words, minute), "last_wordy"
        )
        .groupBy("last_wordy")
        .agg(
            coalesce(col("last_wordy") + 1, F.min(minute)).alias("first"),
            F.max(when(minute_has_words, minute).otherwise(minute + 1)).alias("end"),
            F.sum(when(minute_has_words, 0).otherwise(col("n_rows"))).alias(
                "n_messages"
            ),
        )
        .filter(col("end") > col("first"))
        .select(
            timestamp_seconds(col("first") * SECONDS_PER_MINUTE).alias("from_ts"),
            timestamp_seconds(col("end") * SECONDS_PER_MINUTE).alias("until_ts"),
            (col("end") - col("first")).alias("n_minutes"),
            "n_messages",
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's distinct message count, bytes, load relative to the topic mean, and hottest key."""
    key_stats = (
        messages.select(
            *MESSAGE_KEY,
            "msg_key",
            zeroifnull(octet_length("payload")).alias("n_bytes"),
        )
        .distinct()
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(count("*").alias("n_messages"), F.sum("n_bytes").alias("n_bytes"))
    )
    sort_key = when(
        col("msg_key").isNotNull(), struct(-col("n_messages"), "msg_key", "n_messages")
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEY).agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_bytes").alias("payload_bytes"),
        F.min(sort_key).alias("top"),
    )
    return partition_stats.select(
        *PARTITION_KEY,
        "n_messages",
        "payload_bytes",
        (col("n_messages") / avg("n_messages").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        col("top.msg_key").alias("top_key"),
        zeroifnull("top.n_messages").alias("top_key_messages"),
    )


def compute_interval_costs(
    messages: DataFrame,
    intervals: Sequence[int] = CANDIDATE_INTERVALS,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Count the batches, rows and files that the word count job would write at each batch interval (in seconds).

    Payloads are tokenized and shuffled once for all intervals. Time is bucketed into ticks that evenly divide
    every interval, and a word adds a row to a batch unless its previous occurrence is in the same batch.
    """
    candidates = sorted(set(intervals))
    tick_seconds = gcd(*candidates)
    interval = col("interval_seconds")

    def to_batch_index(tick_col: str, seconds: Column | int) -> Column:
        return floor(col(tick_col) * tick_seconds / seconds)

    def count_new_rows(seconds: int) -> Column:
        is_first_in_batch = ~to_batch_index("previous", seconds).eqNullSafe(
            to_batch_index("tick", seconds)
        )
        return struct(
            lit(seconds).alias("interval_seconds"),
            count_if(is_first_in_batch).alias("n_rows"),
        )

    costs = (
        _find_previous_word_ticks(
            messages, tick_seconds, lcm(*candidates) // tick_seconds
        )
        .groupBy("tick")
        .agg(array(*map(count_new_rows, candidates)).alias("by_interval"))
        .select("tick", inline("by_interval"))
        .groupBy(interval, to_batch_index("tick", interval))
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(interval)
        .agg(
            count("*").alias("n_batches"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(least("n_rows", lit(max_files))).alias("n_files"),
            F.max("n_rows").alias("max_rows"),
        )
    )
    intervals_df = messages.sparkSession.range(1).select(
        explode(lit(candidates)).alias("interval_seconds")
    )
    return intervals_df.join(costs, "interval_seconds", "left").fillna(0)


def _find_previous_word_ticks(
    messages: DataFrame, tick_seconds: int, ticks_per_period: int
) -> DataFrame:
    """Return one row per distinct word and ``tick``, with the word's ``previous`` tick in the same period.

    Ticks are shuffled as bitmaps, so even the most frequent word has only a few rows per period.
    """
    tick = col("tick")
    slot = blocks.slot_index(col("tick"))
    prev_tick_in_block = blocks.last_before(col("block"), col("present"), slot)
    return (
        explode_words(
            messages, [bucket_number(col("arrived_at"), tick_seconds).alias("tick")]
        )
        .groupBy(
            "word",
            floor(tick / ticks_per_period).alias("period"),
            blocks.block_index(tick).alias("block"),
        )
        .agg(
            bit_or(blocks.single_slot_bitmap(slot)).alias("present"),
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
        )
        .withColumn(
            "earlier",
            lag("last").over(Window.partitionBy("word", "period").orderBy("block")),
        )
        .withColumn("tick", explode(sequence("first", "last")))
        .filter(blocks.has_slot(col("present"), slot))
        .select(tick, coalesce(prev_tick_in_block, "earlier").alias("previous"))
    )


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival for each topic, in microseconds."""
    delay = micros_between(col("ts"), col("arrived_at"))
    estimates = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Clamp to the true min and max: percentile_approx uses doubles, which lose precision on delays of centuries.
    quantiles = [
        least(greatest(estimates[index], F.min(delay)), F.max(delay)).alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        messages.filter(col("ts").isNotNull())
        .groupBy("topic")
        .agg(count("*").alias("n_rows"), *quantiles)
    )


def evaluate_lateness_tolerances(
    messages: DataFrame, tolerances: Sequence[int] = CANDIDATE_TOLERANCES
) -> DataFrame:
    """Count the rows that event-time counting would exclude for each topic and tolerance (in seconds).

    A row is late or early if its ``ts`` is more than the tolerance before or after its arrival, respectively.
    ``word_share`` is their share of the words in the topic's rows with a ``ts``, or null if those have no words.
    """
    delay, n_words = col("delay"), col("n_words")

    def build_exclusion_metrics(seconds: int) -> Column:
        is_late = delay > seconds * MICROS_PER_SECOND
        is_early = delay < -seconds * MICROS_PER_SECOND
        return struct(
            lit(seconds).alias("tolerance_seconds"),
            count_if(is_late).alias("n_late"),
            count_if(is_early).alias("n_early"),
            try_divide(
                F.sum(when(is_late | is_early, n_words).otherwise(0)), F.sum(n_words)
            ).alias("word_share"),
        )

    return (
        messages.filter(col("ts").isNotNull())
        .withColumn("delay", micros_between(col("ts"), col("arrived_at")))
        .withColumn("n_words", word_total(col("payload")))
        .groupBy("topic")
        .agg(
            array(*map(build_exclusion_metrics, sorted(set(tolerances)))).alias(
                "by_tolerance"
            )
        )
        .select("topic", inline("by_tolerance"))
    )
