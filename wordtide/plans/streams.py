"""Streaming jobs that incrementally update a table, each run until a captured log is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.sql import (
    DISTINCT_MESSAGES_SQL,
    EXPLODED_WORDS_SQL,
    time_bucket_sql,
    word_totals_sql,
    utc_sql,
    split_words_sql,
)
from wordtide.sources.tables import read_table
from wordtide.streaming.archive import MessageArchive
from wordtide.streaming.dedup import DeduplicatedCounts
from wordtide.streaming.senders import KeySessions, LatestPerKeyCounts
from wordtide.streaming.totals import (
    HeavyHitters,
    NewWords,
    TopicLeaderboard,
    WordTotals,
)
from wordtide.streaming.windows import (
    EventMinuteCounts,
    SlidingWindowCounts,
    SpikeAlerts,
)
from wordtide.workspace import make_work_dir_path

WORD_LIFETIMES_SQL = f"""
    SELECT word, count(*) AS total, min({utc_sql("arrived_at")}) AS first_seen,
           max({utc_sql("arrived_at")}) AS last_seen
    FROM {EXPLODED_WORDS_SQL} GROUP BY word"""


def stream_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch into a totals table with one row per word."""
    job = WordTotals(spark, make_work_dir_path(spark, "word_totals"))
    return job.drain_log(data_dir).totals.read()


EVENT_MINUTE_COUNTS_SQL = word_totals_sql(
    "(SELECT * FROM topic_messages WHERE abs(epoch_us(arrived_at) - epoch_us(ts)) <= 600000000)",
    f"{time_bucket_sql('ts', 60)} AS minute_ts, word",
)


def stream_event_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time minute, quarantining messages whose event time is missing or out of tolerance."""
    job = EventMinuteCounts(spark, make_work_dir_path(spark, "event_minutes"))
    return job.drain_log(data_dir).counts.read()


SLIDING_COUNTS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS total
    FROM (SELECT word, {time_bucket_sql("arrived_at", 300)} - to_minutes(unnest([0, 5])) AS window_start
          FROM {EXPLODED_WORDS_SQL})
    GROUP BY ALL"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ten-minute windows that slide every five minutes."""
    job = SlidingWindowCounts(spark, make_work_dir_path(spark, "sliding_counts"))
    return job.drain_log(data_dir).windows()


DEDUPLICATED_TOTALS_SQL = word_totals_sql(
    f"""(SELECT * FROM {DISTINCT_MESSAGES_SQL}
         QUALIFY ts IS NULL OR row_number() OVER (PARTITION BY topic, partition_id, ts, msg_key, payload) = 1)""",
    "topic, word",
)


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after deduplicating broker redeliveries and producer retries."""
    job = DeduplicatedCounts(spark, make_work_dir_path(spark, "deduplicated_counts"))
    return job.drain_log(data_dir).counts.totals()


TOPIC_LEADERBOARD_SQL = f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY total DESC, word)::INTEGER AS place, word, total
    FROM ({word_totals_sql("topic_messages", "topic, word")}) QUALIFY place <= 10"""


def stream_topic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a live list of each topic's ten most frequent words since the start of the stream."""
    job = TopicLeaderboard(spark, make_work_dir_path(spark, "leaderboard"))
    return job.drain_log(data_dir).leaders.read()


NEW_WORDS_SQL = f"""
    SELECT word, count(*) OVER (PARTITION BY word) AS total, {utc_sql("arrived_at")} AS arrived_at,
           topic, partition_id, msg_offset
    FROM {EXPLODED_WORDS_SQL} m WHERE word NOT IN (SELECT word FROM stored_counts)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY m.arrived_at, topic, partition_id, msg_offset) = 1"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect words absent from the stored counts and record the first occurrence of each."""
    job = NewWords(
        spark,
        make_work_dir_path(spark, "new_words"),
        known=read_table(spark, data_dir, "stored_counts"),
    )
    return job.drain_log(data_dir).new_words.read()


SPIKE_ALERTS_SQL = f"""
    WITH windows AS (
        SELECT *, sum(total) OVER (PARTITION BY window_start) AS n
        FROM ({word_totals_sql("topic_messages", time_bucket_sql("arrived_at", 900) + " AS window_start, word")})),
    compared AS (
        SELECT *, greatest(coalesce(stored, 0), 0) AS h,
               (SELECT greatest(coalesce(sum(word_count), 0), 0) FROM stored_counts) AS g
        FROM windows LEFT JOIN (SELECT word, sum(word_count) AS stored FROM stored_counts GROUP BY 1) USING (word))
    SELECT window_start, word, total, (total / n) / ((h + 1) / (g + 1)) AS ratio
    FROM compared WHERE total >= 10 AND total * (g + 1) >= 10 * n * (h + 1)"""


def stream_word_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on words whose relative frequency in a 15-minute window is at least ten times their historical baseline."""
    job = SpikeAlerts(
        spark,
        make_work_dir_path(spark, "spike_alerts"),
        read_table(spark, data_dir, "stored_counts"),
    )
    return job.drain_log(data_dir).alerts()


KEY_SESSIONS_SQL = f"""
    WITH paused AS (
        SELECT msg_key, {utc_sql("arrived_at")} AS arrival, len({split_words_sql("payload")}) AS n,
               epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY msg_key ORDER BY arrived_at)
                   > 300000000 AS opens
        FROM topic_messages WHERE msg_key IS NOT NULL)
    SELECT msg_key, min(arrival) AS first_at, max(arrival) AS last_at, count(*) AS n_messages,
           coalesce(sum(n), 0)::BIGINT AS n_words
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY arrival) AS session FROM paused)
    GROUP BY msg_key, session"""


def stream_key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by key and count words per session to show which senders cause traffic spikes and when."""
    job = KeySessions(spark, make_work_dir_path(spark, "key_sessions"))
    return job.drain_log(data_dir).sessions()


LATEST_PER_KEY_TOTALS_SQL = word_totals_sql(
    """(SELECT * FROM topic_messages WHERE msg_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_key ORDER BY msg_offset DESC) = 1)""",
    "topic, word",
)


def stream_latest_per_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the latest message per key, retracting counts on updates and deletes."""
    job = LatestPerKeyCounts(spark, make_work_dir_path(spark, "latest_per_key"))
    return job.drain_log(data_dir).counts.read()


ARCHIVE_INVENTORY_SQL = f"""
    SELECT topic, {utc_sql("arrived_at")}::DATE AS arrival_date, count(*) AS n_messages,
           count(payload) AS n_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM {DISTINCT_MESSAGES_SQL} GROUP BY ALL"""


def stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated messages partitioned by topic and date, and return per-partition statistics."""
    job = MessageArchive(spark, make_work_dir_path(spark, "archive"))
    return job.drain_log(data_dir).inventory()


def stream_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (at least 0.2% of all words) in a sketch whose size is independent of the vocabulary."""
    job = HeavyHitters(spark, make_work_dir_path(spark, "heavy_words"))
    return job.drain_log(data_dir).heavy_words()
