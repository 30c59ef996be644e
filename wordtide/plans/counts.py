"""Batch word counts over bounded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordtide.functions.clock import arrival_minute
from wordtide.functions.numbers import checked_int32
from wordtide.operators.counts import (
    count_at_all_grains,
    count_by_source,
    count_words,
    explode_message_words,
)
from wordtide.operators.history import compute_running_totals, word_totals
from wordtide.operators.ranking import most_frequent
from wordtide.plans.sql import (
    ARRIVAL_HOUR_SQL,
    ARRIVAL_MINUTE_SQL,
    DISTINCT_MESSAGES_SQL,
    EXPLODED_WORDS_SQL,
    word_totals_sql,
    utc_sql,
    explode_words_sql,
    split_words_sql,
)
from wordtide.sinks.catalog import create_database
from wordtide.sinks.counts import PlainCountsTable
from wordtide.sinks.versioned import publish
from wordtide.sources.tables import read_repartitioned, read_table
from wordtide.workspace import make_work_dir_path, make_unique_name

CORPUS_WORD_COUNT_SQL = f"""
    SELECT word, count(*)::INTEGER AS count FROM {explode_words_sql("documents", "text")} GROUP BY word"""


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' word counts to a new two-column table and return its contents."""
    database = create_database(
        spark, make_unique_name("corpus"), make_work_dir_path(spark, "corpus")
    )
    table = PlainCountsTable(spark, database, "word_counts")
    table.append(
        count_words(read_repartitioned(spark, data_dir, "documents"), text="text")
    )
    return table.read()


MESSAGE_WORDS_SQL = f"""
    SELECT topic, partition_id, msg_offset, unnest(range(len(words)))::INTEGER AS word_index, unnest(words) AS word
    FROM (SELECT *, {split_words_sql("payload")} AS words FROM {DISTINCT_MESSAGES_SQL})"""


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct message into one row per word, with its topic, partition, offset and word index."""
    return explode_message_words(read_table(spark, data_dir, "topic_messages"))


MINUTE_WORD_COUNTS_SQL = f"""
    SELECT {ARRIVAL_MINUTE_SQL} AS minute_ts, word, count(*)::INTEGER AS count FROM {EXPLODED_WORDS_SQL} GROUP BY ALL"""


def minute_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts that each 60-second batch appends."""
    totals = count_words(
        read_table(spark, data_dir, "topic_messages"), [arrival_minute()]
    )
    return totals.select(
        "minute_ts", "word", checked_int32(col("total")).alias("count")
    )


MULTI_SOURCE_WORD_COUNTS_SQL = f"""
    WITH texts AS (
        SELECT 'messages' AS source, payload AS text FROM topic_messages
        UNION ALL SELECT 'documents', text FROM documents
        UNION ALL SELECT 'conversations', text FROM conversations)
    SELECT word, count(*) FILTER (source = 'messages') AS in_messages,
           count(*) FILTER (source = 'documents') AS in_documents,
           count(*) FILTER (source = 'conversations') AS in_conversations, count(*) AS total
    FROM {explode_words_sql("texts", "text")} GROUP BY word"""


def multi_source_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across messages, documents and conversations, with a breakdown by source."""
    return count_by_source(
        {
            "messages": read_table(spark, data_dir, "topic_messages").select("payload"),
            "documents": read_repartitioned(spark, data_dir, "documents"),
            "conversations": read_table(spark, data_dir, "conversations"),
        }
    )


TOP_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY total DESC, word)::INTEGER AS place, word, total
    FROM ({word_totals_sql("topic_messages")}) QUALIFY place <= 10"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of the whole log."""
    return most_frequent(count_words(read_table(spark, data_dir, "topic_messages")))


MINUTE_TOP_WORDS_SQL = f"""
    SELECT minute_ts, row_number() OVER (PARTITION BY minute_ts ORDER BY count DESC, word)::INTEGER AS place,
           word, count::BIGINT AS total
    FROM ({MINUTE_WORD_COUNTS_SQL}) QUALIFY place <= 10"""


def minute_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every 60-second batch by its ten most frequent words."""
    totals = count_words(
        read_table(spark, data_dir, "topic_messages"), [arrival_minute()]
    )
    return most_frequent(totals, ["minute_ts"])


WORD_COUNT_ROLLUP_SQL = f"""
    WITH words AS (SELECT topic, {ARRIVAL_HOUR_SQL} AS hour_ts, word FROM {EXPLODED_WORDS_SQL})
    SELECT 'hour' AS grain, topic, hour_ts, word, count(*) AS total FROM words GROUP BY topic, hour_ts, word
    UNION ALL SELECT 'topic', topic, NULL, word, count(*) FROM words GROUP BY topic, word
    UNION ALL SELECT 'all', NULL, NULL, word, count(*) FROM words GROUP BY word"""


def word_count_rollup(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Publish word counts by topic and hour, by topic and overall, replacing the previous report."""
    report = count_at_all_grains(read_table(spark, data_dir, "topic_messages"))
    return publish(report, report_dir or make_work_dir_path(spark, "word_report"))


STORED_WORD_TOTALS_SQL = f"""
    SELECT word, sum(word_count)::BIGINT AS total, count(DISTINCT batch_id) AS n_batches,
           min({utc_sql("batch_ts")}) AS first_ts, max({utc_sql("batch_ts")}) AS last_ts
    FROM stored_counts GROUP BY word"""


def stored_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-batch counts into a total for each word."""
    return word_totals(read_table(spark, data_dir, "stored_counts"))


WORD_RUNNING_TOTALS_SQL = f"""
    SELECT *, (sum(added) OVER (PARTITION BY word ORDER BY batch_ts))::BIGINT AS running_total
    FROM (SELECT word, {utc_sql("batch_ts")} AS batch_ts, sum(word_count)::BIGINT AS added
          FROM stored_counts GROUP BY ALL)"""


def word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's running total from the per-batch counts."""
    return compute_running_totals(read_table(spark, data_dir, "stored_counts"))
