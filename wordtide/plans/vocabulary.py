"""Vocabulary reports: trends, growth, keywords, phrases and word variants."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counts import count_normalized_terms
from wordtide.operators.neighbours import count_bigrams, rank_words
from wordtide.operators.vocabulary import (
    extract_topic_keywords,
    compute_vocabulary_growth,
    find_trending_words,
)
from wordtide.plans.sql import ARRIVAL_HOUR_SQL, word_totals_sql
from wordtide.sources.tables import read_table

HOURLY_TOTALS_SQL = word_totals_sql(
    "topic_messages", f"{ARRIVAL_HOUR_SQL} AS hour_ts, word"
)

TRENDING_WORDS_SQL = f"""
    WITH hourly AS ({HOURLY_TOTALS_SQL}),
    compared AS (
        SELECT now.*, coalesce(before.total, 0) AS previous, now.total / (previous + 1) AS growth
        FROM hourly now
        LEFT JOIN hourly before ON before.word = now.word AND before.hour_ts = now.hour_ts - INTERVAL 1 HOUR
        WHERE now.hour_ts - INTERVAL 1 HOUR IN (SELECT hour_ts FROM hourly))
    SELECT hour_ts, row_number() OVER (PARTITION BY hour_ts ORDER BY growth DESC, total DESC, word)::INTEGER AS place,
           word, total, previous, growth
    FROM compared WHERE total > previous QUALIFY place <= 10"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per hour by hour-over-hour growth."""
    return find_trending_words(read_table(spark, data_dir, "topic_messages"))


VOCABULARY_GROWTH_SQL = f"""
    WITH hourly AS ({HOURLY_TOTALS_SQL}),
    debuts AS (SELECT min(hour_ts) AS debut FROM hourly GROUP BY word)
    SELECT *, (SELECT count(*) FROM debuts WHERE debut = hour_ts) AS n_new,
           (SELECT count(*) FROM debuts WHERE debut <= hour_ts) AS vocabulary
    FROM (SELECT hour_ts, sum(total)::BIGINT AS n_words, count(*) AS n_distinct FROM hourly GROUP BY hour_ts)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vocabulary growth, which determines how large a totals table will become."""
    return compute_vocabulary_growth(read_table(spark, data_dir, "topic_messages"))


TOPIC_KEYWORDS_SQL = f"""
    WITH spread AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS n_topics, count(DISTINCT topic) OVER () AS all_topics
        FROM ({word_totals_sql("topic_messages", "topic, word")}) WHERE word <> ''),
    scored AS (SELECT *, total * ln(all_topics / n_topics) AS score FROM spread WHERE n_topics < all_topics)
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY score DESC, word)::INTEGER AS place,
           word, total, n_topics, score
    FROM scored QUALIFY place <= 10"""


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per topic by TF-IDF, excluding words that occur in every topic."""
    return extract_topic_keywords(read_table(spark, data_dir, "topic_messages"))


WORD_PAIR_COUNTS_SQL = """
    SELECT *, total * sum(total) OVER ()
              / (sum(total) OVER (PARTITION BY first_word) * sum(total) OVER (PARTITION BY second_word)) AS lift
    FROM (SELECT first_word, second_word, count(*) AS total
          FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
                FROM (SELECT regexp_extract_all(payload, '[^ ]+') AS words FROM topic_messages)
                WHERE len(words) > 1)
          GROUP BY ALL)"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and compute their lift to identify collocations."""
    return count_bigrams(read_table(spark, data_dir, "topic_messages"))


def folded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after normalizing case, punctuation and whitespace."""
    return count_normalized_terms(read_table(spark, data_dir, "topic_messages"))


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by centrality in the word adjacency graph."""
    return rank_words(read_table(spark, data_dir, "topic_messages"))
