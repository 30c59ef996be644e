"""Vocabulary analysis across hours and topics: trending words, vocabulary growth and topic keywords.

Payloads are read once. All later steps use the aggregated counts, which have one row per word and hour or topic
regardless of the word's frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    ln,
    timestamp_seconds,
)

from wordtide.functions.clock import SECONDS_PER_HOUR, arrival_hour, bucket_number
from wordtide.operators.counts import count_words
from wordtide.operators.ranking import LIST_LENGTH, top_rows
from wordtide.workspace import materialize


def find_trending_words(messages: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each hour's top ``k`` words by ``growth``, defined as total / (previous hour's total + 1).

    An hour is excluded if the previous hour has no words, since all of its words would appear to be trending.
    """
    hour = bucket_number(col("arrived_at"), SECONDS_PER_HOUR)
    counts = materialize(count_words(messages, [hour.alias("hour")]))
    prev_hour_counts = counts.select(
        (col("hour") + 1).alias("hour"), "word", col("total").alias("previous")
    )
    trending_df = (
        counts.join(prev_hour_counts, ["hour", "word"], "left")
        .fillna({"previous": 0})
        .filter(col("total") > col("previous"))
        .withColumn("growth", col("total") / (col("previous") + 1))
    )
    eligible_hours = prev_hour_counts.select("hour").distinct()
    top_df = top_rows(
        trending_df, [desc("growth"), desc("total"), "word"], ["hour"], k
    ).join(eligible_hours, "hour")
    return top_df.select(
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_ts"),
        *top_df.columns[1:]
    )


def compute_vocabulary_growth(messages: DataFrame) -> DataFrame:
    """Return the total, distinct and new word counts and the cumulative vocabulary size for each hour with words."""
    counts = materialize(count_words(messages, [arrival_hour()]))
    first_seen_df = counts.groupBy("word").agg(F.min("hour_ts").alias("hour_ts"))
    hourly_stats = (
        counts.groupBy("hour_ts")
        .agg(F.sum("total").alias("n_words"), count("*").alias("n_distinct"))
        .join(
            first_seen_df.groupBy("hour_ts").agg(count("*").alias("n_new")),
            "hour_ts",
            "left",
        )
        .fillna({"n_new": 0})
    )
    # An unpartitioned window is safe here: there is only one row per hour, regardless of log size.
    return hourly_stats.withColumn(
        "vocabulary", F.sum("n_new").over(Window.orderBy("hour_ts"))
    )


def extract_topic_keywords(messages: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each topic's top ``k`` non-empty words by TF-IDF ``score``, treating each topic as a document."""
    counts = materialize(count_words(messages, ["topic"]).filter(col("word") != ""))
    total_topics = counts.agg(count_distinct("topic")).scalar()
    scored_df = (
        counts.withColumn("n_topics", count("*").over(Window.partitionBy("word")))
        .withColumn("score", col("total") * ln(total_topics / col("n_topics")))
        .filter(col("score") > 0)
    )
    return top_rows(scored_df, [desc("score"), "word"], ["topic"], k)
