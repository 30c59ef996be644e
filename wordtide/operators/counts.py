"""Exact word counts.

Counts are partially aggregated before the shuffle, so even a very frequent word shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    posexplode,
    struct,
    when,
)

from wordtide.functions.clock import arrival_hour
from wordtide.functions.text import (
    filled_words,
    fold_case,
    has_non_empty_words,
    extract_alphanumeric_tokens,
    words,
)
from wordtide.schemas import MESSAGE_KEY


def explode_words(
    df: DataFrame, keep_cols: Sequence[Column | str] = (), text: str = "payload"
) -> DataFrame:
    """Return one row per word occurrence, with the ``keep_cols`` of its source row."""
    projected = df.select(*keep_cols, col(text).alias("_text"))
    return projected.select(
        *projected.columns[:-1], explode(words(col("_text"))).alias("word")
    )


def count_words(
    df: DataFrame, by: Sequence[Column | str] = (), text: str = "payload"
) -> DataFrame:
    """Count the ``total`` occurrences of each ``word`` per group, in batch or streaming, without deduplicating."""
    occurrences = explode_words(df, by, text)
    return occurrences.groupBy(*occurrences.columns).agg(count("*").alias("total"))


def explode_message_words(messages: DataFrame) -> DataFrame:
    """Return one row per word of each distinct message, with the message key and a zero-based ``word_index``."""
    deduplicated = messages.select(*MESSAGE_KEY, "payload").distinct()
    return deduplicated.select(
        *MESSAGE_KEY, posexplode(words(col("payload"))).alias("word_index", "word")
    )


def tokenize_messages(messages: DataFrame) -> DataFrame:
    """Return distinct messages with their payload and an array of non-empty ``words``, dropping those with none."""
    deduplicated = (
        messages.filter(has_non_empty_words(col("payload")))
        .select(*MESSAGE_KEY, "payload")
        .distinct()
    )
    return deduplicated.withColumn("words", filled_words(col("payload")))


def count_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count words across named single-column DataFrames in one shuffle: ``in_NAME`` per source, plus ``total``."""
    tagged_sources = [
        df.toDF("text").withColumn("source", lit(index))
        for index, df in enumerate(sources.values())
    ]
    source_counts = [
        count_if(col("source") == index).alias(f"in_{name}")
        for index, name in enumerate(sources)
    ]
    occurrences = explode_words(
        reduce(DataFrame.unionByName, tagged_sources), ["source"], "text"
    )
    return occurrences.groupBy("word").agg(*source_counts, count("*").alias("total"))


def roll_up(hourly: DataFrame, keys: Sequence[str], measure: Column) -> DataFrame:
    """Aggregate rows keyed by ``topic`` and ``hour_ts`` at each ``grain``: 'hour', 'topic' and 'all'."""
    grain = (
        when(grouping("topic") == 1, "all")
        .when(grouping("hour_ts") == 1, "topic")
        .otherwise("hour")
    )
    grouping_sets = [["topic", "hour_ts", *keys], ["topic", *keys], list(keys)]
    aggregated = hourly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        measure, grain.alias("grain")
    )
    return aggregated.select("grain", *aggregated.columns[:-1])


def count_at_all_grains(messages: DataFrame) -> DataFrame:
    """Count words by topic and hour, by topic, and overall. Only the hourly counts are expanded per grouping set."""
    return roll_up(
        count_words(messages, ["topic", arrival_hour()]),
        ["word"],
        F.sum("total").alias("total"),
    )


def count_normalized_terms(df: DataFrame, text: str = "payload") -> DataFrame:
    """Count words ignoring case and punctuation, and report each term's most common spelling."""
    spelling_counts = (
        df.select(explode(extract_alphanumeric_tokens(col(text))).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    return spelling_counts.groupBy(fold_case(col("spelling")).alias("term")).agg(
        F.sum("count").alias("total"),
        count("*").alias("n_spellings"),
        F.min(struct(-col("count"), "spelling"))["spelling"].alias("top_spelling"),
    )
