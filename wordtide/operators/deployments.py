"""Validate a table of job settings before the jobs start."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    count,
    count_distinct,
    explode_outer,
    lit,
    size,
    sort_array,
    split,
    when,
    zeroifnull,
)

from wordtide.settings import WHITESPACE_PATTERN


def check_deployments(settings: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each job's ``status``, parsed topic list, count of topics unknown to the broker, and partition count.

    The status reports the first blank setting ('no_brokers', 'no_topics' or 'no_database'), or 'ok' if there is none.
    """
    status = (
        when(_is_blank("brokers"), "no_brokers")
        .when(_is_blank("topics"), "no_topics")
        .when(_is_blank("db_name"), "no_database")
        .otherwise("ok")
    )
    subscriptions = settings.select(
        "job_name",
        status.alias("status"),
        array_join(_split_setting("topics"), " ").alias("topic_list"),
        explode_outer(_split_setting("topics")).alias("topic"),
    )
    known_topics = polls.groupBy("topic").agg(
        count_distinct("partition_id").alias("n_partitions")
    )
    return (
        subscriptions.join(known_topics, "topic", "left")
        .groupBy("job_name", "status", "topic_list")
        .agg(
            (count("topic") - count("n_partitions")).alias("n_unknown"),
            zeroifnull(F.sum("n_partitions")).alias("n_partitions"),
        )
    )


def _split_setting(setting: str) -> Column:
    """Split a setting on whitespace into a sorted array of distinct, non-empty tokens."""
    tokens = split(coalesce(setting, lit("")), WHITESPACE_PATTERN)
    return sort_array(array_distinct(array_remove(tokens, "")))


def _is_blank(setting: str) -> Column:
    return size(_split_setting(setting)) == 0
