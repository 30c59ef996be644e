"""Load consumer positions stored as strings in a key-value store, with one partition and one offset per topic."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, length, when

from wordtide.functions.numbers import parse_integer
from wordtide.schemas import PARTITION_KEY

log = logging.getLogger(__name__)

# Each topic has two keys, formed by appending these suffixes to the topic name.
PARTITION_SUFFIX = ".partition"
OFFSET_SUFFIX = ".offset"


def parse_store(store_df: DataFrame) -> DataFrame:
    """Parse the store into one row per topic with ``status``, ``partition_id`` and ``saved_offset``.

    The status is 'missing' if a key or value is absent, 'not_a_number' if a value is not a plain integer
    (32-bit for the partition, 64-bit for the offset), and 'ok' otherwise. The partition and offset are null
    unless the status is 'ok'.
    """
    key = col("store_key")

    def extract_topic(suffix: str) -> Column:
        return when(key.endswith(suffix), left(key, length(key) - len(suffix)))

    def pivot_value(suffix: str) -> Column:
        return F.max(when(key.endswith(suffix), col("store_value")))

    pivoted_df = (
        store_df.withColumn(
            "topic",
            coalesce(extract_topic(PARTITION_SUFFIX), extract_topic(OFFSET_SUFFIX)),
        )
        .filter(col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            pivot_value(PARTITION_SUFFIX).alias("partition"),
            pivot_value(OFFSET_SUFFIX).alias("offset"),
        )
    )
    partition = parse_integer(col("partition"), "int")
    offset = parse_integer(col("offset"), "long")
    is_valid = partition.isNotNull() & offset.isNotNull()
    is_missing = col("partition").isNull() | col("offset").isNull()
    return pivoted_df.select(
        "topic",
        when(is_missing, "missing")
        .when(is_valid, "ok")
        .otherwise("not_a_number")
        .alias("status"),
        when(is_valid, partition).cast("long").alias("partition_id"),
        when(is_valid, offset).alias("saved_offset"),
    )


def load_positions(
    store_df: DataFrame, expected_topics_df: DataFrame | None = None
) -> DataFrame:
    """Return the valid positions in the store, logging and skipping topics without one.

    Topics in ``expected_topics_df`` that have no keys in the store are also logged.
    """
    parsed_df = parse_store(store_df)
    statuses_df = parsed_df.select("topic", "status")
    if expected_topics_df is not None:
        distinct_topics_df = expected_topics_df.select("topic").distinct()
        statuses_df = statuses_df.join(distinct_topics_df, "topic", "full").fillna(
            {"status": "missing"}
        )
    for topic, status in statuses_df.filter(col("status") != "ok").toLocalIterator():
        log.warning("topic %r has no usable saved position: %s", topic, status)
    return parsed_df.filter(col("status") == "ok").select(
        *PARTITION_KEY, col("saved_offset").alias("next_offset")
    )
