"""Single-pass batch aggregation for the word count job.

Computing word counts and offset ranges separately would fetch each batch from the broker twice. The combined
aggregate (the tally) holds both and is small enough to cache: one row per word, plus one row per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    lit,
    size,
    when,
)

from wordtide.functions import blocks
from wordtide.functions.text import words
from wordtide.schemas import PARTITION_KEY


def aggregate_batch(
    messages: DataFrame, by_topic: bool = False, by_offset: bool = False
) -> DataFrame:
    """Aggregate word counts and offset ranges in one pass. ``messages`` must have a ``batch_ts`` column.

    With ``by_topic``, words are counted per topic. With ``by_offset``, offset ranges have one row per message
    instead of one per partition.
    """
    # Prepend a null sentinel to each message's words. Only the sentinel rows are grouped by partition.
    tokens = concat(array(lit(None)), coalesce(words(col("payload")), array()))
    is_sentinel = col("word").isNull()
    topic = col("topic") if by_topic else when(is_sentinel, col("topic"))
    range_keys = ["partition_id", "msg_offset"] if by_offset else ["partition_id"]
    return (
        messages.withColumn("items", tokens)
        .withColumn("n_words", size("items") - 1)
        .withColumn("word", explode_outer("items"))
        .groupBy(
            "word",
            topic.alias("topic"),
            *(when(is_sentinel, col(name)).alias(name) for name in range_keys)
        )
        .agg(
            count("*").alias("total"),
            F.sum("n_words").alias("n_words"),
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
            F.max("batch_ts").alias("batch_ts"),
        )
    )


def tallied_words(tally: DataFrame) -> DataFrame:
    """Return the ``total`` for each word. ``topic`` is null unless the tally was built with ``by_topic``."""
    return tally.filter(col("word").isNotNull()).select(
        "batch_ts", "topic", "word", "total"
    )


def extract_offset_ranges(tally: DataFrame) -> DataFrame:
    """Return the offset ranges that the batch read from each partition, with their ``n_rows`` and ``n_words``."""
    ranges = tally.filter(col("word").isNull()).withColumnRenamed("total", "n_rows")
    return ranges.select(
        *PARTITION_KEY, "from_offset", "until_offset", "batch_ts", "n_rows", "n_words"
    )


def extract_read_bitmaps(tally: DataFrame) -> DataFrame:
    """Return ``covered`` offset bitmaps, grouped by each offset's occurrence count. Requires a ``by_offset`` tally."""
    offset = col("msg_offset")
    return (
        tally.filter(col("word").isNull())
        .groupBy(
            *PARTITION_KEY,
            blocks.block_index(offset).alias("block"),
            col("total").alias("n_copies")
        )
        .agg(
            bit_or(blocks.single_slot_bitmap(blocks.slot_index(offset))).alias(
                "covered"
            )
        )
    )
