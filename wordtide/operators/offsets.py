"""Offset analysis for a captured log: per-minute ranges, gaps, rewind offsets and catch-up batches.

These operators never read payloads. Offsets are shuffled as block bitmaps, and each partition's blocks are
processed in chunks, so a hot partition is spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    shiftleft,
    shiftright,
    zeroifnull,
)

from wordtide.functions import blocks
from wordtide.functions.clock import arrival_hour, arrival_minute
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.schemas import PARTITION_KEY
from wordtide.workspace import materialize

BLOCK_KEY = (*PARTITION_KEY, "block")
# 2^12 blocks (262,144 offsets) per chunk.
CHUNK_BITS = 12
DEFAULT_CATCH_UP_BATCH_SIZE = 100


def build_offset_bitmaps(
    messages: DataFrame,
    group_cols: Sequence[Column | str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per non-empty block, with a bitmap of its offsets in ``present``."""
    offset = col("msg_offset")
    bitmap = bit_or(blocks.single_slot_bitmap(blocks.slot_index(offset))).alias(
        "present"
    )
    return messages.groupBy(
        *group_cols, *PARTITION_KEY, blocks.block_index(offset).alias("block")
    ).agg(bitmap, *extra_aggs)


def explode_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode block bitmaps into one row per message, adding its ``slot`` and ``msg_offset``."""
    return (
        bitmaps.withColumn("slot", explode(blocks.all_slots()))
        .filter(blocks.has_slot(col("present"), col("slot")))
        .withColumn("msg_offset", blocks.offset_at(col("block"), col("slot")))
    )


def compute_minute_ranges(messages: DataFrame) -> DataFrame:
    """Return the offset range and distinct message count for each arrival minute and partition."""
    return (
        build_offset_bitmaps(messages, [arrival_minute()], _min_max_offset_aggs())
        .groupBy("minute_ts", *PARTITION_KEY)
        .agg(
            F.min("lowest").alias("from_offset"),
            (F.max("highest") + 1).alias("until_offset"),
            F.sum(bit_count("present")).alias("n_messages"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    block, bitmap = col("block"), col("present")
    last_in_block = blocks.offset_at(block, blocks.highest_slot(bitmap))
    blocks_df = _block_window().max_before(
        build_offset_bitmaps(messages), last_in_block, "last_before"
    )
    prev_offset = coalesce(
        blocks.last_before(block, bitmap, col("slot")), "last_before"
    )
    return (
        explode_offset_bitmaps(blocks_df)
        # There is no gap if the previous slot is set, which cheaply filters out nearly every message.
        .filter(~blocks.has_slot(shiftleft(bitmap, 1), col("slot")))
        .select(
            *PARTITION_KEY,
            (prev_offset + 1).alias("from_offset"),
            col("msg_offset").alias("until_offset"),
        )
        .withColumn("n_missing", col("until_offset") - col("from_offset"))
        .filter(col("n_missing") > 0)
    )


def split_into_batches(
    messages: DataFrame, batch_size: int = DEFAULT_CATCH_UP_BATCH_SIZE
) -> DataFrame:
    """Split each partition's distinct messages, in offset order, into ranges of up to ``batch_size`` messages."""
    batch_no = floor(_count_messages_before_slot() / batch_size) + 1
    return (
        explode_offset_bitmaps(_with_preceding_count(build_offset_bitmaps(messages)))
        .groupBy(*PARTITION_KEY, batch_no.alias("batch_no"))
        .agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
            count("*").alias("n_messages"),
        )
    )


def compute_rewind_offsets(messages: DataFrame) -> DataFrame:
    """For each hour in the log and each partition, return the offset that replays all arrivals from that hour on.

    ``n_to_replay`` counts the messages from that offset on. A partition with no such arrivals gets its end offset.
    """
    hourly_blocks = materialize(
        build_offset_bitmaps(messages, [arrival_hour()], _min_max_offset_aggs())
    )
    block_counts = _with_preceding_count(
        hourly_blocks.groupBy(*BLOCK_KEY).agg(bit_or("present").alias("present"))
    )
    start_offset = col("start_offset")
    return (
        _compute_hourly_start_offsets(hourly_blocks)
        .withColumns(
            {
                "block": blocks.block_index(start_offset),
                "slot": blocks.slot_index(start_offset),
            }
        )
        .join(block_counts, list(BLOCK_KEY), "left")
        .withColumn(
            "n_to_replay", zeroifnull(col("n_messages") - _count_messages_before_slot())
        )
        .select("hour_ts", *PARTITION_KEY, start_offset, "n_to_replay")
    )


def _compute_hourly_start_offsets(hourly_blocks: DataFrame) -> DataFrame:
    """Return the ``start_offset`` for each hour and partition, with the partition's total ``n_messages``."""
    all_hours = hourly_blocks.agg(collect_set("hour_ts")).scalar()
    partitions = (
        hourly_blocks.select(*PARTITION_KEY).distinct().withColumn("hours", all_hours)
    )
    all_partition_hours = partitions.select(
        explode("hours").alias("hour_ts"), *PARTITION_KEY
    )
    # Duplicates of a message share its arrival time, so no message is counted in two different hours.
    hourly_stats = (
        hourly_blocks.unionByName(all_partition_hours, allowMissingColumns=True)
        .groupBy("hour_ts", *PARTITION_KEY)
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum(bit_count("present")).alias("n_messages"),
        )
    )
    window = Window.partitionBy(*PARTITION_KEY)
    desc_window = window.orderBy(desc("hour_ts"))
    return hourly_stats.select(
        "hour_ts",
        *PARTITION_KEY,
        coalesce(
            F.min("lowest").over(desc_window), F.max("highest").over(window) + 1
        ).alias("start_offset"),
        F.sum("n_messages").over(window).alias("n_messages"),
    )


def _block_window() -> ChunkedWindow:
    return ChunkedWindow(PARTITION_KEY, ["block"], shiftright("block", CHUNK_BITS))


def _min_max_offset_aggs() -> list[Column]:
    return [F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")]


def _with_preceding_count(bitmaps: DataFrame) -> DataFrame:
    return _block_window().sum_before(bitmaps, bit_count("present"), "n_before")


def _count_messages_before_slot() -> Column:
    return col("n_before") + bit_count(
        col("present").bitwiseAND(blocks.bitmap_before_slot(col("slot")))
    )
