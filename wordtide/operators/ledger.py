"""Audit and maintain the ledger of offset ranges. Windows over a partition's ranges are always chunked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from wordtide.functions.clock import MICROS_PER_SECOND, micros_between
from wordtide.functions.numbers import clamp_non_negative
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.components import connected_components
from wordtide.operators.lookup import Lookup
from wordtide.schemas import PARTITION_KEY
from wordtide.settings import DEFAULT_INTERVAL_SECONDS

START_KEY = (*PARTITION_KEY, "from_offset")
# A chunk spans 2^10 batch ids or 2^18 offsets.
BATCH_CHUNK_BITS = 10
OFFSET_CHUNK_BITS = 18


def compute_offset_ranges(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the offset range and ``n_rows`` per partition for a batch of messages."""
    return messages.groupBy(*by, *PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("n_rows"),
    )


def compute_partition_spans(ledger: DataFrame) -> DataFrame:
    """Return the smallest range per partition that contains every offset covered by the ledger."""
    return (
        ledger.filter(col("from_offset") < col("until_offset"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
        )
    )


def summarize_batches(
    ledger: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Return each batch's partition count, offset count, duration, and whether it overran the batch interval."""
    partition_stats = ledger.groupBy("batch_id", *PARTITION_KEY).agg(
        F.min("batch_ts").alias("batch_ts"),
        clamp_non_negative(F.max("until_offset") - F.min("from_offset")).alias(
            "n_offsets"
        ),
        F.max("committed_at").alias("committed_at"),
    )
    duration_seconds = (
        micros_between(F.min("batch_ts"), F.max("committed_at")) / MICROS_PER_SECOND
    )
    return partition_stats.groupBy("batch_id").agg(
        F.min("batch_ts").alias("batch_ts"),
        count("*").alias("n_partitions"),
        F.sum("n_offsets").alias("n_offsets"),
        duration_seconds.alias("took_seconds"),
        (duration_seconds > interval_seconds).alias("overran"),
    )


def find_gaps_and_overlaps(ledger: DataFrame) -> DataFrame:
    """Find ranges that do not start where the partition's previous range ended, with the ``gap`` or ``overlap``."""
    order_cols = ["batch_id", "from_offset", "until_offset"]
    ranges = ledger.select(*PARTITION_KEY, *order_cols).distinct()
    window = ChunkedWindow(
        PARTITION_KEY, order_cols, shiftright("batch_id", BATCH_CHUNK_BITS)
    )
    start = col("from_offset")
    prev_until = col("previous.until_offset")
    return (
        window.max_before(ranges, struct(*order_cols), "previous")
        .filter(start != prev_until)
        .select(
            *ranges.columns,
            prev_until.alias("prev_until"),
            clamp_non_negative(start - prev_until).alias("gap"),
            clamp_non_negative(prev_until - start).alias("overlap"),
        )
    )


def merge_ranges(ledger: DataFrame) -> DataFrame:
    """Merge each partition's adjacent and overlapping ranges into spans. Inverted ranges are excluded."""
    start = col("from_offset")
    prev_max_end = col("reach")
    ranges = ledger.filter(start <= col("until_offset"))
    longest_ranges = ranges.groupBy(*START_KEY).agg(
        F.max("until_offset").alias("until_offset")
    )
    with_prev_end = _start_offset_window().max_before(
        longest_ranges, col("until_offset"), "reach"
    )
    new_span_start = when(prev_max_end.isNull() | (start > prev_max_end), start)
    with_span_start = _start_offset_window().max_before(
        with_prev_end, new_span_start, "last_opening"
    )
    return (
        Lookup(
            with_span_start.select(
                *START_KEY, coalesce(new_span_start, "last_opening").alias("span_start")
            ),
            START_KEY,
        )
        .attach(ranges)
        .groupBy(*PARTITION_KEY, col("span_start").alias("from_offset"))
        .agg(
            F.max("until_offset").alias("until_offset"),
            count_distinct("batch_id").alias("n_batches"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def group_overlapping_batches(ledger: DataFrame) -> DataFrame:
    """Group batches whose offsets overlap transitively, and label each with its group's lowest batch id and size."""
    members = connected_components(_build_overlap_edges(ledger)).withColumnRenamed(
        "node", "batch_id"
    )
    groups = members.groupBy("component").agg(
        F.min("batch_id").alias("lowest"), count("*").alias("size")
    )
    batch_groups = Lookup(groups, ["component"]).attach(members)
    return (
        ledger.select("batch_id")
        .distinct()
        .join(batch_groups, "batch_id", "left")
        .select(
            "batch_id",
            coalesce("lowest", "batch_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _build_overlap_edges(ledger: DataFrame) -> DataFrame:
    """Build at most one edge per range, preserving the connected components of the full overlap graph.

    Each range is linked to the longest range with the same start offset. That range is linked to the earlier
    range with the highest end offset, which must overlap it if any earlier range does.
    """
    ranges = ledger.filter(col("from_offset") < col("until_offset"))
    by_start = ranges.groupBy(*START_KEY)
    # Ties can be broken arbitrarily, since all ranges with the same start offset end up connected.
    max_end = F.max("until_offset")
    longest_batch_id = max_by("batch_id", "until_offset")
    longest = struct(
        max_end.alias("until_offset"), longest_batch_id.alias("batch_id")
    ).alias("longest")
    edges_to_earlier = (
        _start_offset_window()
        .max_before(by_start.agg(longest), col("longest"), "farthest")
        .filter(col("farthest.until_offset") > col("from_offset"))
        .select(
            col("longest.batch_id").alias("node"),
            col("farthest.batch_id").alias("other"),
        )
    )
    shared_starts = (
        by_start.agg(longest, (F.min("batch_id") < F.max("batch_id")).alias("shared"))
        .filter("shared")
        .select(*START_KEY, col("longest.batch_id").alias("other"))
    )
    edges_to_longest = (
        Lookup(shared_starts, START_KEY)
        .attach(ranges)
        .select(col("batch_id").alias("node"), "other")
    )
    return edges_to_earlier.unionByName(edges_to_longest)


def _start_offset_window() -> ChunkedWindow:
    return ChunkedWindow(
        PARTITION_KEY, ["from_offset"], shiftright("from_offset", OFFSET_CHUNK_BITS)
    )
