"""Match log messages to the ledger batches that read them.

A range join keyed only on partition would compare every message with every offset range in its partition.
Instead, both sides are bucketed into blocks of 64 offsets and equi-joined on the block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wordtide.functions import blocks
from wordtide.operators.counts import explode_words
from wordtide.operators.ledger import compute_partition_spans
from wordtide.operators.lookup import Lookup
from wordtide.operators.offsets import (
    BLOCK_KEY,
    explode_offset_bitmaps,
    build_offset_bitmaps,
)
from wordtide.operators.positions import get_ledger_positions, build_position_lookup
from wordtide.schemas import MESSAGE_KEY, PARTITION_KEY

# A segment spans 2^16 offsets, and a bucket at each higher level spans 2^8 buckets of the level below.
SEGMENT_BITS = 16
LEVEL_BITS = 8
LEVEL_SHIFTS = list(range(SEGMENT_BITS, 64, LEVEL_BITS))
# Blocks read by more batches than this (e.g. by a stuck consumer) are salted across several tasks.
BATCHES_PER_SHARD = 10_000


def build_coverage_bitmaps(
    messages: DataFrame,
    ledger: DataFrame,
    batch: Sequence[str] = ("batch_id",),
    n_long_ranges: int | None = None,
) -> DataFrame:
    """Return one row per batch and block, with a bitmap of the ``covered`` offsets.

    Duplicate and overlapping ranges within a batch are merged. Blocks without messages may be omitted.
    Pass ``n_long_ranges``, the number of ranges spanning more than two segments, to save a scan if it is known.
    """
    ranges = ledger.filter(col("from_offset") < col("until_offset")).select(
        *PARTITION_KEY,
        *batch,
        col("from_offset").alias("first"),
        (col("until_offset") - 1).alias("last"),
    )
    first, last = col("first"), col("last")
    short_ranges = ranges.filter(~_is_long_range(first, last))
    long_ranges = ranges.filter(_is_long_range(first, last))
    # Checking the ledger for long ranges first usually avoids a scan of the log.
    if n_long_ranges is None:
        n_long_ranges = long_ranges.count()
    if n_long_ranges:
        short_ranges = short_ranges.unionByName(
            _prune_long_ranges(long_ranges.distinct(), messages)
        )
    return (
        short_ranges.withColumn(
            "block",
            explode(sequence(blocks.block_index(first), blocks.block_index(last))),
        )
        .groupBy(*BLOCK_KEY, *batch)
        .agg(bit_or(blocks.range_bitmap(col("block"), first, last)).alias("covered"))
    )


def within_spans(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop messages outside their partition's overall ledger span, to reduce the data shuffled by a replay."""
    offset = col("msg_offset")
    joined = Lookup(compute_partition_spans(ledger), PARTITION_KEY).attach(messages)
    return joined.filter(
        (col("from_offset") <= offset) & (offset < col("until_offset"))
    ).select(*messages.columns)


def pack_blocks(messages: DataFrame, content: str = "payload") -> DataFrame:
    """Return one row per block, with the offset and ``content`` of its distinct ``messages``.

    A single shuffle both deduplicates the messages and partitions them for a join on the block key.
    """
    return messages.groupBy(
        *PARTITION_KEY, blocks.block_index(col("msg_offset")).alias("block")
    ).agg(collect_set(struct("msg_offset", content)).alias("messages"))


def unpack_covered(joined: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode packed blocks joined to bitmaps into one row per ``covered`` message, with ``keep`` columns first."""
    return (
        joined.select(*keep, *PARTITION_KEY, "covered", inline("messages"))
        .filter(blocks.has_slot(col("covered"), blocks.slot_index(col("msg_offset"))))
        .drop("covered")
    )


def replay_ranges(
    messages: DataFrame,
    ledger: DataFrame,
    batch: Sequence[str] = ("batch_id",),
    content: str = "payload",
) -> DataFrame:
    """Return each distinct message and its ``content`` once per batch that covers it, with ``batch`` columns first."""
    start = col("from_offset")
    until = col("until_offset")
    is_long = when(start < until, _is_long_range(start, until - 1))
    n_batches, n_long_ranges = ledger.agg(
        approx_count_distinct(batch[0]), count_if(is_long)
    ).first()
    packed = pack_blocks(messages, content)
    covered = build_coverage_bitmaps(messages, ledger, batch, n_long_ranges)
    if n_batches <= BATCHES_PER_SHARD:
        joined = packed.join(covered, list(BLOCK_KEY))
    else:
        joined = _salted_join_by_block(packed, covered, batch)
    return unpack_covered(joined, batch)


def count_message_reads(
    messages: DataFrame, ledger: DataFrame, present: DataFrame | None = None
) -> DataFrame:
    """Return each distinct message's ``n_reads`` by distinct batches, and whether the consumer has ``passed`` it.

    Pass the result of ``build_offset_bitmaps`` as ``present`` to save a scan if it is already available.
    """
    if present is None:
        present = build_offset_bitmaps(messages)
    slot_sums_sql = ", ".join(
        f"sum(bit_get(covered, {slot}))" for slot in range(blocks.BLOCK_SIZE)
    )
    reads = (
        build_coverage_bitmaps(messages, ledger)
        .groupBy(*BLOCK_KEY)
        .agg(expr(f"array({slot_sums_sql})").alias("reads"))
    )
    with_positions = build_position_lookup(get_ledger_positions(ledger)).attach(
        present, "left"
    )
    return explode_offset_bitmaps(
        with_positions.join(reads, list(BLOCK_KEY), "left")
    ).select(
        *MESSAGE_KEY,
        zeroifnull(get("reads", "slot")).alias("n_reads"),
        coalesce(col("msg_offset") < col("next_offset"), lit(False)).alias("passed"),
    )


def audit_delivery(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the messages in each partition that were read once, read repeatedly, skipped, or are still pending."""
    n_reads = col("n_reads")
    passed = col("passed")
    return (
        count_message_reads(messages, ledger)
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("n_messages"),
            count_if(n_reads == 1).alias("n_once"),
            count_if(n_reads > 1).alias("n_repeated"),
            count_if((n_reads == 0) & passed).alias("n_skipped"),
            count_if((n_reads == 0) & ~passed).alias("n_pending"),
        )
    )


def compute_count_corrections(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each word's undercount (``missed``), overcount (``excess``), and the net ``correction`` to add.

    Skipped and reprocessed messages are identified from offsets alone, so only their payloads are shuffled and split.
    """
    n_reads = col("n_reads")
    miscounted = Lookup(
        count_message_reads(messages, ledger).filter(col("passed") & (n_reads != 1)),
        MESSAGE_KEY,
    )
    payloads = (
        miscounted.attach(messages)
        .select(*MESSAGE_KEY, "n_reads", "payload")
        .distinct()
    )
    return (
        explode_words(payloads, ["n_reads"])
        .groupBy("word")
        .agg(
            count_if(n_reads == 0).alias("missed"),
            F.sum(greatest(n_reads - 1, lit(0))).alias("excess"),
        )
        .withColumn("correction", col("missed") - col("excess"))
    )


def _salted_join_by_block(
    packed: DataFrame, covered: DataFrame, batch: Sequence[str]
) -> DataFrame:
    """Join on the block key, salting skewed blocks: hash their batches to shards and replicate messages to each."""
    n_shards = col("n_shards")
    shard_counts = covered.groupBy(*BLOCK_KEY).agg(
        ceil(count("*") / BATCHES_PER_SHARD).alias("n_shards")
    )
    skewed_blocks = Lookup(shard_counts.filter(n_shards > 1), BLOCK_KEY)
    unsalted_join = packed.join(skewed_blocks.attach(covered, "anti"), list(BLOCK_KEY))
    if skewed_blocks.table.isEmpty():
        return unsalted_join
    replicated = skewed_blocks.attach(packed).withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    salted = skewed_blocks.attach(covered).withColumn(
        "shard", pmod(xxhash64(*batch), n_shards)
    )
    # Force a shuffle: a broadcast join would leave all replicas in the task that created them.
    salted_join = replicated.hint("shuffle_hash").join(
        salted, [*BLOCK_KEY, "n_shards", "shard"]
    )
    return unsalted_join.unionByName(salted_join.drop("n_shards", "shard"))


def _prune_long_ranges(long_ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """Clip long ranges to the segments that contain messages.

    A range may span billions of offsets that never existed or have expired, so it cannot be exploded into
    blocks. Each range is joined to its segments at the finest level where it spans at most 256 buckets.
    """
    first = col("first")
    last = col("last")
    shift = col("shift")
    valid_shifts = F.filter(
        lit(LEVEL_SHIFTS),
        lambda bits: _offset_bucket(last, bits) - _offset_bucket(first, bits)
        < 1 << LEVEL_BITS,
    )
    bucketed_ranges = long_ranges.withColumn("shift", valid_shifts[0]).withColumn(
        "cell",
        explode(sequence(_offset_bucket(first, shift), _offset_bucket(last, shift))),
    )
    segments = (
        messages.groupBy(*PARTITION_KEY, shiftright("msg_offset", SEGMENT_BITS))
        .agg(F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest"))
        .withColumn("shift", explode(lit(LEVEL_SHIFTS)))
        .withColumn("cell", _offset_bucket(col("lowest"), shift))
    )
    return (
        bucketed_ranges.join(segments, [*PARTITION_KEY, "shift", "cell"])
        .withColumns(
            {"first": greatest(first, "lowest"), "last": least(last, "highest")}
        )
        .filter(first <= last)
        .select(*long_ranges.columns)
    )


def _is_long_range(first: Column, last: Column) -> Column:
    return (
        _offset_bucket(last, lit(SEGMENT_BITS))
        - _offset_bucket(first, lit(SEGMENT_BITS))
        > 1
    )


def _offset_bucket(offset: Column, shift: Column) -> Column:
    return call_function("shiftright", offset, shift)
