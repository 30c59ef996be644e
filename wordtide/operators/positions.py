"""Consumer positions: the ``next_offset`` to read from each partition."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    lit,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from wordtide.operators.lookup import Lookup
from wordtide.schemas import LONG, PARTITION_KEY, POSITIONS_SCHEMA, STRING, build_schema
from wordtide.sinks.versioned import UpsertTable

MERGED_POSITIONS_SCHEMA = build_schema(
    topic=STRING, partition_id=LONG, next_offset=LONG, origin=STRING
)


def get_ledger_positions(ledger: DataFrame) -> DataFrame:
    """Return each partition's highest ``until_offset`` as its position, with its latest batch id and timestamp."""
    return ledger.groupBy(*PARTITION_KEY).agg(
        F.max("until_offset").alias("next_offset"),
        F.max("batch_id").alias("last_batch_id"),
        F.max("batch_ts").alias("last_batch_ts"),
    )


def get_positions_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each partition's position: one past the highest offset that arrived before ``as_of``."""
    return (
        messages.filter(col("arrived_at") < as_of)
        .groupBy(*PARTITION_KEY)
        .agg((F.max("msg_offset") + 1).alias("next_offset"))
    )


def build_position_lookup(positions: DataFrame) -> Lookup:
    """Build a lookup of positions, keyed by partition."""
    return Lookup(positions.select(*POSITIONS_SCHEMA.names), PARTITION_KEY)


def filter_from_positions(messages: DataFrame, positions: Lookup) -> DataFrame:
    """Return the rows at or above their partition's position. Partitions without a position are read in full."""
    is_unread = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    return (
        positions.attach(messages, "left").filter(is_unread).select(*messages.columns)
    )


def filter_unread_rows(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows left to read when resuming from the ledger. Gaps below a position remain skipped."""
    return filter_from_positions(
        messages, build_position_lookup(get_ledger_positions(ledger))
    )


def filter_rows_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return each partition's rows up to and including the highest offset that arrived before ``as_of``."""
    joined_df = build_position_lookup(get_positions_as_of(messages, as_of)).attach(
        messages
    )
    return joined_df.filter(col("msg_offset") < col("next_offset")).select(
        *messages.columns
    )


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return each partition's latest poll with non-null ``earliest_offset`` and ``latest_offset``."""
    return (
        polls.dropna(subset=["earliest_offset", "latest_offset"])
        .groupBy(*PARTITION_KEY)
        .agg(
            F.max("polled_at").alias("polled_at"),
            max_by("earliest_offset", "polled_at").alias("earliest_offset"),
            max_by("latest_offset", "polled_at").alias("latest_offset"),
        )
    )


def resolve_saved_positions(saved_positions: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the ``saved_offset`` and a readable ``next_offset`` for every partition in either table.

    Uses the saved offset if it is within the latest complete poll's range, and otherwise resets to the earliest
    offset. Without a complete poll, falls back to the saved offset, then to 0.
    """
    join_keys = list(PARTITION_KEY)
    saved_offset = col("saved_offset")
    earliest_offset = col("earliest_offset")
    valid_offset = when(
        saved_offset.between(earliest_offset, col("latest_offset")), saved_offset
    )
    return (
        saved_positions.select(*join_keys, col("next_offset").alias("saved_offset"))
        .join(polls.select(*join_keys).distinct(), join_keys, "full")
        .join(get_latest_polls(polls), join_keys, "left")
        .select(
            *join_keys,
            saved_offset,
            coalesce(valid_offset, earliest_offset, saved_offset, lit(0)).alias(
                "next_offset"
            )
        )
    )


def with_idle_ranges(
    ranges: DataFrame | None, positions: DataFrame | None
) -> DataFrame:
    """Return one ledger row, with the updated position, for each partition in ``ranges`` or ``positions``.

    An idle partition gets an empty range at its position. A batch of late messages never moves a position backwards.
    """
    null_long = lit(None).cast("long")
    range_cols = ["from_offset", "until_offset", "n_rows", "n_words"]
    dfs = (
        []
        if ranges is None
        else [ranges.withColumn("next_offset", col("until_offset"))]
    )
    if positions is not None:
        idle_defaults = {
            **dict.fromkeys(range_cols, null_long),
            "batch_ts": current_timestamp(),
        }
        dfs.append(positions.select(*POSITIONS_SCHEMA.names).withColumns(idle_defaults))
    position = F.max("next_offset")
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(*PARTITION_KEY)
        .agg(
            coalesce(F.min("from_offset"), position).alias("from_offset"),
            coalesce(F.max("until_offset"), position).alias("until_offset"),
            F.min("batch_ts").alias("batch_ts"),
            position.alias("next_offset"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            zeroifnull(F.sum("n_words")).alias("n_words"),
        )
    )


def build_offsets_json(positions: DataFrame) -> DataFrame:
    """Return one row with the positions as Kafka ``startingOffsets`` JSON, plus topic and partition counts.

    Topics are sorted by code point and partitions numerically: ``{"a":{"2":40,"10":7},"b":{"0":5}}``.
    The document has to be aggregated into a single value, with one entry per partition.
    """
    topic_offsets = positions.groupBy("topic").agg(
        sort_array(collect_list(struct("partition_id", "next_offset"))).alias("entries")
    )
    topics = sort_array(collect_list(struct("topic", "entries")))
    topic_entries = transform(
        topics, lambda item: struct(item["topic"], map_from_entries(item["entries"]))
    )
    return topic_offsets.agg(
        to_json(map_from_entries(topic_entries)).alias("offsets_json"),
        count("*").alias("n_topics"),
        zeroifnull(F.sum(size("entries"))).alias("n_partitions"),
    )


def merge_positions(
    path: str, from_ledger: DataFrame, from_store: DataFrame
) -> DataFrame:
    """Upsert the ledger's and then the store's positions into the table at ``path``, and return its contents.

    Keeps the higher position and prefers the ledger on ties, so positions never decrease and the merge is idempotent.
    """
    precedence = struct("next_offset", col("origin") == "ledger")
    merge_aggs = {
        "next_offset": F.max("next_offset"),
        "origin": max_by("origin", precedence),
    }
    table = UpsertTable(
        from_ledger.sparkSession, path, MERGED_POSITIONS_SCHEMA, merge_aggs
    )
    table.upsert(from_ledger.withColumn("origin", lit("ledger")))
    table.upsert(from_store.withColumn("origin", lit("store")))
    return table.read()
