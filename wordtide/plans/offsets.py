"""Offset management: resume positions, offset ranges and backlog."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.offsets import (
    split_into_batches,
    find_offset_gaps,
    compute_minute_ranges,
    compute_rewind_offsets,
)
from wordtide.operators.positions import (
    get_ledger_positions,
    merge_positions,
    build_offsets_json,
    filter_unread_rows,
)
from wordtide.plans.sql import (
    ARRIVAL_HOUR_SQL,
    ARRIVAL_MINUTE_SQL,
    DISTINCT_MESSAGES_SQL,
    LEDGER_POSITIONS_SQL,
    STORE_ENTRIES_SQL,
    UNREAD_ROWS_SQL,
    utc_sql,
)
from wordtide.sources.position_store import load_positions, parse_store
from wordtide.sources.tables import read_table
from wordtide.workspace import make_work_dir_path

MINUTE_OFFSET_RANGES_SQL = f"""
    SELECT {ARRIVAL_MINUTE_SQL} AS minute_ts, topic, partition_id, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset, count(DISTINCT msg_offset) AS n_messages
    FROM topic_messages GROUP BY ALL"""


def minute_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range that each 60-second batch reads from each partition."""
    return compute_minute_ranges(read_table(spark, data_dir, "topic_messages"))


STORE_POSITIONS_SQL = f"SELECT * FROM {STORE_ENTRIES_SQL}"


def store_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the offsets in the key/value store, flagging topics without valid offsets."""
    return parse_store(read_table(spark, data_dir, "position_store"))


LEDGER_NEXT_OFFSETS_SQL = f"""
    SELECT topic, partition_id, max(until_offset) AS next_offset, max(batch_id) AS last_batch_id,
           max({utc_sql("batch_ts")}) AS last_batch_ts
    FROM offset_ledger GROUP BY ALL"""


def ledger_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset to read for each partition in the ledger."""
    return get_ledger_positions(read_table(spark, data_dir, "offset_ledger"))


RESUME_OFFSETS_JSON_SQL = f"""
    SELECT '{{' || coalesce(string_agg(to_json(topic) || ':{{' || entries || '}}', ',' ORDER BY topic), '') || '}}'
               AS offsets_json,
           count(*) AS n_topics, coalesce(sum(n), 0)::BIGINT AS n_partitions
    FROM (SELECT topic, count(*) AS n,
                 string_agg('"' || partition_id || '":' || next_offset, ',' ORDER BY partition_id) AS entries
          FROM {LEDGER_POSITIONS_SQL} GROUP BY topic)"""


def resume_offsets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the starting offsets JSON that a restarted consumer passes to its source."""
    return build_offsets_json(
        get_ledger_positions(read_table(spark, data_dir, "offset_ledger"))
    )


MERGED_POSITIONS_SQL = f"""
    SELECT topic, partition_id, greatest(l.next_offset, saved_offset) AS next_offset,
           if(l.next_offset IS NULL OR saved_offset > l.next_offset, 'store', 'ledger') AS origin
    FROM {LEDGER_POSITIONS_SQL} l
    FULL JOIN (SELECT * FROM {STORE_ENTRIES_SQL} WHERE status = 'ok') USING (topic, partition_id)"""


def store_to_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the offsets from the key/value store and the ledger into one table so the store can be retired."""
    return merge_positions(
        make_work_dir_path(spark, "positions"),
        from_ledger=get_ledger_positions(read_table(spark, data_dir, "offset_ledger")),
        from_store=load_positions(read_table(spark, data_dir, "position_store")),
    )


UNREAD_MESSAGES_SQL = f"""
    SELECT DISTINCT * REPLACE ({utc_sql("arrived_at")} AS arrived_at, {utc_sql("ts")} AS ts) FROM {UNREAD_ROWS_SQL}"""


def unread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct messages that remain to be processed after a restart."""
    messages = read_table(spark, data_dir, "topic_messages")
    return filter_unread_rows(
        messages, read_table(spark, data_dir, "offset_ledger")
    ).distinct()


CATCH_UP_PLAN_SQL = f"""
    SELECT topic, partition_id, (number - 1) // 100 + 1 AS batch_no, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset, count(*) AS n_messages
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS number
          FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM {UNREAD_ROWS_SQL}))
    GROUP BY ALL"""


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition's backlog into batches of up to 100 messages to avoid an oversized first batch."""
    messages = read_table(spark, data_dir, "topic_messages")
    return split_into_batches(
        filter_unread_rows(messages, read_table(spark, data_dir, "offset_ledger"))
    )


REWIND_OFFSETS_SQL = f"""
    WITH hours AS (SELECT list(DISTINCT {ARRIVAL_HOUR_SQL}) AS hours FROM topic_messages),
    seen AS (SELECT *, unnest((SELECT hours FROM hours)) AS hour_ts FROM {DISTINCT_MESSAGES_SQL}),
    starts AS (
        SELECT hour_ts, topic, partition_id,
               coalesce(min(msg_offset) FILTER ({utc_sql("arrived_at")} >= hour_ts), max(msg_offset) + 1)
                   AS start_offset
        FROM seen GROUP BY hour_ts, topic, partition_id)
    SELECT hour_ts, topic, partition_id, start_offset, count(*) FILTER (msg_offset >= start_offset) AS n_to_replay
    FROM starts JOIN seen USING (hour_ts, topic, partition_id) GROUP BY 1, 2, 3, 4"""


def rewind_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-partition starting offsets needed to reprocess all messages from each hour onward."""
    return compute_rewind_offsets(read_table(spark, data_dir, "topic_messages"))


LOG_OFFSET_HOLES_SQL = f"""
    SELECT *, until_offset - from_offset AS n_missing
    FROM (SELECT topic, partition_id,
                 lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS from_offset,
                 msg_offset AS until_offset
          FROM {DISTINCT_MESSAGES_SQL})
    WHERE from_offset < until_offset"""


def log_offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the captured log and cannot be recovered by replay."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))
