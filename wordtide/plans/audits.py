"""Audits that detect skipped, reprocessed or incorrectly stored data from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.coverage import (
    audit_delivery,
    compute_count_corrections,
    replay_ranges,
    within_spans,
)
from wordtide.operators.history import find_duplicate_batches
from wordtide.operators.ledger import find_gaps_and_overlaps, group_overlapping_batches
from wordtide.operators.repair import reconcile_counts
from wordtide.plans.sql import (
    DISTINCT_MESSAGES_SQL,
    LEDGER_POSITIONS_SQL,
    REPLAYED_MESSAGES_SQL,
    word_totals_sql,
    explode_words_sql,
)
from wordtide.sources.tables import read_table

RANGE_REPLAY_SQL = f"SELECT * FROM {REPLAYED_MESSAGES_SQL}"


def range_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger's offset ranges to return the exact payloads each batch read."""
    ledger = read_table(spark, data_dir, "offset_ledger")
    return replay_ranges(
        within_spans(read_table(spark, data_dir, "topic_messages"), ledger), ledger
    )


LEDGER_GAPS_OVERLAPS_SQL = """
    SELECT *, greatest(from_offset - prev_until, 0) AS gap, greatest(prev_until - from_offset, 0) AS overlap
    FROM (SELECT *, lag(until_offset) OVER (
                        PARTITION BY topic, partition_id ORDER BY batch_id, from_offset, until_offset) AS prev_until
          FROM (SELECT DISTINCT topic, partition_id, batch_id, from_offset, until_offset FROM offset_ledger))
    WHERE from_offset <> prev_until"""


def ledger_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between consecutive offset ranges in each partition."""
    return find_gaps_and_overlaps(read_table(spark, data_dir, "offset_ledger"))


MESSAGE_READ_COUNTS_SQL = f"""(
    SELECT m.*, coalesce(n_reads, 0) AS k, coalesce(msg_offset < next_offset, false) AS passed
    FROM {DISTINCT_MESSAGES_SQL} m
    LEFT JOIN (SELECT topic, partition_id, msg_offset, count(*) AS n_reads FROM {REPLAYED_MESSAGES_SQL} GROUP BY ALL)
         USING (topic, partition_id, msg_offset)
    LEFT JOIN {LEDGER_POSITIONS_SQL} USING (topic, partition_id))"""

DELIVERY_AUDIT_SQL = f"""
    SELECT topic, partition_id, count(*) AS n_messages, count(*) FILTER (k = 1) AS n_once,
           count(*) FILTER (k > 1) AS n_repeated, count(*) FILTER (k = 0 AND passed) AS n_skipped,
           count(*) FILTER (k = 0 AND NOT passed) AS n_pending
    FROM {MESSAGE_READ_COUNTS_SQL} GROUP BY topic, partition_id"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partition's messages by delivery status: processed once, reprocessed, skipped or pending."""
    messages = read_table(spark, data_dir, "topic_messages")
    return audit_delivery(messages, read_table(spark, data_dir, "offset_ledger"))


WORD_COUNT_CORRECTIONS_SQL = f"""
    SELECT word, count(*) FILTER (k = 0) AS missed, sum(greatest(k - 1, 0))::BIGINT AS excess,
           missed - excess AS correction
    FROM {explode_words_sql(MESSAGE_READ_COUNTS_SQL)} WHERE passed AND k <> 1 GROUP BY word"""


def word_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-word count corrections for skipped and reprocessed messages."""
    messages = read_table(spark, data_dir, "topic_messages")
    return compute_count_corrections(
        messages, read_table(spark, data_dir, "offset_ledger")
    )


STORED_COUNTS_RECONCILE_SQL = f"""
    SELECT batch_id, word, coalesce(stored, 0) AS stored_total, coalesce(total, 0) AS recount_total
    FROM (SELECT batch_id, word, sum(word_count)::BIGINT AS stored FROM stored_counts GROUP BY ALL)
    FULL JOIN ({word_totals_sql(REPLAYED_MESSAGES_SQL, "batch_id, word")}) USING (batch_id, word)
    WHERE stored_total <> recount_total
      AND batch_id IN (SELECT batch_id FROM stored_counts INTERSECT SELECT batch_id FROM offset_ledger)"""


def stored_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's stored counts with a recount of its offset ranges in the ledger."""
    return reconcile_counts(
        read_table(spark, data_dir, "stored_counts"),
        read_table(spark, data_dir, "offset_ledger"),
        read_table(spark, data_dir, "topic_messages"),
    )


DUPLICATE_BATCHES_SQL = """
    SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS original_batch_id, len(content) AS n_pairs
    FROM (SELECT batch_id, list_sort(list(DISTINCT {'word': word, 'n': word_count})) AS content
          FROM stored_counts GROUP BY batch_id)
    QUALIFY batch_id > original_batch_id"""


def duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches appended under a new ID after a restart, using only the counts table."""
    return find_duplicate_batches(read_table(spark, data_dir, "stored_counts"))


REPLAY_BATCH_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.batch_id, b.batch_id AS other
        FROM offset_ledger a JOIN offset_ledger b USING (topic, partition_id)
        WHERE greatest(a.from_offset, b.from_offset) < least(a.until_offset, b.until_offset)),
    reached AS (
        SELECT batch_id, batch_id AS member FROM offset_ledger
        UNION SELECT reached.batch_id, other FROM reached JOIN links ON member = links.batch_id)
    SELECT batch_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY batch_id"""


def replay_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches whose offset ranges overlap, directly or transitively, since they must be repaired together."""
    return group_overlapping_batches(read_table(spark, data_dir, "offset_ledger"))
