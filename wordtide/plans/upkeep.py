"""Repair, compact and export the counts table, ledger and archive. Each query works on its own copy of the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wordtide.operators.coverage import count_message_reads
from wordtide.operators.ledger import merge_ranges
from wordtide.operators.lookup import Lookup
from wordtide.operators.repair import (
    backfill_batches,
    compute_batch_sizes,
    find_missing_batches,
    rewrite_batches,
)
from wordtide.plans.sql import (
    DISTINCT_MESSAGES_SQL,
    REPLAYED_MESSAGES_SQL,
    time_bucket_sql,
    word_totals_sql,
    utc_sql,
)
from wordtide.schemas import MESSAGE_KEY, STORED_COUNTS_SCHEMA
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.sinks.daily_counts import DailyCounts
from wordtide.sinks.export import export_daily_totals
from wordtide.sinks.versioned import publish
from wordtide.sources.tables import read_table
from wordtide.streaming.archive import MessageArchive
from wordtide.workspace import make_work_dir_path, make_unique_name

RECOUNT_SQL = word_totals_sql(REPLAYED_MESSAGES_SQL, "batch_id, word")

BATCH_REWRITE_SQL = f"""
    SELECT batch_id, rewritten, rows_before, words_before,
           if(rewritten, coalesce(n_rows, 0), rows_before) AS rows_after,
           if(rewritten, coalesce(n_words, 0), words_before) AS words_after
    FROM (SELECT batch_id, count(*) AS rows_before, sum(word_count)::BIGINT AS words_before,
                 batch_id IN (SELECT batch_id FROM offset_ledger) AS rewritten
          FROM stored_counts GROUP BY batch_id)
    LEFT JOIN (SELECT batch_id, count(*) AS n_rows, sum(total)::BIGINT AS n_words
               FROM ({RECOUNT_SQL}) GROUP BY batch_id) USING (batch_id)"""


def batch_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each replayable batch with recomputed counts and compare every batch's size before and after."""
    stored_counts = read_table(spark, data_dir, "stored_counts")
    database = create_database(
        spark, make_unique_name("repair"), make_work_dir_path(spark, "batch_rewrite")
    )
    table = CatalogBatchTable(spark, database, "stored_counts", STORED_COUNTS_SCHEMA)
    table.add_batches(stored_counts)
    ledger = read_table(spark, data_dir, "offset_ledger")
    rewritten_batches = rewrite_batches(
        table, ledger, read_table(spark, data_dir, "topic_messages")
    )
    return (
        compute_batch_sizes(stored_counts, "rows_before", "words_before")
        .join(
            compute_batch_sizes(table.read(), "rows_after", "words_after"),
            "batch_id",
            "left",
        )
        .join(rewritten_batches.withColumn("rewritten", lit(True)), "batch_id", "left")
        .fillna({"rewritten": False, "rows_after": 0, "words_after": 0})
        .select(
            "batch_id",
            "rewritten",
            "rows_before",
            "words_before",
            "rows_after",
            "words_after",
        )
    )


MISSING_BATCH_BACKFILL_SQL = f"""
    SELECT batch_id, batch_ts, word, total::INTEGER AS word_count
    FROM ({RECOUNT_SQL})
    JOIN (SELECT batch_id, min({utc_sql("batch_ts")}) AS batch_ts FROM offset_ledger GROUP BY 1) USING (batch_id)
    WHERE batch_id NOT IN (SELECT batch_id FROM stored_counts)"""


def missing_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill batches recorded in the ledger but missing from the counts table, and return the appended rows."""
    table = BatchTable(
        spark, make_work_dir_path(spark, "backfill"), STORED_COUNTS_SCHEMA
    )
    table.add_batches(read_table(spark, data_dir, "stored_counts"))
    ledger = read_table(spark, data_dir, "offset_ledger")
    return backfill_batches(
        table, ledger, read_table(spark, data_dir, "topic_messages")
    )


ARCHIVE_BACKFILL_SQL = f"""
    SELECT batch_id, word, min({utc_sql("batch_ts")}) AS batch_ts, sum(word_count)::BIGINT AS total, false AS rebuilt
    FROM stored_counts GROUP BY batch_id, word
    UNION ALL SELECT batch_id, word, batch_ts, word_count, true FROM ({MISSING_BATCH_BACKFILL_SQL})"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream, backfill missing batches using only archived messages, and return the repaired table."""
    archive = MessageArchive(spark, make_work_dir_path(spark, "archive")).drain_log(
        data_dir
    )
    stored_counts = read_table(spark, data_dir, "stored_counts")
    ledger = read_table(spark, data_dir, "offset_ledger")
    table = BatchTable(
        spark, make_work_dir_path(spark, "archive_backfill"), STORED_COUNTS_SCHEMA
    )
    table.add_batches(stored_counts)
    replayable_ranges = archive.recountable(ledger)
    missing_batches = find_missing_batches(table, replayable_ranges)
    backfill_batches(table, replayable_ranges, archive.messages(), missing_batches)
    rebuilt_lookup = Lookup(
        missing_batches.table.select("batch_id", lit(True).alias("rebuilt")),
        ["batch_id"],
    )
    return (
        rebuilt_lookup.attach(table.read(), "left")
        .groupBy("batch_id", "word")
        .agg(
            F.min("batch_ts").alias("batch_ts"),
            F.sum("word_count").alias("total"),
            (count("rebuilt") > 0).alias("rebuilt"),
        )
    )


PRUNED_ARCHIVE_SQL = f"""
    WITH unproven AS (
        SELECT batch_id FROM (SELECT batch_id, word, word_count AS n FROM stored_counts
                              UNION ALL SELECT batch_id, word, -total FROM ({RECOUNT_SQL}))
        GROUP BY batch_id, word HAVING sum(n) <> 0),
    covered AS (
        SELECT topic, partition_id, msg_offset, bool_or(batch_id IN (SELECT batch_id FROM unproven)) AS needed
        FROM {REPLAYED_MESSAGES_SQL} GROUP BY topic, partition_id, msg_offset)
    SELECT topic, partition_id, msg_offset, payload, if(needed, 'unproven', 'uncounted') AS reason
    FROM {DISTINCT_MESSAGES_SQL} LEFT JOIN covered USING (topic, partition_id, msg_offset) WHERE needed IS NOT FALSE"""


def archive_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune archived messages whose stored counts are verified, and return the rest with a retention reason."""
    archive = MessageArchive(spark, make_work_dir_path(spark, "archive")).drain_log(
        data_dir
    )
    ledger = read_table(spark, data_dir, "offset_ledger")
    present_offsets = archive.prune(
        ledger, read_table(spark, data_dir, "stored_counts")
    )
    retained = archive.messages()
    reason = (
        when(col("n_reads") == 0, "uncounted").otherwise("unproven").alias("reason")
    )
    return retained.join(
        count_message_reads(retained, ledger, present_offsets), list(MESSAGE_KEY)
    ).select(*MESSAGE_KEY, "payload", reason)


LEDGER_COMPACTION_SQL = """
    WITH ranges AS (SELECT * FROM offset_ledger WHERE from_offset <= until_offset),
    openings AS (
        SELECT DISTINCT topic, partition_id, from_offset AS opening FROM ranges r
        WHERE NOT EXISTS (SELECT 1 FROM ranges e WHERE e.topic = r.topic AND e.partition_id = r.partition_id
                          AND e.from_offset < r.from_offset AND r.from_offset <= e.until_offset))
    SELECT r.topic, r.partition_id, opening AS from_offset, max(until_offset) AS until_offset,
           count(DISTINCT batch_id) AS n_batches, max(batch_id) AS last_batch_id
    FROM ranges r
    ASOF JOIN openings o ON r.topic = o.topic AND r.partition_id = o.partition_id AND r.from_offset >= opening
    GROUP BY 1, 2, 3"""


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger with adjacent and overlapping ranges merged, preserving coverage and resume offsets."""
    merged_ranges = merge_ranges(read_table(spark, data_dir, "offset_ledger"))
    return publish(merged_ranges, make_work_dir_path(spark, "compact_ledger"))


STORED_COUNTS_COMPACTION_SQL = f"""
    WITH dated AS (SELECT *, {time_bucket_sql("batch_ts", 86400)} AS day FROM stored_counts),
    marked AS (SELECT *, day < (SELECT max(day) FROM dated) AS closed FROM dated)
    SELECT if(closed, day, {utc_sql("batch_ts")}) AS period_ts, word, closed, sum(word_count)::BIGINT AS total
    FROM marked GROUP BY ALL"""


def stored_counts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from per-batch appends by aggregating each closed day to one row per word."""
    table = DailyCounts(spark, make_work_dir_path(spark, "daily_counts"))
    table.append(read_table(spark, data_dir, "stored_counts"))
    table.fold_closed_days()
    return table.period_totals()


DAILY_TOTALS_SQL = f"""
    SELECT {utc_sql("batch_ts")}::DATE AS batch_date, word, sum(word_count)::BIGINT AS total
    FROM stored_counts GROUP BY ALL"""


def counts_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily word totals to CSV and return the records read back from the exported files."""
    return export_daily_totals(
        read_table(spark, data_dir, "stored_counts"),
        make_work_dir_path(spark, "export"),
    )
