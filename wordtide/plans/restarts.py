"""Word count job lifecycle scenarios: checkpoint loss, outage recovery, topic changes and table maintenance."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from wordtide.functions.numbers import clamp_non_negative
from wordtide.operators.positions import (
    get_positions_as_of,
    get_ledger_positions,
    filter_rows_as_of,
)
from wordtide.plans.jobs import FIRST_START_AT
from wordtide.plans.sql import word_totals_sql, explode_words_sql, split_words_sql
from wordtide.schemas import PARTITION_KEY, TOPIC_WORD_COUNTS_SCHEMA, WORD_COUNTS_SCHEMA
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.ledger import Ledger
from wordtide.sources.replay import MAX_ROWS_PER_BATCH, CapturedLogSource
from wordtide.sources.tables import list_topics, read_table
from wordtide.streaming.drill import drop_middle_batch
from wordtide.streaming.live import read_source_stream
from wordtide.streaming.upkeep import (
    compact_committed_batches,
    recount_batches,
    backfill_missing_batches,
)
from wordtide.streaming.word_count import WordCountJob
from wordtide.workspace import make_work_dir_path

CHECKPOINT_LOST_AT = FIRST_START_AT + timedelta(minutes=1)
RESTART_AT = datetime(2024, 3, 5, tzinfo=UTC)
ADDED_TOPIC = "reviews"
REMOVED_TOPIC = "app.log"

ROWS_WITH_EARLY_FLAG_SQL = f"""(
    SELECT *, coalesce(msg_offset <= max(msg_offset) FILTER (arrived_at < TIMESTAMPTZ '{RESTART_AT}')
                                     OVER (PARTITION BY topic, partition_id), false) AS early
    FROM topic_messages)"""

CHECKPOINT_LOSS_PROGRESS_SQL = f"""
    SELECT topic, partition_id, start_offset,
           greatest(start_offset, max(msg_offset + 1) FILTER (arrived_at < TIMESTAMPTZ '{CHECKPOINT_LOST_AT}'))
               AS resumed_offset,
           greatest(start_offset, max(msg_offset + 1)) AS next_offset,
           count(*) FILTER (msg_offset >= start_offset) AS n_rows,
           coalesce(sum(len({split_words_sql("payload")})) FILTER (msg_offset >= start_offset), 0)::BIGINT AS n_words
    FROM (SELECT *, coalesce(max(msg_offset + 1) FILTER (arrived_at < TIMESTAMPTZ '{FIRST_START_AT}')
                             OVER (PARTITION BY topic, partition_id), 0) AS start_offset
          FROM topic_messages)
    GROUP BY 1, 2, 3"""


def stream_checkpoint_loss_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start at the latest offsets, simulate checkpoint loss a minute later, and resume using only the ledger.

    Returns each partition's start, resume and final offsets, along with its row and word counts.
    """
    work_dir = make_work_dir_path(spark, "checkpoint_loss")
    messages = read_table(spark, data_dir, "topic_messages")
    partitions = messages.select(*PARTITION_KEY).distinct()
    latest_offsets = partitions.join(
        get_positions_as_of(messages, FIRST_START_AT), list(PARTITION_KEY), "left"
    ).fillna(0)
    first_job = _create_job(
        spark, work_dir, "lost_state", initial_positions=latest_offsets
    )
    _run_job(first_job, filter_rows_as_of(messages, CHECKPOINT_LOST_AT))
    restarted_job = _run_job(_create_job(spark, work_dir, "new_state"), messages)
    resumed_offsets = (
        restarted_job.start_positions.table
        if restarted_job.start_positions
        else latest_offsets
    )
    return (
        _summarize_progress(restarted_job.ledger)
        .join(
            resumed_offsets.withColumnRenamed("next_offset", "resumed_offset"),
            list(PARTITION_KEY),
        )
        .select(
            *PARTITION_KEY,
            "start_offset",
            "resumed_offset",
            "next_offset",
            "n_rows",
            "n_words",
        )
    )


OUTAGE_PROGRESS_SQL = f"""
    WITH starts AS (
        SELECT topic, partition_id, saved_offset,
               CASE WHEN saved_offset BETWEEN earliest_offset AND latest_offset THEN saved_offset
                    ELSE coalesce(earliest_offset, saved_offset, 0) END AS start_offset
        FROM (SELECT topic, partition_id FROM topic_messages UNION SELECT topic, partition_id FROM offset_ledger
              UNION SELECT topic, partition_id FROM broker_offsets)
        LEFT JOIN (SELECT topic, partition_id, max(until_offset) AS saved_offset FROM offset_ledger GROUP BY ALL)
            USING (topic, partition_id)
        LEFT JOIN (SELECT * FROM broker_offsets WHERE earliest_offset IS NOT NULL AND latest_offset IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY polled_at DESC) = 1)
            USING (topic, partition_id))
    SELECT s.topic, s.partition_id, saved_offset, start_offset, greatest(start_offset - saved_offset, 0) AS n_lost,
           count(msg_offset) AS n_rows, coalesce(sum(len({split_words_sql("payload")})), 0)::BIGINT AS n_words,
           coalesce(max(msg_offset) + 1, start_offset) AS next_offset
    FROM starts s
    LEFT JOIN topic_messages m ON m.topic = s.topic AND m.partition_id = s.partition_id AND msg_offset >= start_offset
    GROUP BY 1, 2, 3, 4"""


def stream_outage_catch_up(
    spark: SparkSession, data_dir: str, max_messages_per_batch: int = MAX_ROWS_PER_BATCH
) -> DataFrame:
    """Reset out-of-range offsets after an outage and process the backlog in size-limited batches.

    Returns each partition's saved, start and final offsets, number of lost offsets, and row and word counts.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    saved_ledger = read_table(spark, data_dir, "offset_ledger")
    job = _create_job(spark, make_work_dir_path(spark, "outage"), "state")
    job.ledger.add_batches(saved_ledger)
    partitions = messages.select(*PARTITION_KEY).distinct()
    broker_offsets = read_table(spark, data_dir, "broker_offsets").unionByName(
        partitions, allowMissingColumns=True
    )
    job.recover(broker_offsets, skip_backlog=False)
    job.drain(
        read_source_stream(
            job,
            CapturedLogSource(messages, max_messages_per_batch=max_messages_per_batch),
        )
    )
    saved_offsets = get_ledger_positions(saved_ledger).select(
        *PARTITION_KEY, col("next_offset").alias("saved_offset")
    )
    n_lost = clamp_non_negative(col("start_offset") - col("saved_offset")).alias(
        "n_lost"
    )
    progress = _summarize_progress(job.ledger).join(
        saved_offsets, list(PARTITION_KEY), "left"
    )
    return progress.select(
        *PARTITION_KEY,
        "saved_offset",
        "start_offset",
        n_lost,
        "n_rows",
        "n_words",
        "next_offset",
    )


SUBSCRIPTION_CHANGE_TOTALS_SQL = f"""
    SELECT topic, word, count(*) FILTER (early AND topic <> '{ADDED_TOPIC}') AS before_total,
           count(*) - before_total AS after_total, count(*) AS total
    FROM {explode_words_sql(ROWS_WITH_EARLY_FLAG_SQL)} WHERE early OR topic <> '{REMOVED_TOPIC}' GROUP BY topic, word"""


def stream_subscription_change(
    spark: SparkSession,
    data_dir: str,
    added: str = ADDED_TOPIC,
    removed: str = REMOVED_TOPIC,
) -> DataFrame:
    """Stop the job at midnight, restart it with one topic added and one removed, and return each run's totals."""
    work_dir = make_work_dir_path(spark, "subscription_change")
    messages = read_table(spark, data_dir, "topic_messages")
    unchanged_topics = set(list_topics(messages)) - {added, removed}

    def create_job_with_topic(topic: str) -> WordCountJob:
        counts = BatchTable(spark, f"{work_dir}/counts", TOPIC_WORD_COUNTS_SCHEMA)
        return WordCountJob(spark, work_dir, counts, topics=[*unchanged_topics, topic])

    _run_job(create_job_with_topic(removed), filter_rows_as_of(messages, RESTART_AT))
    totals = _compute_totals_around_restart(
        _run_job(create_job_with_topic(added), messages),
        ["topic", "word"],
        "before_total",
        "after_total",
    )
    return totals.withColumn("total", col("before_total") + col("after_total"))


UPKEEP_TOTALS_SQL = f"""
    SELECT word, sum(if(early, total, 0))::BIGINT AS folded_total, sum(if(early, 0, total))::BIGINT AS open_total
    FROM ({word_totals_sql(ROWS_WITH_EARLY_FLAG_SQL, "word, early")}) GROUP BY word"""


def stream_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a missing batch, then validate and compact the committed batches, between two runs of the job."""
    work_dir = make_work_dir_path(spark, "table_upkeep")
    messages = read_table(spark, data_dir, "topic_messages")
    first_job = _run_job(
        _create_job(spark, work_dir, "first_state", record_reads=True),
        filter_rows_as_of(messages, RESTART_AT),
    )
    drop_middle_batch(first_job.counts)
    recounted = recount_batches(first_job, messages)
    backfill_missing_batches(first_job, messages, recounted=recounted)
    compact_committed_batches(first_job, messages, recounted=recounted)
    restarted_job = _run_job(
        _create_job(spark, work_dir, "second_state", record_reads=True), messages
    )
    return _compute_totals_around_restart(
        restarted_job, ["word"], "folded_total", "open_total"
    )


def _create_job(
    spark: SparkSession, work_dir: str, state_subdir: str, **options
) -> WordCountJob:
    """Create a job in ``work_dir``. Jobs with a different ``state_subdir`` share only the counts table and ledger."""
    counts = BatchTable(spark, f"{work_dir}/counts", WORD_COUNTS_SCHEMA)
    ledger = Ledger(spark, f"{work_dir}/ledger")
    return WordCountJob(spark, f"{work_dir}/{state_subdir}", counts, ledger, **options)


def _run_job(job: WordCountJob, messages: DataFrame) -> WordCountJob:
    return job.drain(read_source_stream(job, CapturedLogSource(messages)))


def _summarize_progress(ledger: Ledger) -> DataFrame:
    """Return each partition's first and last offsets and row and word counts, using only entries the job wrote."""
    return (
        ledger.read()
        .filter(col("next_offset").isNotNull())
        .groupBy(*PARTITION_KEY)
        .agg(
            min_by("next_offset", "batch_id").alias("start_offset"),
            max_by("next_offset", "batch_id").alias("next_offset"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_words").alias("n_words"),
        )
    )


def _compute_totals_around_restart(
    job: WordCountJob, keys: list[str], before_col: str, after_col: str
) -> DataFrame:
    count = col("count")
    is_new_batch = col("batch_id") >= job.first_batch_id
    return (
        job.counts.read()
        .groupBy(*keys)
        .agg(
            F.sum(when(is_new_batch, 0).otherwise(count)).alias(before_col),
            F.sum(when(is_new_batch, count).otherwise(0)).alias(after_col),
        )
    )
