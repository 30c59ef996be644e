"""Run the main word count job against a captured log in each of its startup modes."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wordtide.operators.positions import filter_from_positions, get_positions_as_of
from wordtide.plans.sql import (
    EXPLODED_WORDS_SQL,
    STORE_ENTRIES_SQL,
    UNREAD_ROWS_SQL,
    split_setting_sql,
    word_totals_sql,
)
from wordtide.schemas import (
    STORED_COUNTS_SCHEMA,
    TOPIC_WORD_COUNTS_SCHEMA,
    WORD_COUNTS_SCHEMA,
)
from wordtide.settings import DEFAULT_INTERVAL_SECONDS
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.sinks.ledger import Ledger
from wordtide.sources.position_store import load_positions
from wordtide.sources.replay import CapturedLogSource
from wordtide.sources.tables import list_topics, read_table, replay_table
from wordtide.sources.wire import decode_records
from wordtide.streaming.deployments import DeploymentRunner
from wordtide.streaming.drill import run_recovery_drill
from wordtide.streaming.live import create_deployed_job, start_live_query, stop_after
from wordtide.streaming.positions import OffsetCommitter
from wordtide.streaming.word_count import WordCountJob
from wordtide.workspace import make_work_dir_path, make_unique_name

FIRST_START_AT = datetime(2024, 3, 4, 21, tzinfo=UTC)

LOG_WORD_TOTALS_SQL = word_totals_sql("topic_messages")


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the entire log, appending each batch to a catalog table, and return the totals."""
    work_dir = make_work_dir_path(spark, "word_count")
    database = create_database(spark, make_unique_name("words"), f"{work_dir}/database")
    job = WordCountJob(
        spark,
        work_dir,
        CatalogBatchTable(spark, database, "word_counts", WORD_COUNTS_SCHEMA),
    )
    return job.drain_log(data_dir).totals()


def stream_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the job between the second batch's counts write and offset commit, restart it, and return the totals."""
    work_dir = make_work_dir_path(spark, "recovery_drill")

    def create_job() -> WordCountJob:
        return WordCountJob(
            spark, work_dir, BatchTable(spark, f"{work_dir}/counts", WORD_COUNTS_SCHEMA)
        )

    messages = replay_table(
        spark,
        data_dir,
        "topic_messages",
        create_job().checkpoint / "spool",
        WordCountJob.columns,
    )
    return run_recovery_drill(create_job, messages).totals()


def wire_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on raw broker records. Undecodable bytes become U+FFFD and do not fail the job."""
    work_dir = make_work_dir_path(spark, "wire_word_count")
    job = WordCountJob(
        spark, work_dir, BatchTable(spark, f"{work_dir}/counts", WORD_COUNTS_SCHEMA)
    )
    records = replay_table(spark, data_dir, "wire_records", job.checkpoint / "spool")
    return job.drain(decode_records(records)).totals()


FIRST_START_TOTALS_SQL = word_totals_sql(
    f"""(SELECT * FROM topic_messages m WHERE NOT EXISTS (
            SELECT 1 FROM topic_messages old
            WHERE old.topic = m.topic AND old.partition_id = m.partition_id AND old.msg_offset >= m.msg_offset
              AND old.arrived_at < TIMESTAMPTZ '{FIRST_START_AT}'))""",
    "topic, word",
)


def stream_first_start(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_START_AT
) -> DataFrame:
    """Start without committed offsets and count words by topic from the latest offsets as of ``started_at``."""
    work_dir = make_work_dir_path(spark, "first_start")
    latest_positions = get_positions_as_of(
        read_table(spark, data_dir, "topic_messages"), started_at
    )
    counts_table = BatchTable(spark, f"{work_dir}/counts", TOPIC_WORD_COUNTS_SCHEMA)
    job = WordCountJob(
        spark, work_dir, counts_table, initial_positions=latest_positions
    )
    return job.drain_log(data_dir).totals()


LIVE_WORD_TOTALS_SQL = f"SELECT word, sum(total)::BIGINT AS total FROM ({FIRST_START_TOTALS_SQL}) GROUP BY word"


def live_broker_word_count(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] | None = None,
    started_at: datetime = FIRST_START_AT,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Run the live streaming job on the captured log instead of a broker, and stop it once it has caught up.

    The job subscribes to ``topics`` (all by default) and starts from the latest offsets as of ``started_at``.
    """
    work_dir = make_work_dir_path(spark, "live")
    messages = read_table(spark, data_dir, "topic_messages")
    topics = list_topics(messages) if topics is None else list(topics)
    database = create_database(spark, make_unique_name("live"), f"{work_dir}/database")
    job = create_deployed_job(spark, database, "word_counts", work_dir, topics=topics)
    source = CapturedLogSource(messages, started_at, min_batches=1)
    job.recover(source.poll())
    pending_messages = (
        filter_from_positions(messages, job.start_positions)
        if job.start_positions
        else messages
    )
    n_pending = pending_messages.filter(col("topic").isin(topics)).count()
    stop_after(start_live_query(job, source, interval_seconds), n_pending)
    return job.totals()


STORE_RESUME_TOTALS_SQL = word_totals_sql(
    f"""(SELECT m.* FROM topic_messages m LEFT JOIN {STORE_ENTRIES_SQL} s USING (topic, partition_id)
         WHERE saved_offset IS NULL OR msg_offset >= saved_offset)""",
    "topic, word",
)


def stream_resume_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the offsets in the key/value store. Topics without valid offsets are logged and read in full."""
    work_dir = make_work_dir_path(spark, "resume_from_store")
    saved_positions = load_positions(read_table(spark, data_dir, "position_store"))
    counts_table = BatchTable(spark, f"{work_dir}/counts", TOPIC_WORD_COUNTS_SCHEMA)
    job = WordCountJob(spark, work_dir, counts_table, initial_positions=saved_positions)
    return job.drain_log(data_dir).totals()


LEDGER_RESUME_TOTALS_SQL = f"""
    SELECT word, coalesce(stored, 0) AS stored_total, coalesce(added.total, 0) AS added_total,
           stored_total + added_total AS total
    FROM (SELECT word, sum(word_count)::BIGINT AS stored FROM stored_counts GROUP BY word)
    FULL JOIN ({word_totals_sql(UNREAD_ROWS_SQL)}) added USING (word)"""


def stream_resume_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from copies of the counts table and ledger, and return each word's stored, added and total counts."""
    work_dir = make_work_dir_path(spark, "resume_from_ledger")
    counts_table = BatchTable(spark, f"{work_dir}/counts", STORED_COUNTS_SCHEMA)
    counts_table.add_batches(read_table(spark, data_dir, "stored_counts"))
    ledger = Ledger(spark, f"{work_dir}/ledger")
    ledger.add_batches(read_table(spark, data_dir, "offset_ledger"))
    job = WordCountJob(spark, work_dir, counts_table, ledger, trust_ledger=True)
    job.drain_log(data_dir)
    word_count = col("word_count")
    is_new_batch = col("batch_id") >= job.first_batch_id
    return (
        counts_table.read()
        .groupBy("word")
        .agg(
            F.sum(when(is_new_batch, 0).otherwise(word_count)).alias("stored_total"),
            F.sum(when(is_new_batch, word_count).otherwise(0)).alias("added_total"),
            F.sum(word_count).alias("total"),
        )
    )


READ_POSITIONS_SQL = """
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
           count(*) AS n_rows
    FROM topic_messages GROUP BY ALL"""


def stream_position_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit every batch's offset ranges, and return the final position of each partition."""
    job = OffsetCommitter(spark, make_work_dir_path(spark, "position_commits"))
    return job.drain_log(data_dir).positions.read()


JOB_WORD_TOTALS_SQL = f"""
    SELECT job_name, db_name, word, count(*) AS total
    FROM (SELECT job_name, db_name, unnest({split_setting_sql("topics")}) AS topic FROM job_settings
          WHERE len({split_setting_sql("brokers")}) > 0 AND len({split_setting_sql("db_name")}) > 0)
    JOIN {EXPLODED_WORDS_SQL} USING (topic) GROUP BY ALL"""


def configured_word_count_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each valid deployment on its configured topics, writing to its own table. Invalid ones are rejected."""
    settings = read_table(spark, data_dir, "job_settings")
    runner = DeploymentRunner(
        spark,
        make_work_dir_path(spark, "deployments"),
        settings,
        namespace=make_unique_name("trial"),
    )
    outcomes = runner.run(
        replay_table(
            spark,
            data_dir,
            "topic_messages",
            runner.folder / "spool",
            WordCountJob.columns,
        )
    )
    if failures := {
        name: outcome.message
        for name, outcome in outcomes.items()
        if outcome.status == "failed"
    }:
        raise RuntimeError(f"jobs failed: {failures}")
    return runner.totals()
