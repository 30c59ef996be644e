"""Production setup for the word count job, with a seekable source and a catalog table as the sink."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.folder import Folder
from wordtide.operators.lookup import Lookup
from wordtide.schemas import WORD_COUNTS_SCHEMA
from wordtide.settings import DEFAULT_INTERVAL_SECONDS
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.sinks.counts import PlainCountsTable
from wordtide.streaming.word_count import WordCountJob
from wordtide.workspace import get_shared_dir


class MessageSource(Protocol):
    """A seekable source of messages, such as broker topics or a captured log."""

    def poll(self) -> DataFrame | None:
        """Return the earliest and latest offsets of each partition, using the broker poll schema."""

    def open(self, start_positions: Lookup | None, checkpoint: Folder) -> DataFrame:
        """Stream messages from the start positions. The source may store its own files in the checkpoint directory."""


def create_deployed_job(
    spark: SparkSession,
    database: str,
    table: str,
    folder: str | None = None,
    *,
    topics: Sequence[str] | None = None,
    initial_positions: DataFrame | None = None,
    record_reads: bool = False,
    plain: bool = False,
) -> WordCountJob:
    """Create a job that writes to the given database and table, creating both if they do not exist.

    The checkpoint and ledger are stored in ``folder``, which defaults to a fixed path in the shared directory, so the
    same database and table names always resume the same job. A ``plain`` table has no batch IDs, so a crash between
    writing a batch's counts and committing its offsets appends that batch twice.
    """
    create_database(spark, database)
    if plain:
        counts_table = PlainCountsTable(spark, database, table)
    else:
        counts_table = CatalogBatchTable(spark, database, table, WORD_COUNTS_SCHEMA)
    folder = (
        folder or f"{get_shared_dir(spark)}/jobs/{database.lower()}.{table.lower()}"
    )
    return WordCountJob(
        spark,
        folder,
        counts_table,
        topics=topics,
        initial_positions=initial_positions,
        record_reads=record_reads,
    )


def read_source_stream(job: WordCountJob, source: MessageSource) -> DataFrame:
    """Open the source stream at the job's saved positions, or at the latest offsets if there are none."""
    job.recover(source.poll())
    return source.open(job.start_positions, job.checkpoint)


def start_live_query(
    job: WordCountJob,
    source: MessageSource,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Connect the job to the source and start a long-running streaming query."""
    return job.start(read_source_stream(job, source), interval_seconds)


def stop_after(query: StreamingQuery, n_messages: int) -> None:
    """Stop a word count query once its completed batches reach ``n_messages``, without waiting for the next trigger."""
    batch_sizes: dict[int, int] = {}
    try:
        while sum(batch_sizes.values()) < n_messages and not query.awaitTermination(
            0.1
        ):
            completed = [
                progress for progress in query.recentProgress if progress.numInputRows
            ]
            batch_sizes |= {
                progress.batchId: progress.observedMetrics["batch"].n_messages
                for progress in completed
            }
    finally:
        query.stop()
