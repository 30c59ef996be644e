"""Recovery drills: verify on a cluster's own storage that a crash or lost batch does not lose or duplicate counts."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.ledger import Ledger
from wordtide.streaming.word_count import WordCountJob


class _FailingLedger(Ledger):
    """Ledger that shares an existing ledger's storage and injects a commit failure for one batch."""

    def __init__(self, ledger: Ledger, failing_batch_id: int):
        super().__init__(ledger.spark, ledger.folder.path)
        self._failing_batch_id = failing_batch_id
        self.has_failed = False

    def commit(self, batch_id: int, ranges: DataFrame) -> None:
        if batch_id == self._failing_batch_id:
            self.has_failed = True
            raise RuntimeError(
                f"recovery drill: failing before the position of batch {batch_id} is saved"
            )
        super().commit(batch_id, ranges)


def crash_before_commit(job: WordCountJob, source: DataFrame, batch_id: int) -> bool:
    """Run the job and inject a failure between writing the given batch's counts and committing its offsets.

    Returns False if the source is exhausted before that batch is reached. Any other failure is re-raised.
    """
    job.ledger = _FailingLedger(job.ledger, batch_id)
    try:
        job.drain(source)
    except StreamingQueryException:
        if not job.ledger.has_failed:
            raise
    return job.ledger.has_failed


def run_recovery_drill(
    job_factory: Callable[[], WordCountJob], source: DataFrame, batch_id: int = 1
) -> WordCountJob:
    """Crash a job in the given batch, then run a new instance to completion from the saved state alone."""
    crash_before_commit(job_factory(), source, batch_id)
    return job_factory().drain(source)


def drop_middle_batch(table: BatchTable) -> None:
    """Delete the middle batch partition among those that this run wrote to the table, if any."""
    batch_dirs = [
        folder
        for folder in table.folder.glob(f"{table.partition_column}=*")
        if folder.is_own()
    ]
    if batch_dirs:
        batch_dirs[len(batch_dirs) // 2].discard()
