"""Test helpers for streaming jobs: input batches, failure injection and progress collection."""

import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tests.builders import START, make_arrow_table
from wordtide.schemas import MESSAGES_SCHEMA
from wordtide.sources.files import stream_parquet
from wordtide.streaming.base import StreamJob


class Feed:
    """A file-based streaming source that emits one micro-batch per ``add`` call, in call order."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = MESSAGES_SCHEMA
    ):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_parquet(spark, str(folder), schema, max_files=1)
        self._schema = schema
        self._n_files = 0

    def add(self, *rows: Sequence) -> "Feed":
        self._n_files += 1
        staging_path = self.folder / "_incoming"
        pq.write_table(make_arrow_table(rows, self._schema), staging_path)
        os.utime(staging_path, (START.timestamp() + self._n_files,) * 2)
        staging_path.rename(self.folder / f"{self._n_files}.parquet")
        return self


def make_crashing_job_type(job_type: type[StreamJob], batch_id: int) -> type[StreamJob]:
    """Return a ``job_type`` subclass that fails after writing batch ``batch_id`` but before Spark commits it."""

    class Crashing(job_type):
        def process(self, batch_df: DataFrame, current_batch_id: int) -> None:
            super().process(batch_df, current_batch_id)
            if current_batch_id == batch_id:
                raise OSError("power cut")

    return Crashing


def run_until_caught_up(
    job: StreamJob, source_df: DataFrame
) -> list[StreamingQueryProgress]:
    """Process all available input on a processing-time trigger, then stop and return progress for non-empty batches."""
    query = job.start(source_df, interval_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return [progress for progress in query.recentProgress if progress.numInputRows]
