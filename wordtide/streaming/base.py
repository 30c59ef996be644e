"""Base class and helpers for streaming jobs: directory layout, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from wordtide.folder import Folder
from wordtide.operators.lookup import Lookup
from wordtide.session import (
    PARQUET_SETTINGS,
    SHARED_CODE_SETTINGS,
    is_local,
    overridden,
)
from wordtide.settings import DEFAULT_INTERVAL_SECONDS
from wordtide.sinks.versioned import SnapshotTable
from wordtide.sources.tables import replay_table

# Defaults for a job's streaming query, applied only to settings that the session has not set.
STREAM_DEFAULTS = {
    **PARQUET_SETTINGS,
    **SHARED_CODE_SETTINGS,
    # Lets AQE coalesce a small batch into few tasks and files even when it is cached for several writes.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # RocksDB keeps state off-heap, and changelog checkpointing keeps commit size proportional to the batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class UnsafeStartError(RuntimeError):
    """Raised when starting would lose or duplicate data because the saved state does not cover existing output."""


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to tables stored alongside their checkpoint.

    Only ``columns`` are read from the source. After a failure, Spark replays the last batch with the same
    batch ID, so ``process`` must be idempotent. To restart, construct the job with the same ``folder`` and run it
    on the same source.
    """

    columns: ClassVar[Sequence[str]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.checkpoint = self.folder / "checkpoint"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply transformations that must run on the streaming DataFrame, such as stateful operations."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(
        self, source: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every ``interval_seconds``."""
        return self._launch(source, processingTime=f"{interval_seconds} seconds")

    def drain(self, source: DataFrame) -> Self:
        """Process all currently available data with the ``availableNow`` trigger, blocking until the query stops."""
        self._launch(source, availableNow=True).awaitTermination()
        return self

    def drain_log(self, data_dir: str) -> Self:
        """Process the unread messages of the captured log in ``data_dir``."""
        return self.drain(
            replay_table(
                self.spark,
                data_dir,
                "topic_messages",
                self.checkpoint / "spool",
                self.columns,
            )
        )

    def table_path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return (self.folder / "tables" / name).path

    def frozen_lookup(
        self, name: str, df: DataFrame, join_keys: Sequence[str]
    ) -> Lookup:
        """Return a lookup of ``df`` as of the job's first start, stored in the checkpoint for deterministic replays."""
        snapshot = SnapshotTable(self.spark, (self.checkpoint / name).path, df.schema)
        snapshot.replace(df, batch_id=0)
        return Lookup(snapshot.read(), join_keys, stored=True)

    def has_checkpoint(self) -> bool:
        """Return whether a previous run has started a batch."""
        return bool((self.checkpoint / "offsets").glob("[0-9]*"))

    def recover(self) -> None:
        """Raise if output exists without a checkpoint, since a new checkpoint would reuse the old batch IDs."""
        if not self.has_checkpoint() and (self.folder / "tables").size():
            raise UnsafeStartError(f"{self.folder.path} holds output but no checkpoint")

    def _launch(self, source: DataFrame, **trigger_options) -> StreamingQuery:
        self.recover()
        writer = (
            self.prepare(source.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_adaptively)
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger_options)
        )
        defaults = dict(STREAM_DEFAULTS)
        if is_local(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A streaming query copies the session config at startup and keeps it for its lifetime.
        with overridden(self.spark, defaults, only_unset=True):
            return writer.start()

    def _process_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but these writes are ordinary batch queries and can use it.
        with overridden(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.process(batch, batch_id)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_ts``. A replayed batch keeps its original timestamp."""
    return stream.withColumn("batch_ts", current_timestamp())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across a batch's writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
