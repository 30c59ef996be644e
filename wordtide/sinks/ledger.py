"""Offset ledger that records the range each batch consumed from each partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from wordtide.schemas import LEDGER_ENTRIES_SCHEMA, PARTITION_KEY
from wordtide.sinks.batch_table import BatchTable

log = logging.getLogger(__name__)


class Ledger(BatchTable):
    """A batch table with one offset range per batch and partition. Missing input columns are filled with nulls."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LEDGER_ENTRIES_SCHEMA)

    def commit(self, batch_id: int, ranges_df: DataFrame) -> None:
        """Write and log a batch's offset ranges, one row per partition. Using a single file makes the commit atomic."""
        self.write(
            batch_id,
            self._completed(
                ranges_df.withColumn("committed_at", current_timestamp())
            ).coalesce(1),
        )
        if log.isEnabledFor(logging.INFO) and self.has_written(batch_id):
            committed_df = self.read_batch(batch_id).select(
                "batch_id", *PARTITION_KEY, "from_offset", "until_offset"
            )
            for row in committed_df.toLocalIterator():
                log.info("batch %d saved %r partition %d from offset %d until %d", *row)

    def add_batches(self, df: DataFrame) -> None:
        super().add_batches(self._completed(df))

    def positions(self) -> DataFrame | None:
        """Return the ``next_offset`` for each partition, or None if the ledger is empty.

        If the last batch recorded ``next_offset``, only that batch is read. Otherwise, fall back to each
        partition's highest ``until_offset``.
        """
        last_id = self.last_batch_id()
        if last_id is None:
            return None
        if (
            self.has_written(last_id)
            and self.read_batch(last_id).first().next_offset is not None
        ):
            return self.positions_after(last_id)
        return (
            self.read()
            .groupBy(*PARTITION_KEY)
            .agg(F.max("until_offset").alias("next_offset"))
        )

    def positions_after(self, batch_id: int) -> DataFrame:
        """Return the ``next_offset`` that the given batch recorded for each partition."""
        batch_df = self.read_batch(batch_id).coalesce(1)
        return batch_df.groupBy(*PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
