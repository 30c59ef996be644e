"""A table partitioned by slice, so a batch reads only the partitions it needs regardless of history size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.schemas import LONG, build_schema
from wordtide.sinks.staging import StagingArea

SLICE_PARTITION_SCHEMA = build_schema(slice=LONG, batch_id=LONG)


class SlicedTable:
    """An append-only table partitioned by ``slice`` (for example, an hour) and then by ``batch_id``.

    A replayed batch overwrites its own partitions. Slices that are not requested are pruned before file listing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = Folder(spark, path).create()
        self.schema = StructType([*schema, *SLICE_PARTITION_SCHEMA])
        self._staging = StagingArea(self.folder)

    def read(self) -> DataFrame:
        """Return the rows of all slices."""
        return self.folder.read(self.schema)

    def read_slices(self, slice_ids: Iterable[int], max_batch_id: int) -> DataFrame:
        """Read the given slices, keeping batches up to and including ``max_batch_id``."""
        spark = self.folder.spark
        paths = [
            folder.path
            for slice_id in slice_ids
            if (folder := self.folder / f"slice={slice_id}").exists()
        ]
        if not paths:
            return spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        df = (
            spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.filter(col("batch_id") <= max_batch_id)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, which must have a ``slice`` column. Large slices are split across multiple tasks."""
        batch_df = df.withColumn("batch_id", lit(batch_id)).select(*self.schema.names)
        self._staging.publish(
            batch_df.hint("rebalance", "slice"), *SLICE_PARTITION_SCHEMA.names
        )


def collect_distinct_slices(batch_df: DataFrame) -> list[int]:
    """Collect the distinct ``slice`` values, one per partition that the batch will write."""
    return [row.slice for row in batch_df.select("slice").distinct().collect()]
