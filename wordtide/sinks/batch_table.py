"""A Parquet table partitioned by batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.sinks.staging import StagingArea
from wordtide.workspace import make_unique_name


class BatchTable:
    """An append-only table whose schema includes ``batch_id``. A replayed batch overwrites its previous rows.

    Batches are staged outside the table, so it never contains a partial batch, even if the process is killed.
    """

    # batch_id is also stored in the data files, so one partition can hold multiple batches.
    partition_column = "batch"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.schema = schema
        self.staging = StagingArea(self.folder)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch stored by ``write``, without listing other partitions."""
        return (
            self._folder_of(batch_id)
            .read(self.schema)
            .withColumn("batch_id", lit(batch_id).cast("long"))
        )

    def read_through(self, batch_id: int) -> DataFrame:
        """Read the partitions that ``retire_through`` would remove for ``batch_id``."""
        paths = [
            folder.path
            for folder, max_batch_id in self._folders()
            if max_batch_id <= batch_id
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return (
            reader.parquet(*paths).select(*self.schema.names)
            if paths
            else self.read().limit(0)
        )

    def has_written(self, batch_id: int) -> bool:
        """Return whether ``write`` has stored rows for the batch, without listing other partitions."""
        return self._folder_of(batch_id).exists()

    def last_batch_id(self) -> int | None:
        """Return the highest batch ID, or None if the table is empty."""
        return max((max_batch_id for _, max_batch_id in self._folders()), default=None)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch. An empty batch produces no files."""
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("long")).select(
            *self.schema.names
        )
        self.staging.publish(
            batch_df.withColumn(self.partition_column, col("batch_id")),
            self.partition_column,
        )

    def add_batches(self, df: DataFrame) -> None:
        """Atomically append any number of new batches as a single partition."""
        bulk_df = df.select(
            *self.schema.names,
            lit(make_unique_name("bulk")).alias(self.partition_column),
        )
        self.staging.publish(bulk_df, self.partition_column)

    def retire_through(self, batch_id: int) -> None:
        """Remove every partition whose highest batch ID is at most ``batch_id``."""
        for folder, max_batch_id in self._folders():
            if max_batch_id <= batch_id:
                self.staging.retire(folder)

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{self.partition_column}={batch_id}"

    def _folders(self) -> list[tuple[Folder, int]]:
        """List each partition folder with its highest batch ID. Only bulk partitions require a scan."""

        def get_max_batch_id(folder: Folder) -> int:
            partition_value = folder.name.partition("=")[2]
            return (
                folder.read(self.schema).agg(F.max("batch_id")).first()[0]
                if partition_value[0].isalpha()
                else int(partition_value)
            )

        return [
            (folder, get_max_batch_id(folder))
            for folder in self.folder.glob(f"{self.partition_column}=*")
        ]
