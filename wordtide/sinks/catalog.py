"""Tables in a named database of the session catalog, such as a Hive metastore."""

from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.sinks.batch_table import BatchTable
from wordtide.workspace import materialize

PARTITIONS_PER_STATEMENT = 1000


def quoted(*parts: str) -> str:
    """Build a multipart SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if it does not exist and return its name. The location defaults to the warehouse."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {_location_clause(spark, location)}"
    )
    return name


class CatalogBatchTable(BatchTable):
    """A Parquet batch table registered in the catalog for SQL access, partitioned by ``batch_id``.

    Data is stored under the database directory unless ``location`` is set. Existing partitions at that path
    are recovered, so a job can also restart with a non-persistent catalog.
    """

    partition_column = "batch_id"

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        schema: StructType,
        location: str | None = None,
    ):
        self.database = database
        self.name = quoted(database, table)
        if spark.catalog.tableExists(self.name):
            path = self._checked_location(spark, schema)
        else:
            database_dir = unquote(
                spark.catalog.getDatabase(quoted(database)).locationUri
            )
            path = location or f"{database_dir}/{table.lower()}"
            self._create(spark, schema, path, external=location is not None)
        super().__init__(spark, path, schema)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.schema.names)

    def write(self, batch_id: int, df: DataFrame) -> None:
        super().write(batch_id, df)
        self.register(batch_id)

    def register(self, batch_id: int) -> None:
        """Register the batch's partition in the catalog, if the batch wrote one."""
        if self.has_written(batch_id):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})"
            )

    def add_batches(self, df: DataFrame) -> None:
        """Write multiple batches at once. Each batch is published atomically."""
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", "batch_id")
        self.staging.publish(rebalanced_df, self.partition_column)
        self.spark.catalog.recoverPartitions(self.name)

    def replace_batches(self, batch_ids_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the listed batches with ``df``, dropping any listed batch that has no rows in it."""
        df = materialize(df)
        empty_batches_df = batch_ids_df.select("batch_id").subtract(
            df.select("batch_id").distinct()
        )
        self.add_batches(df)
        self._drop_partitions(
            row.batch_id for row in empty_batches_df.toLocalIterator()
        )

    def retire_through(self, batch_id: int) -> None:
        super().retire_through(batch_id)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").toLocalIterator()
        registered_ids = (int(row.partition.partition("=")[2]) for row in partitions)
        self._drop_partitions(
            registered_id
            for registered_id in registered_ids
            if registered_id <= batch_id
        )

    def create_view(self, name: str, columns: Sequence[str]) -> None:
        """Create or replace a view of ``columns`` in the same database, for readers that are not batch-aware."""
        view_name = quoted(self.database, name)
        select_list = ", ".join(map(quoted, columns))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {self.name}"
        )

    def _drop_partitions(self, batch_ids: Iterator[int]) -> None:
        """Move partition directories out of the table, then drop the partitions from the catalog.

        The order matters: the catalog would delete a managed table's files but leave an external table's in place.
        """
        while chunk := list(islice(batch_ids, PARTITIONS_PER_STATEMENT)):
            for batch_id in chunk:
                self.staging.retire(self._folder_of(batch_id))
            partition_specs = ", ".join(
                f"PARTITION (batch_id = {batch_id})" for batch_id in chunk
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def _create(
        self, spark: SparkSession, schema: StructType, path: str, external: bool
    ) -> None:
        path_exists = Folder(spark, path).exists()
        location = _location_clause(spark, path if external or path_exists else None)
        spark.sql(
            f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet PARTITIONED BY (batch_id) {location}"
        )
        if path_exists:
            spark.catalog.recoverPartitions(self.name)

    def _checked_location(self, spark: SparkSession, schema: StructType) -> str:
        details = {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        actual_columns = {
            (c.name, c.dataType, c.isPartition)
            for c in spark.catalog.listColumns(self.name)
        }
        expected_columns = {
            (f.name, f.dataType.simpleString(), f.name == "batch_id") for f in schema
        }
        if (
            actual_columns != expected_columns
            or details.get("Provider", "").lower() != "parquet"
        ):
            raise ValueError(
                f"{self.name} must be Parquet ({schema.toDDL()}) partitioned by batch_id"
            )
        return details["Location"]


def _location_clause(spark: SparkSession, path: str | None) -> str:
    if path is None:
        return ""
    escaped_path = (
        Folder(spark, path).qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
