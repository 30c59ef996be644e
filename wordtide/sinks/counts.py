"""Per-batch word count tables. The last column is always the count, a 32-bit integer."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wordtide.functions.numbers import checked_int32
from wordtide.schemas import PLAIN_COUNTS_SCHEMA, TOPIC_WORD_COUNTS_SCHEMA
from wordtide.session import overridden
from wordtide.settings import MAX_FILES_PER_BATCH
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import quoted
from wordtide.sinks.writing import limit_output_files
from wordtide.workspace import get_shared_dir


class CountsTable(Protocol):
    """Interface for the word count job's output table."""

    schema: StructType

    def read(self) -> DataFrame:
        """Return the rows of all batches."""

    def last_batch_id(self) -> int | None:
        """Return the highest batch ID known to be in the table."""

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch."""


def to_stored_counts(totals_df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``total`` to the schema's count column. A 32-bit overflow fails the write."""
    return totals_df.withColumn(schema.names[-1], checked_int32(col("total"))).drop(
        "total"
    )


def sum_batch_counts(table: CountsTable) -> DataFrame:
    """Sum counts across all batches into a ``total`` per word, or per topic and word if there is a topic column."""
    columns = table.schema.names
    group_keys = [name for name in ("topic", "word") if name in columns]
    return table.read().groupBy(*group_keys).agg(F.sum(columns[-1]).alias("total"))


class TopicCountsTable(BatchTable):
    """A batch table of per-batch counts by topic and word."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TOPIC_WORD_COUNTS_SCHEMA)

    def append(self, batch_id: int, totals_df: DataFrame) -> None:
        """Write a batch's ``topic``, ``word`` and ``total`` to a bounded number of files."""
        self.write(
            batch_id,
            to_stored_counts(
                limit_output_files(totals_df, MAX_FILES_PER_BATCH), self.schema
            ),
        )

    def totals(self) -> DataFrame:
        """Return the ``total`` for each topic and word across all batches."""
        return sum_batch_counts(self)


class PlainCountsTable:
    """A two-column catalog table of words and counts, created if it does not exist.

    Inserts resolve columns by position, so an existing table may use any column names and any format. Rows have
    no batch ID, so writes are not idempotent: a replayed batch is appended again.
    """

    schema = PLAIN_COUNTS_SCHEMA

    def __init__(self, spark: SparkSession, database: str, table: str):
        self.spark = spark
        self.name = quoted(database, table)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (word STRING NOT NULL, count INT NOT NULL) USING parquet"
        )

    def read(self) -> DataFrame:
        """Return all rows, with the columns named ``word`` and ``count``."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).toDF(*self.schema.names)

    def last_batch_id(self) -> None:
        """Return None, since this table does not track batch IDs."""
        return None

    def append(self, totals_df: DataFrame) -> None:
        """Insert ``word`` and ``total`` in a bounded number of files. A failed insert leaves the table unchanged."""
        self._insert(
            to_stored_counts(
                limit_output_files(totals_df, MAX_FILES_PER_BATCH), self.schema
            )
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Insert a batch's ``word`` and ``count`` columns."""
        self._insert(df)

    def _insert(self, df: DataFrame) -> None:
        # Hive-format tables would otherwise get staging files inside the table directory.
        staging_conf = {
            "hive.exec.stagingdir": f"{get_shared_dir(self.spark)}/staging/insert"
        }
        with overridden(df.sparkSession, staging_conf, only_unset=True):
            df.select(*self.schema.names).write.insertInto(self.name)
