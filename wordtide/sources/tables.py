"""Readers for the Parquet tables in a data directory, each stored as a ``NAME.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtide import schemas
from wordtide.folder import Folder
from wordtide.sources.replay import replay_parquet

TABLE_SCHEMAS = {
    "broker_offsets": schemas.BROKER_POLLS_SCHEMA,
    "conversations": schemas.TEXTS_SCHEMA,
    "documents": schemas.TEXTS_SCHEMA,
    "dump_lines": schemas.DUMP_LINES_SCHEMA,
    "job_settings": schemas.JOB_SETTINGS_SCHEMA,
    "offset_ledger": schemas.LEDGER_SCHEMA,
    "position_store": schemas.POSITION_STORE_SCHEMA,
    "stored_counts": schemas.STORED_COUNTS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "wire_records": schemas.WIRE_RECORDS_SCHEMA,
}

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it may have fewer row groups than cores."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = Folder(spark, _path(data_dir, name)).size() < n_cores * ROW_GROUP_BYTES
    return df.repartition(n_cores) if is_small else df


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spool_dir: Folder,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stream a table, or selected columns, in several micro-batches. See ``replay_parquet`` for ``spool_dir``."""
    schema = TABLE_SCHEMAS[name]
    read_schema = StructType([schema[column] for column in columns or schema.names])
    return replay_parquet(spark, _path(data_dir, name), read_schema, spool_dir)


def list_topics(messages: DataFrame) -> list[str]:
    """Return the sorted topic names that a job must subscribe to in order to read an entire captured log."""
    return sorted(
        row.topic for row in messages.select("topic").distinct().toLocalIterator()
    )


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
