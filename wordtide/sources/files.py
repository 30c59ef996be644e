"""Streaming file sources that read each existing or newly arriving file in a directory once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Splits a large backlog into micro-batches, which also bounds each batch's 32-bit counts.
MAX_BYTES_PER_BATCH = 64 << 30
# By default Spark skips files over a week older than the newest, which can miss moved or restored files.
MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, limiting each batch by ``max_files`` if set, otherwise by bytes."""
    return _create_stream_reader(spark, max_files).schema(schema).parquet(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from the text files in a directory and its subdirectories."""
    lines_df = _create_stream_reader(spark).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("raw_line")
    )


def _create_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit)
