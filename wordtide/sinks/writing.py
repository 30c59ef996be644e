"""Helpers for controlling output file layout."""

from pyspark.sql import DataFrame


def limit_output_files(df: DataFrame, max_files: int) -> DataFrame:
    """Coalesce an aggregated DataFrame so that writing it produces at most ``max_files`` files.

    ``coalesce`` alone would also limit the upstream aggregation to that many tasks. When that would reduce
    parallelism, a shuffle is inserted between the aggregation and the coalesce.
    """
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > max_files:
        df = df.hint("rebalance")
    return df.coalesce(max_files)
