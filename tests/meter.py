"""Test helper for counting the rows that Spark actually scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf


class ScanRowCounter:
    """Accumulates the row count across all scans of the instrumented DataFrames."""

    def __init__(self, spark: SparkSession):
        self._seen = spark.sparkContext.accumulator(0)

    @property
    def n_rows(self) -> int:
        return self._seen.value

    def watch(self, df: DataFrame, column: str) -> DataFrame:
        """Add a pass-through filter that counts rows.

        ``column`` must not be a join key, or Spark would copy the filter to the other side of the join.
        """
        accumulator = self._seen

        def count_row(_value):
            accumulator.add(1)
            return True

        return df.filter(udf(count_row, "boolean", useArrow=False)(column))
