"""Running sums and maxima over groups that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull


@dataclass(frozen=True)
class ChunkedWindow:
    """Like ``Window.partitionBy(keys).orderBy(order)``, but splits each group into chunks processed in parallel.

    Each chunk is scanned independently, starting from a carry-in row that aggregates all preceding chunks. Those
    rows come from a much smaller window with one row per chunk. ``chunk`` must be non-decreasing in ``order``, and
    ``order`` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add a column with the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        return self._before(df, value, output_col, F.sum).withColumn(
            output_col, zeroifnull(output_col)
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add a column with the maximum ``value`` over the group's preceding rows, or null if there are none."""
        return self._before(df, value, output_col, F.max)

    def _before(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        chunk_key = [*self.keys, "_chunk"]
        chunked = df.withColumns(
            {"_chunk": self.chunk, "_value": value, "_is_own": lit(True)}
        )
        carry_in = (
            chunked.groupBy(*chunk_key)
            .agg(agg_func("_value").alias("_value"), lit(False).alias("_is_own"))
            .withColumn(
                "_value",
                agg_func("_value").over(_preceding_rows_window(self.keys, ["_chunk"])),
            )
            .filter(col("_value").isNotNull())
        )
        return (
            chunked.unionByName(carry_in, allowMissingColumns=True)
            .withColumn(
                output_col,
                agg_func("_value").over(
                    _preceding_rows_window(chunk_key, ["_is_own", *self.order])
                ),
            )
            .filter("_is_own")
            .select(*df.columns, output_col)
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
