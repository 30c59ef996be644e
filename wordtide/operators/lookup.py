"""Skew-resistant many-to-one joins against a lookup table of any size."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from wordtide.folder import Folder
from wordtide.workspace import make_work_dir_path

BROADCAST_LIMIT_SETTING = "spark.wordtide.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
# Once the hot keys are excluded, no remaining key accounts for more than 1 / N_HOT_KEYS of the input rows.
N_HOT_KEYS = 4096


class Lookup:
    """A lookup table of numbers, strings and arrays with one row per key, joined according to its estimated size.

    A small table is broadcast in full. Otherwise only the rows for the hot keys are broadcast, and the
    remaining keys use a shuffle join, which avoids skew.

    Unless it is already ``stored``, the table is materialized once to the shared work directory. When used as
    a context manager, the lookup deletes that copy on exit.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], stored: bool = False):
        spark = table.sparkSession
        size_expr = zeroifnull(F.sum(_estimate_row_bytes(table.schema))).alias(
            "n_bytes"
        )
        self.keys = list(keys)
        self._copy = (
            None if stored else Folder(spark, make_work_dir_path(spark, "lookup"))
        )
        if self._copy is None:
            self.table = table
            n_bytes = table.agg(size_expr).first().n_bytes
        else:
            observation = Observation()
            self._copy.write(table.observe(observation, size_expr))
            self.table = self._copy.read(table.schema)
            n_bytes = observation.get["n_bytes"]
        self.fits_broadcast = n_bytes <= int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._copy is not None:
            self._copy.discard()

    def attach(
        self, df: DataFrame, how: str = "inner", names: dict[str, str] | None = None
    ) -> DataFrame:
        """Join a batch DataFrame to the table: 'inner', 'left', 'semi' or 'anti'. ``names`` renames lookup columns.

        If the table is too large to broadcast, ``df`` is evaluated three times, so it should be a scan or materialized.
        """
        names = names or {}
        table = self.table.withColumnsRenamed(names)
        keys = [names.get(key, key) for key in self.keys]
        if self.fits_broadcast:
            return df.join(broadcast(table), keys, how)
        key_counts = df.groupBy(*keys).agg(count("*").alias("_n_rows"))
        hot_keys = broadcast(
            key_counts.orderBy(desc("_n_rows"), *keys).limit(N_HOT_KEYS).select(*keys)
        )
        hot_joined = df.join(hot_keys, keys, "semi").join(
            broadcast(table.join(hot_keys, keys, "semi")), keys, how
        )
        return hot_joined.unionByName(
            df.join(hot_keys, keys, "anti").join(table, keys, how)
        )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: eight bytes per field and for the header, plus string and array data."""
    size = lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += zeroifnull(
                octet_length(col(field.name).cast("string")) + 32 * F.size(field.name)
            )
    return size
