"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    to_json,
    xxhash64,
)

from wordtide.session import overridden
from wordtide.workspace import materialize

SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
HASH_RESOLUTION = 1 << 52


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP):
        return materialize(df)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` using ``stored`` and return it with its row count."""
    observation = Observation()
    return (
        stored(df.observe(observation, count("*").alias("n_rows"))),
        observation.get["n_rows"],
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: wrapping it in ``explode`` prevents the optimizer from inlining it into
    each field access or into a downstream filter.
    """
    temp_col = temp_column_name()
    with_struct = df.select("*", explode(array(struct)).alias(temp_col))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``order_column`` ascending (nulls last).

    Checks for duplicate ids first, to avoid shuffling full rows when the ids are already unique.
    """
    df = df.filter(col(id_column).isNotNull())
    if not df.groupBy(id_column).count().filter(col("count") > 1).count():
        return df
    rank_col = temp_column_name()
    # Spark also applies the one-row-per-id limit before the shuffle, so a hot key does not cause skew.
    window = Window.partitionBy(id_column).orderBy(
        asc_nulls_last(order_column), to_json(F.struct("*"))
    )
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(HASH_RESOLUTION)) / HASH_RESOLUTION


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, regardless of partitioning. Evaluates ``df`` twice."""
    row_hash = hash_fraction(*df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(row_hash < fraction).orderBy(row_hash, *df.columns).limit(max_rows)
