"""Helpers for building small test rows and tables."""

from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.schemas import LEDGER_SCHEMA, MESSAGES_SCHEMA
from wordtide.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 3, 4, 20, tzinfo=UTC)

Message = namedtuple("Message", MESSAGES_SCHEMA.names)
Range = namedtuple("Range", LEDGER_SCHEMA.names)


def at(**delta: float) -> datetime:
    """Return ``START`` shifted by the given ``timedelta`` arguments."""
    return START + timedelta(**delta)


def message(
    offset, payload, topic="t", partition=0, arrived=START, ts=None, key=None
) -> Message:
    return Message(topic, partition, offset, arrived, ts, key, payload)


def make_ledger_range(
    batch_id, start, until, topic="t", partition=0, cut=START, committed=None
) -> Range:
    return Range(batch_id, topic, partition, start, until, cut, committed)


def split_words(text: str | None) -> list[str]:
    """Split text into words (pure Python reference implementation)."""
    if text is None:
        return []
    words = text.split(" ")
    while text and words and not words[-1]:
        words.pop()
    return words


def word_counter(texts: Iterable[str | None]) -> Counter:
    return Counter(word for text in texts for word in split_words(text))


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = MESSAGES_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list:
    """Read a table's rows as named tuples without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_type = namedtuple("Row", table.column_names)
    return [row_type(**row) for row in table.to_pylist()]


def get_parquet_mtimes(root_dir: Path | str) -> dict[Path, int]:
    """Return the modification time of every Parquet file under ``root_dir``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(root_dir).removeprefix("file:")).rglob("*.parquet")
    }
