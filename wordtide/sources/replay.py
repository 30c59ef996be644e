"""Replay captured tables as streams, so that streaming jobs can run without a broker."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    row_number,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wordtide.folder import Folder
from wordtide.functions.text import safe_name
from wordtide.operators.lookup import Lookup
from wordtide.operators.positions import filter_from_positions
from wordtide.schemas import MESSAGE_KEY, PARTITION_KEY
from wordtide.session import PARQUET_SETTINGS, overridden
from wordtide.sources.files import MAX_BYTES_PER_BATCH, stream_parquet
from wordtide.workspace import make_work_dir_path, make_unique_name

MIN_BATCHES = 3
MAX_ROWS_PER_BATCH = 500_000_000
# Below this row count, the overhead of an extra file outweighs the added parallelism.
MIN_ROWS_PER_FILE = 16_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Each captured file is split into parts of at most 2^20 lines.
PART_BITS = 20


def replay_parquet(
    spark: SparkSession, path: str, schema: StructType, spool_dir: Folder
) -> DataFrame:
    """Stream every row of a Parquet table once, in at least ``MIN_BATCHES`` batches if it has that many rows.

    Spark splits micro-batches only at file boundaries, so a table with too few files is first rewritten as smaller
    files under ``spool_dir``. Keep that directory with the job's checkpoint, so that a restart reuses the copy and
    does not read any row twice.
    """
    table_dir = Folder(spark, path)
    n_files = len(table_dir.read(schema).inputFiles())
    if n_files < MIN_BATCHES or spool_dir.complete_children():
        return replay_rows(table_dir.read(schema), spool_dir)
    return stream_parquet(
        spark,
        path,
        schema,
        compute_files_per_batch(n_files, table_dir.size(), MIN_BATCHES),
    )


def replay_rows(
    df: DataFrame,
    spool_dir: Folder,
    min_batches: int = MIN_BATCHES,
    max_rows: int = MAX_ROWS_PER_BATCH,
) -> DataFrame:
    """Stream a DataFrame in batches of at most ``max_rows``, from files written to ``spool_dir`` on the first call."""
    if not spool_dir.complete_children():
        _write_spool_files(
            df, spool_dir, max(1, min(df.count() // min_batches, max_rows))
        )
    data_dir = spool_dir.complete_children()[0]
    rows_per_file = int(data_dir.name.partition("_")[0])
    max_files = compute_files_per_batch(
        len(data_dir.glob("*.parquet")), data_dir.size(), min_batches
    )
    return stream_parquet(
        df.sparkSession,
        data_dir.path,
        df.schema,
        max(1, min(max_files, max_rows // rows_per_file)),
    )


def compute_files_per_batch(n_files: int, n_bytes: int, min_batches: int) -> int:
    """Return a per-batch file limit that yields enough batches and keeps their average size within the byte limit."""
    n_batches = max(min_batches, ceil(n_bytes / MAX_BYTES_PER_BATCH))
    files_per_batch = ceil(n_files / n_batches)
    leaves_last_batch_empty = files_per_batch * (n_batches - 1) >= n_files
    return max(1, files_per_batch - leaves_last_batch_empty)


def _write_spool_files(df: DataFrame, spool_dir: Folder, rows_per_batch: int) -> None:
    spark = df.sparkSession
    n_files = min(
        ceil(rows_per_batch / MIN_ROWS_PER_FILE), spark.sparkContext.defaultParallelism
    )
    rows_per_file = str(ceil(rows_per_batch / n_files))
    # Spool files are read only once, so dictionary encoding would cost more than it saves.
    options = {"maxRecordsPerFile": rows_per_file, "parquet.enable.dictionary": "false"}
    with overridden(spark, PARQUET_SETTINGS):
        (spool_dir / make_unique_name(rows_per_file)).write(df, **options)


@dataclass(frozen=True)
class CapturedLogSource:
    """Word count source backed by a captured log. Messages that arrived before ``started_at`` are the backlog."""

    messages: DataFrame
    started_at: datetime | None = None
    min_batches: int = MIN_BATCHES
    max_messages_per_batch: int = MAX_ROWS_PER_BATCH

    def poll(self) -> DataFrame | None:
        """Return each partition's earliest and latest offsets as of ``started_at``, or None if it is not set."""
        if self.started_at is None:
            return None
        return (
            self.messages.filter(col("arrived_at") < self.started_at)
            .groupBy(*PARTITION_KEY)
            .agg(
                lit(self.started_at).alias("polled_at"),
                F.min("msg_offset").alias("earliest_offset"),
                (F.max("msg_offset") + 1).alias("latest_offset"),
            )
        )

    def open(self, start_positions: Lookup | None, checkpoint: Folder) -> DataFrame:
        """Stream messages from the start positions, filtering out earlier offsets before batching."""
        messages = self.messages.select(*MESSAGE_KEY, "payload")
        unread_df = (
            messages
            if start_positions is None
            else filter_from_positions(messages, start_positions)
        )
        return replay_rows(
            unread_df,
            checkpoint / "spool",
            self.min_batches,
            self.max_messages_per_batch,
        )


def land_lines(
    lines: DataFrame, landing_path: str, n_waves: int = MIN_BATCHES
) -> Iterator[str]:
    """Write captured lines to a landing directory in waves of text files, yielding each wave's path once published.

    Lines from the same captured file keep their order and share one directory in one wave. Each wave is published
    atomically.
    """
    spark = lines.sparkSession
    staging_dir = Folder(spark, make_work_dir_path(spark, "waves"))
    landing_dir = Folder(spark, landing_path).create()
    partition_cols = {
        "wave": pmod(xxhash64("file_name"), lit(n_waves)),
        "origin": safe_name(col("file_name")),
        "part": shiftright("line_id", PART_BITS),
    }
    line = col("raw_line")
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    # Readers strip one leading byte order mark per file, so prepend another if the first line starts with its own.
    escaped_line = when(
        is_first & line.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), line)
    )
    output_df = lines.withColumns(partition_cols).withColumn(
        "line", escaped_line.otherwise(line)
    )
    sorted_df = output_df.sortWithinPartitions(*partition_cols, "line_id").select(
        *partition_cols, "line"
    )
    staging_dir.write(sorted_df, *partition_cols, file_format="text")
    for index, wave_dir in enumerate(staging_dir.glob("wave=*")):
        target_dir = landing_dir / f"{staging_dir.name}_{index}"
        wave_dir.rename(target_dir)
        yield target_dir.path


def build_file_name_lookup(lines: DataFrame) -> Lookup:
    """Build a lookup from each ``origin`` partition value written by ``land_lines`` to its ``captured_name``."""
    file_names = lines.select(col("file_name").alias("captured_name")).distinct()
    return Lookup(
        file_names.withColumn("origin", safe_name(col("captured_name"))), ["origin"]
    )


def extract_origin(file_path: Column) -> Column:
    """Extract the ``origin`` partition value from the path of a landed file."""
    return regexp_extract(file_path, "/origin=([^/]*)/part=", 1)
