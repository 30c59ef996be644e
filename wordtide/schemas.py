"""Explicit schemas for the tables the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PARTITION_KEY = ("topic", "partition_id")
MESSAGE_KEY = (*PARTITION_KEY, "msg_offset")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    arrived_at=TIMESTAMP,
    ts=TIMESTAMP,
    msg_key=STRING,
    payload=STRING,
)

WIRE_RECORDS_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    arrived_at=TIMESTAMP,
    key_bytes=BINARY,
    payload_bytes=BINARY,
)

DUMP_LINES_SCHEMA = build_schema(line_id=LONG, file_name=STRING, raw_line=STRING)

# Schema variants for per-batch counts tables.
PLAIN_COUNTS_SCHEMA = build_schema(word=STRING, count=INT)
WORD_COUNTS_SCHEMA = build_schema(batch_id=LONG, word=STRING, count=INT)
TOPIC_WORD_COUNTS_SCHEMA = build_schema(
    batch_id=LONG, topic=STRING, word=STRING, count=INT
)
STORED_COUNTS_SCHEMA = build_schema(
    batch_id=LONG, batch_ts=TIMESTAMP, word=STRING, word_count=INT
)

# Offset ranges are half-open: [from_offset, until_offset).
LEDGER_SCHEMA = build_schema(
    batch_id=LONG,
    topic=STRING,
    partition_id=LONG,
    from_offset=LONG,
    until_offset=LONG,
    batch_ts=TIMESTAMP,
    committed_at=TIMESTAMP,
)

# The word count job extends each range with the partition's next offset and the row and word counts for the batch.
LEDGER_ENTRIES_SCHEMA = StructType(
    [*LEDGER_SCHEMA, *build_schema(next_offset=LONG, n_rows=LONG, n_words=LONG)]
)

# The offsets that a batch read exactly ``n_copies`` times, as a bitmap per block of offsets.
BATCH_READS_SCHEMA = build_schema(
    batch_id=LONG,
    topic=STRING,
    partition_id=LONG,
    block=LONG,
    covered=LONG,
    n_copies=LONG,
)

POSITIONS_SCHEMA = build_schema(topic=STRING, partition_id=LONG, next_offset=LONG)

BROKER_POLLS_SCHEMA = build_schema(
    topic=STRING,
    partition_id=LONG,
    polled_at=TIMESTAMP,
    earliest_offset=LONG,
    latest_offset=LONG,
)

POSITION_STORE_SCHEMA = build_schema(store_key=STRING, store_value=STRING)

JOB_SETTINGS_SCHEMA = build_schema(
    job_name=STRING, brokers=STRING, topics=STRING, db_name=STRING
)

TEXTS_SCHEMA = build_schema(text=STRING)
