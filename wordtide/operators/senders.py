"""Producer issues that affect word counts: duplicate messages and keys that span multiple partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, when

from wordtide.schemas import MESSAGE_KEY, PARTITION_KEY


def count_duplicates(messages: DataFrame) -> DataFrame:
    """Count the total, redelivered and retried rows for each topic and key that has duplicates.

    A redelivery is an extra row with the same offset. A retry is an extra offset in the same partition with
    the same ``ts``, key and payload. Payloads are hashed before the shuffle.
    """
    n_rows = col("n_rows")
    dedup_key = [*PARTITION_KEY, "msg_key", "ts", "digest"]
    offset_groups = messages.groupBy(
        *MESSAGE_KEY, "msg_key", "ts", unhex(sha2("payload", 256)).alias("digest")
    )
    null_ts_offset = when(col("ts").isNull(), col("msg_offset"))
    return (
        offset_groups.agg(count("*").alias("n_rows"))
        .groupBy(*dedup_key, null_ts_offset)
        .agg(F.sum(n_rows).alias("n_rows"), count("*").alias("n_offsets"))
        .groupBy("topic", "msg_key")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows - col("n_offsets")).alias("n_redelivered"),
            F.sum(col("n_offsets") - 1).alias("n_retried"),
        )
        .filter(col("n_redelivered") + col("n_retried") > 0)
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Return the keys that span multiple partitions of a topic and therefore have no ordering guarantee.

    ``home_partition`` is the partition with the most rows for the key (lowest id on ties), and ``n_astray``
    counts the key's rows in all other partitions.
    """
    n_rows = col("n_rows")
    return (
        messages.filter(col("msg_key").isNotNull())
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(count("*").alias("n_rows"))
        .groupBy("topic", "msg_key")
        .agg(
            count("*").alias("n_partitions"),
            F.min(struct(-n_rows, "partition_id"))["partition_id"].alias(
                "home_partition"
            ),
            (F.sum(n_rows) - F.max(n_rows)).alias("n_astray"),
        )
        .filter(col("n_partitions") > 1)
    )
