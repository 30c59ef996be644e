"""Kafka message source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

import json
from collections.abc import Mapping
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wordtide.folder import Folder
from wordtide.operators.ledger import compute_partition_spans
from wordtide.operators.lookup import Lookup
from wordtide.operators.positions import build_offsets_json
from wordtide.schemas import BROKER_POLLS_SCHEMA, PARTITION_KEY
from wordtide.settings import SettingsError, Subscription
from wordtide.sources.wire import decode_records

# Sentinel in the offsets JSON for the earliest offset that the broker still retains.
EARLIEST_OFFSET = -2
# Kafka timestamp type for records timestamped by the producer rather than the broker.
CREATE_TIME = 0


class KafkaSource:
    """A word count job source backed by a Kafka subscription."""

    def __init__(self, spark: SparkSession, subscription: Subscription):
        self._spark = spark
        self._subscription = subscription

    def poll(self) -> DataFrame:
        """Fetch the offset ranges currently available on the broker."""
        return poll_broker(self._spark, self._subscription)

    def open(self, start: Lookup | None, _checkpoint: Folder) -> DataFrame:
        """Open a message stream at the given starting offsets.

        ``start`` is None only if no subscribed topic exists yet, in which case there is no backlog.
        """
        offsets = (
            "earliest"
            if start is None
            else build_starting_offsets(start.table, self.poll())
        )
        return to_messages(
            open_stream(self._spark, build_stream_options(self._subscription, offsets))
        )


def poll_broker(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Fetch the earliest and latest offsets of each subscribed partition using the connector's JVM Kafka client."""
    kafka = spark._jvm.org.apache.kafka
    consumer_config = {
        "bootstrap.servers": subscription.brokers,
        "allow.auto.create.topics": "false",
    }
    deserializer = kafka.common.serialization.ByteArrayDeserializer()
    with closing(
        kafka.clients.consumer.KafkaConsumer(
            consumer_config, deserializer, deserializer
        )
    ) as client:
        partition_infos = [
            info
            for topic in subscription.topic_names
            for info in client.partitionsFor(topic) or []
        ]
        partitions = [
            kafka.common.TopicPartition(info.topic(), info.partition())
            for info in partition_infos
        ]
        earliest = client.beginningOffsets(partitions)
        latest = client.endOffsets(partitions)
        now = datetime.now(UTC)
        rows = [
            (tp.topic(), tp.partition(), now, earliest[tp], latest[tp])
            for tp in partitions
        ]
    return spark.createDataFrame(rows, BROKER_POLLS_SCHEMA)


def topic_list(subscription: Subscription) -> str:
    """Return the comma-separated topic names for the connector's ``subscribe`` option.

    Names containing a comma are rejected: they are invalid in Kafka, and the connector would split them and
    subscribe to unintended topics.
    """
    for name in subscription.topic_names:
        if "," in name:
            raise SettingsError(
                f"{name!r} is not a topic name: white space separates topics, commas do not"
            )
    return ",".join(subscription.topic_names)


def build_starting_offsets(positions: DataFrame, partitions_df: DataFrame) -> str:
    """Build the ``startingOffsets`` JSON that makes a query with a new checkpoint start at ``positions``.

    The connector requires offsets for exactly the subscribed partitions in ``partitions_df``. Partitions
    without a saved position start at the earliest offset.
    """
    offsets_df = (
        partitions_df.select(*PARTITION_KEY)
        .distinct()
        .join(positions, list(PARTITION_KEY), "left")
    )
    # The connector treats negative offsets as sentinels, and -1 (latest) would skip the entire backlog.
    start = when(col("next_offset") >= 0, col("next_offset")).otherwise(EARLIEST_OFFSET)
    return _serialize_offsets(offsets_df.withColumn("start", start), "start")


def build_stream_options(subscription: Subscription, start: str) -> dict[str, str]:
    """Build connector options for a streaming read of the subscribed topics."""
    options = {
        "kafka.bootstrap.servers": subscription.brokers,
        "subscribe": topic_list(subscription),
        "startingOffsets": start,
    }
    if subscription.max_messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(subscription.max_messages_per_batch)
    return options


def build_range_options(brokers: str, ranges_df: DataFrame) -> dict[str, str]:
    """Build connector options for a batch read spanning each partition's ledger offset ranges."""
    spans_df = compute_partition_spans(ranges_df)
    start = _serialize_offsets(spans_df, "from_offset")
    assignment = {
        topic: [int(partition) for partition in offsets]
        for topic, offsets in json.loads(start).items()
    }
    if not assignment:
        raise ValueError("the ranges cover no offsets")
    return {
        "kafka.bootstrap.servers": brokers,
        "assign": json.dumps(assignment),
        "startingOffsets": start,
        "endingOffsets": _serialize_offsets(spans_df, "until_offset"),
    }


def open_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Open a stream of raw Kafka records, splitting high-volume partitions across multiple tasks."""
    reader = spark.readStream.format("kafka").option(
        "minPartitions", _get_shuffle_partitions(spark)
    )
    return reader.options(**options).load()


def fetch_ranges(brokers: str, ranges_df: DataFrame) -> DataFrame:
    """Fetch the messages for past ledger ranges from the broker, as input for a replay or a recount."""
    spark = ranges_df.sparkSession
    reader = spark.read.format("kafka").option(
        "minPartitions", _get_shuffle_partitions(spark)
    )
    return to_messages(reader.options(**build_range_options(brokers, ranges_df)).load())


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert raw Kafka records to decoded messages.

    A record has a single timestamp. It is used as ``arrived_at``, and also as ``ts`` if the producer set it.
    """
    return decode_records(
        records_df.select(
            "topic",
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            when(col("timestampType") == CREATE_TIME, col("timestamp")).alias("ts"),
            col("key").alias("key_bytes"),
            col("value").alias("payload_bytes"),
        )
    )


def _serialize_offsets(offsets_df: DataFrame, offset_col: str) -> str:
    positions = offsets_df.select(*PARTITION_KEY, col(offset_col).alias("next_offset"))
    return build_offsets_json(positions).first().offsets_json


def _get_shuffle_partitions(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.shuffle.partitions")
