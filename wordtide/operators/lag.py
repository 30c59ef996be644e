"""Current and historical consumer lag metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    max_by,
    min_by,
    try_divide,
    when,
)

from wordtide.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    arrival_hour,
    bucket_number,
    micros_between,
)
from wordtide.functions.numbers import clamp_non_negative
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.coverage import replay_ranges
from wordtide.operators.positions import get_latest_polls, get_ledger_positions
from wordtide.schemas import PARTITION_KEY


def compute_current_lag(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each partition's consumer position with its latest complete poll.

    ``status`` is 'unread' if there is no position, 'ahead' if the broker's latest offset regressed below it,
    'expired' if the broker deleted unread messages, and 'ok' otherwise. ``backlog`` counts the unread offsets
    that are still available and ``n_expired`` those that were lost.
    """
    earliest = col("earliest_offset")
    latest = col("latest_offset")
    position = col("next_offset")
    return (
        get_latest_polls(polls)
        .join(get_ledger_positions(ledger), list(PARTITION_KEY), "left")
        .select(
            *PARTITION_KEY,
            "polled_at",
            position,
            _position_status(),
            clamp_non_negative(latest - greatest(earliest, position)).alias("backlog"),
            clamp_non_negative(earliest - position).alias("n_expired"),
        )
    )


def compute_lag_history(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare every poll with the highest offset committed as of that poll.

    Polls and commits are unioned into one timeline per partition, and the position is a running maximum over it.
    This avoids joining each poll to all earlier commits.
    """
    commits = ledger.select(
        *PARTITION_KEY, _effective_commit_time().alias("at"), "until_offset"
    )
    timeline = (
        polls.select(*PARTITION_KEY, col("polled_at").alias("at"), "latest_offset")
        .unionByName(commits, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, "at")
        .agg(
            F.max("latest_offset").alias("latest_offset"),
            F.max("until_offset").alias("until_offset"),
        )
    )
    window = ChunkedWindow(
        PARTITION_KEY, ["at"], bucket_number(col("at"), SECONDS_PER_HOUR)
    )
    position = greatest("saved_before", "until_offset")
    return (
        window.max_before(timeline, col("until_offset"), "saved_before")
        .filter(col("latest_offset").isNotNull())
        .select(
            *PARTITION_KEY,
            col("at").alias("polled_at"),
            "latest_offset",
            position.alias("next_offset"),
            (col("latest_offset") - position).alias("backlog"),
        )
    )


def estimate_retention_headroom(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Estimate how long each partition's consumer can stall before retention deletes unread messages.

    Returns one row per polled partition, with a ``status`` as in ``compute_current_lag``, or 'unknown' if no poll
    was complete. ``headroom`` counts the offsets between the broker's earliest offset and the consumer position. It
    is 0 when reading must start at the earliest offset, as on an unread or ahead partition. ``expiry_per_hour`` is
    the rate at which the earliest offset advanced from the first poll to the last. ``hours_left`` is 0 if messages
    are already lost, and null if no expiry was observed.
    """
    earliest = col("earliest_offset")
    headroom = col("headroom")
    expiry_rate = col("expiry_per_hour")
    observed_at = when(earliest.isNotNull(), col("polled_at"))
    elapsed_hours = micros_between(F.min(observed_at), F.max(observed_at)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    n_expired = clamp_non_negative(
        max_by(earliest, observed_at) - min_by(earliest, observed_at)
    )
    resume_offset = when(
        col("next_offset") <= col("latest_offset"), col("next_offset")
    ).otherwise(earliest)
    return (
        polls.groupBy(*PARTITION_KEY)
        .agg(try_divide(n_expired, elapsed_hours).alias("expiry_per_hour"))
        .join(get_latest_polls(polls), list(PARTITION_KEY), "left")
        .join(get_ledger_positions(ledger), list(PARTITION_KEY), "left")
        .select(
            *PARTITION_KEY,
            _position_status(),
            (resume_offset - earliest).alias("headroom"),
            expiry_rate,
        )
        .withColumn(
            "hours_left",
            when(headroom < 0, 0.0).otherwise(try_divide(headroom, expiry_rate)),
        )
    )


def compute_processing_latency(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the latency from arrival to first commit for distinct messages, by topic and arrival hour.

    Messages that no batch has read are excluded.
    """
    commits = ledger.withColumn("saved_at", _effective_commit_time())
    latency_seconds = (
        micros_between(col("arrived_at"), F.min("saved_at")) / MICROS_PER_SECOND
    )
    return (
        replay_ranges(messages, commits, batch=["saved_at"], content="arrived_at")
        .groupBy(*PARTITION_KEY, "msg_offset", "arrived_at")
        .agg(latency_seconds.alias("seconds"))
        .groupBy("topic", arrival_hour())
        .agg(
            count("*").alias("n_messages"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _position_status() -> Column:
    position = col("next_offset")
    return (
        when(col("earliest_offset").isNull(), "unknown")
        .when(position.isNull(), "unread")
        .when(position > col("latest_offset"), "ahead")
        .when(position < col("earliest_offset"), "expired")
        .otherwise("ok")
        .alias("status")
    )


def _effective_commit_time() -> Column:
    """Return a ledger row's commit time, falling back to its batch timestamp if null."""
    return coalesce("committed_at", "batch_ts")
