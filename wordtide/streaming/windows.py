"""Windowed word counts that accept arbitrarily late data.

A watermark would drop late rows, and without one Spark could never evict window state. These jobs are therefore
stateless: counts are stored in a table, and a late row updates its window like any other row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, timestamp_seconds, when
from pyspark.sql.types import StructField, StructType

from wordtide.folder import Folder
from wordtide.functions.clock import SECONDS_PER_MINUTE, bucket_number, bucket_start
from wordtide.functions.numbers import clamp_non_negative
from wordtide.operators.counts import count_words, explode_words
from wordtide.schemas import (
    DOUBLE,
    LONG,
    MESSAGES_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.sliced import SlicedTable, collect_distinct_slices
from wordtide.sinks.staging import StagingArea
from wordtide.sinks.versioned import UpsertTable
from wordtide.streaming.base import StreamJob, cached

UNTIMELY_MESSAGES_SCHEMA = StructType(
    [StructField("batch_id", LONG), *MESSAGES_SCHEMA, StructField("timing", STRING)]
)
ALERTS_SCHEMA = build_schema(
    window_start=TIMESTAMP, word=STRING, total=LONG, ratio=DOUBLE
)


class TumblingWindowCounts(UpsertTable):
    """Word totals per tumbling window, sorted by window to enable data skipping."""

    def __init__(self, spark: SparkSession, path: str, window_col: str, seconds: int):
        schema = build_schema(**{window_col: TIMESTAMP}, word=STRING, total=LONG)
        super().__init__(
            spark, path, schema, {"total": F.sum("total")}, sort_by=window_col
        )
        self.window = window_col
        self.seconds = seconds

    def add(self, messages: DataFrame, time_col: str, batch_id: int) -> None:
        """Upsert a batch's word counts, windowed by ``time_col``."""
        window_start = bucket_start(col(time_col), self.seconds).alias(self.window)
        self.upsert(
            explode_words(messages, [window_start, lit(1).alias("total")]), batch_id
        )


class EventMinuteCounts(StreamJob):
    """Maintains ``counts`` per event-time minute, for messages with a plausible event timestamp.

    A row whose ``ts`` is null or differs from its arrival time by more than the tolerance is quarantined in
    ``untimely`` instead, with ``timing`` set to 'undated', 'late' or 'early'.
    """

    columns = tuple(MESSAGES_SCHEMA.names)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_seconds: int = 10 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, folder)
        self.counts = TumblingWindowCounts(
            spark, self.table_path("counts"), "minute_ts", SECONDS_PER_MINUTE
        )
        self.untimely = BatchTable(
            spark, self.table_path("untimely"), UNTIMELY_MESSAGES_SCHEMA
        )
        self._tolerance_seconds = tolerance_seconds

    def prepare(self, source: DataFrame) -> DataFrame:
        event_time = col("ts")
        arrival_time = col("arrived_at")
        tolerance = make_dt_interval(secs=lit(self._tolerance_seconds))
        timing = (
            when(event_time.isNull(), "undated")
            .when(event_time < arrival_time - tolerance, "late")
            .when(event_time > arrival_time + tolerance, "early")
        )
        return source.withColumn("timing", timing)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = col("timing").isNull()
        with cached(batch):
            self.untimely.write(batch_id, batch.filter(~is_on_time).hint("rebalance"))
            self.counts.add(batch.filter(is_on_time), "ts", batch_id)


class SlidingWindowCounts(StreamJob):
    """Word counts over sliding windows of arrival time.

    Counts are stored once per pane (one slide interval), regardless of how many windows overlap that pane.
    """

    columns = ("arrived_at", "payload")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length_seconds: int = 10 * SECONDS_PER_MINUTE,
        slide_seconds: int = 5 * SECONDS_PER_MINUTE,
    ):
        if length_seconds % slide_seconds:
            raise ValueError("the window's length must be a multiple of its slide")
        super().__init__(spark, folder)
        self.panes = TumblingWindowCounts(
            spark, self.table_path("panes"), "pane_start", slide_seconds
        )
        self._length_seconds = length_seconds

    def windows(self) -> DataFrame:
        """Return the ``total`` per window and word."""
        window = F.window(
            "pane_start",
            f"{self._length_seconds} seconds",
            f"{self.panes.seconds} seconds",
        )
        bounds = [
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
        ]
        windowed_df = self.panes.read().select(window, "word", "total")
        return windowed_df.groupBy(*bounds, "word").agg(F.sum("total").alias("total"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.panes.add(batch, "arrived_at", batch_id)


class SpikeAlerts(StreamJob):
    """Maintains ``alerts`` for words whose relative frequency in a window is at least ``min_ratio`` times the baseline.

    The baseline is (H + 1) / (G + 1), where H is the word's historical total and G the grand total; the smoothing
    gives unseen words a baseline too. Each batch re-evaluates the windows it affects, which may retract alerts. The
    counts and alerts of all other windows are neither read nor written.
    """

    columns = ("arrived_at", "payload")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame,
        window_seconds: int = 15 * SECONDS_PER_MINUTE,
        min_total: int = 10,
        min_ratio: int = 10,
    ):
        super().__init__(spark, folder)
        self.counts = SlicedTable(
            spark, self.table_path("counts"), build_schema(word=STRING, total=LONG)
        )
        self._alerts = StagingArea(Folder(spark, self.table_path("alerts")).create())
        self._window_seconds = window_seconds
        history_df = stored.groupBy("word").agg(F.sum("word_count").alias("stored"))
        self._history = self.frozen_lookup("history", history_df, ["word"])
        self._grand_total = self._history.table.agg(
            clamp_non_negative(F.sum("stored"))
        ).first()[0]
        self._min_total = min_total
        self._min_ratio = min_ratio

    def alerts(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.table.read(ALERTS_SCHEMA).select(*ALERTS_SCHEMA.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        window_bucket = bucket_number(col("arrived_at"), self._window_seconds).alias(
            "slice"
        )
        with cached(count_words(batch, [window_bucket])) as batch_counts_df:
            affected_buckets = collect_distinct_slices(batch_counts_df)
            self.counts.write(batch_id, batch_counts_df)
        window_start = timestamp_seconds(col("slice") * self._window_seconds).alias(
            "window_start"
        )
        counts_df = (
            self.counts.read_slices(affected_buckets, batch_id)
            .groupBy(window_start, "word")
            .agg(F.sum("total").alias("total"))
        )
        spikes_df = self._spikes(counts_df).withColumn(
            "slice", bucket_number(col("window_start"), self._window_seconds)
        )
        self._alerts.replace(
            [f"slice={bucket_id}" for bucket_id in affected_buckets],
            spikes_df.hint("rebalance", "slice"),
            "slice",
        )

    def _spikes(self, counts_df: DataFrame) -> DataFrame:
        window_totals_df = counts_df.groupBy("window_start").agg(
            F.sum("total").alias("n_words")
        )
        candidates_df = self._history.attach(
            counts_df.filter(col("total") >= self._min_total), "left"
        )
        # Cast to decimal to keep the comparison exact when the products would overflow 64 bits.
        observed = col("total").cast("decimal(19,0)") * (self._grand_total + 1)
        expected = col("n_words").cast("decimal(19,0)") * (
            clamp_non_negative(col("stored")) + 1
        )
        return (
            candidates_df.join(window_totals_df, "window_start")
            .filter(observed >= expected * self._min_ratio)
            .select(
                "window_start",
                "word",
                "total",
                (observed.cast("double") / expected.cast("double")).alias("ratio"),
            )
        )
