"""Per-batch counts partitioned by day, with small-file compaction for past days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from wordtide.folder import Folder
from wordtide.functions.clock import SECONDS_PER_DAY, bucket_start, utc_date
from wordtide.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from wordtide.sinks.staging import StagingArea
from wordtide.workspace import make_unique_name

# Compacted rows have a null batch_id, batch_ts truncated to the day, and a count that may exceed 32 bits.
DAILY_COUNTS_SCHEMA = build_schema(
    batch_id=LONG, batch_ts=TIMESTAMP, word=STRING, word_count=LONG, day=DATE
)


class DailyCounts:
    """A counts table partitioned by UTC day. The latest batch's day is open, and all earlier days are closed."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self.days = (root / "days").create()
        self._staging = StagingArea(self.days)
        self._prepared = root / "prepared"
        self._applied = root / "applied"

    def append(self, counts_df: DataFrame) -> None:
        """Append per-batch counts to their day partitions."""
        self._finish_interrupted_fold()
        dated_df = counts_df.withColumn("day", utc_date(col("batch_ts"))).to(
            DAILY_COUNTS_SCHEMA
        )
        self._staging.extend(dated_df, "day")

    def read(self) -> DataFrame:
        """Return all rows. The result is complete even after an interrupted compaction."""
        df = self.days.read(DAILY_COUNTS_SCHEMA)
        for compaction_dir in self._unfinished_folds():
            compacted_df = compaction_dir.read(DAILY_COUNTS_SCHEMA)
            df = df.filter(
                ~col("day").isin(_collect_distinct_days(compacted_df))
            ).unionByName(compacted_df)
        return df

    def fold_closed_days(self) -> None:
        """Compact each closed day to one row per word in a few large files, leaving the open day unchanged.

        Compacted rows are staged before any partition is replaced, and marked as applied afterwards. The next
        run resumes an interrupted compaction, and days that are already compacted are skipped.
        """
        self._finish_interrupted_fold()
        df = self.read()
        # Collects only one row per table partition.
        day_stats = (
            df.groupBy("day").agg(count("batch_id").alias("n_unfolded")).collect()
        )
        days_to_compact = [
            day for day, n_uncompacted in sorted(day_stats)[:-1] if n_uncompacted
        ]
        if not days_to_compact:
            return
        compaction_dir = self._prepared / make_unique_name("fold")
        compaction_dir.write(
            df.filter(col("day").isin(days_to_compact))
            .groupBy(
                "day",
                bucket_start(col("batch_ts"), SECONDS_PER_DAY).alias("batch_ts"),
                "word",
            )
            .agg(F.sum("word_count").alias("word_count"))
        )
        self._apply(compaction_dir)
        compaction_dir.discard()

    def period_totals(self) -> DataFrame:
        """Return word totals by day for closed days and by batch timestamp for the open day."""
        df = self.read()
        is_closed = col("day") < df.agg(F.max("day")).scalar()
        period = when(
            col("closed"), bucket_start(col("batch_ts"), SECONDS_PER_DAY)
        ).otherwise(col("batch_ts"))
        return (
            df.withColumn("closed", is_closed)
            .groupBy(period.alias("period_ts"), "word", "closed")
            .agg(F.sum("word_count").alias("total"))
        )

    def _apply(self, compaction_dir: Folder) -> None:
        self._staging.publish(
            compaction_dir.read(DAILY_COUNTS_SCHEMA).hint("rebalance", "day"), "day"
        )
        (self._applied / compaction_dir.name).create()

    def _unfinished_folds(self) -> list[Folder]:
        return [
            folder
            for folder in self._prepared.complete_children()
            if not (self._applied / folder.name).exists()
        ]

    def _finish_interrupted_fold(self) -> None:
        for compaction_dir in self._unfinished_folds():
            self._apply(compaction_dir)


def _collect_distinct_days(df: DataFrame) -> list:
    return [row.day for row in df.select("day").distinct().collect()]
