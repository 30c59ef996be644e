"""CSV export of daily word totals for tools outside Spark."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wordtide.folder import Folder
from wordtide.functions.clock import utc_date
from wordtide.schemas import DATE, LONG, STRING, build_schema
from wordtide.sinks.staging import StagingArea
from wordtide.workspace import materialize

DAILY_TOTALS_SCHEMA = build_schema(batch_date=DATE, word=STRING, total=LONG)

# Quoting follows RFC 4180. Setting lineSep explicitly preserves line breaks inside a word.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_daily_totals(counts_df: DataFrame, path: str) -> DataFrame:
    """Export word totals as CSV partitioned by UTC day, and return those days' records read back from the files.

    Re-exporting a day overwrites its partition and leaves other days unchanged. Raises OSError unless every
    record round-trips exactly.
    """
    spark = counts_df.sparkSession
    grouped = counts_df.groupBy(utc_date(col("batch_ts")).alias("batch_date"), "word")
    totals_df = materialize(grouped.agg(F.sum("word_count").alias("total")))
    written_partitions = StagingArea(Folder(spark, path).create()).publish(
        totals_df.hint("rebalance", "batch_date"),
        "batch_date",
        file_format="csv",
        quoteAll="true",
        **CSV_OPTIONS,
    )
    days = [name.partition("=")[2] for name in written_partitions]
    exported_df = read_export(spark, path).filter(
        col("batch_date").cast("string").isin(days)
    )
    signed_df = totals_df.withColumn("sign", lit(1)).unionByName(
        exported_df.withColumn("sign", lit(-1))
    )
    if (
        n_mismatches := signed_df.groupBy(*DAILY_TOTALS_SCHEMA.names)
        .sum("sign")
        .filter(col("sum(sign)") != 0)
        .count()
    ):
        raise OSError(
            f"{n_mismatches} records differ between the table and the files in {path}"
        )
    return exported_df


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all exported records. A random ``nullValue`` keeps any word, even an empty one, from parsing as null."""
    reader = spark.read.schema(DAILY_TOTALS_SCHEMA).options(
        multiLine="true", mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.options(**CSV_OPTIONS).csv(path).select(*DAILY_TOTALS_SCHEMA.names)
