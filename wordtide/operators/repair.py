"""Validate and repair a counts table by recounting the messages in each batch's ledger offset ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from wordtide.operators.counts import count_words, explode_words
from wordtide.operators.coverage import replay_ranges, within_spans
from wordtide.operators.lookup import Lookup
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import CatalogBatchTable
from wordtide.sinks.counts import to_stored_counts


def recount_batches(
    messages: DataFrame,
    ledger: DataFrame,
    batch_cols: Sequence[str] = ("batch_id",),
    by_topic: bool = False,
) -> DataFrame:
    """Recompute the ``total`` of each word in each ledger batch from deduplicated messages."""
    replayed_df = replay_ranges(within_spans(messages, ledger), ledger, batch_cols)
    return count_words(replayed_df, [*batch_cols, "topic"] if by_topic else batch_cols)


def reconcile_counts(
    stored_df: DataFrame, ledger: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the words whose stored total differs from the recount, for batches in both the table and the ledger."""
    common_batches = Lookup(
        _get_batch_ids(stored_df).join(_get_batch_ids(ledger), "batch_id"), ["batch_id"]
    )
    return _find_count_mismatches(common_batches, stored_df, ledger, messages)


def proven_batches(
    stored_df: DataFrame, ledger: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the ids of ledger batches whose stored word totals all match the recount. Missing totals count as 0."""
    batches = Lookup(_get_batch_ids(ledger), ["batch_id"])
    return batches.table.join(
        _get_batch_ids(_find_count_mismatches(batches, stored_df, ledger, messages)),
        "batch_id",
        "anti",
    )


def rewrite_batches(
    table: CatalogBatchTable, ledger: DataFrame, messages: DataFrame
) -> DataFrame:
    """Overwrite each stored batch that appears in the ledger with its recount, and return those batch ids.

    A batch whose recount has no words is removed. The files of all other batches are not touched.
    """
    common_batches = Lookup(
        _get_batch_timestamps(ledger).join(_get_batch_ids(table.read()), "batch_id"),
        ["batch_id"],
    )
    table.replace_batches(
        common_batches.table, _rebuild_batches(common_batches, table, ledger, messages)
    )
    return common_batches.table.select("batch_id")


def find_missing_batches(table: BatchTable, ledger: DataFrame) -> Lookup:
    """Return the id and earliest ``batch_ts`` of each ledger batch that is missing from the table."""
    stored_ids = _get_batch_ids(table.read()).withColumn("held", lit(True))
    missing_df = (
        _get_batch_timestamps(ledger)
        .join(stored_ids, "batch_id", "left")
        .filter(col("held").isNull())
        .drop("held")
    )
    return Lookup(missing_df, ["batch_id"])


def backfill_batches(
    table: BatchTable,
    ledger: DataFrame,
    messages: DataFrame,
    missing_batches: Lookup | None = None,
) -> DataFrame:
    """Append the recount of each ledger batch that is missing from the table, and return the new rows.

    Pass an up-to-date result of ``find_missing_batches`` as ``missing_batches`` to avoid recomputing it.
    """
    if missing_batches is None:
        missing_batches = find_missing_batches(table, ledger)
    table.add_batches(_rebuild_batches(missing_batches, table, ledger, messages))
    return missing_batches.attach(table.read(), "semi")


def compute_batch_sizes(
    stored_df: DataFrame, rows_col: str, words_col: str
) -> DataFrame:
    """Return each batch's row count and total word count, under the given column names."""
    return stored_df.groupBy("batch_id").agg(
        count("*").alias(rows_col), F.sum("word_count").alias(words_col)
    )


def _find_count_mismatches(
    batches: Lookup, stored_df: DataFrame, ledger: DataFrame, messages: DataFrame
) -> DataFrame:
    ranges = batches.attach(ledger, "semi")
    replayed_df = replay_ranges(within_spans(messages, ranges), ranges).select(
        "batch_id", "payload"
    )
    # Co-locate each batch's messages so words are pre-aggregated before the shuffle. Large batches are still split.
    occurrences = explode_words(
        replayed_df.hint("rebalance", "batch_id"), ["batch_id"]
    ).withColumn("total", lit(1))
    return (
        batches.attach(stored_df, "semi")
        .unionByName(occurrences, allowMissingColumns=True)
        .groupBy("batch_id", "word")
        .agg(
            zeroifnull(F.sum("word_count")).alias("stored_total"),
            zeroifnull(F.sum("total")).alias("recount_total"),
        )
        .filter(col("stored_total") != col("recount_total"))
    )


def _rebuild_batches(
    batches: Lookup, table: BatchTable, ledger: DataFrame, messages: DataFrame
) -> DataFrame:
    """Recount the given batches and convert the result to the table's schema."""
    ranges = batches.attach(ledger.drop("batch_ts"))
    totals = recount_batches(
        messages,
        ranges,
        ["batch_id", "batch_ts"],
        by_topic="topic" in table.schema.names,
    )
    return to_stored_counts(totals, table.schema)


def _get_batch_ids(df: DataFrame) -> DataFrame:
    return df.select("batch_id").distinct()


def _get_batch_timestamps(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("batch_id").agg(F.min("batch_ts").alias("batch_ts"))
