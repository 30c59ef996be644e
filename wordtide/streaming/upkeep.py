"""Backfill, reconcile and compact a word count job's tables. Run these only while the job is stopped.

``messages`` is any source that still has the job's messages: the captured log, an archive, or a fetch from the
broker. Every step is safe to interrupt and rerun. Each recounts the messages it needs, unless the result of
``recount_batches`` is passed as ``recounted``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from wordtide.operators.counts import explode_words
from wordtide.operators.coverage import (
    build_coverage_bitmaps,
    pack_blocks,
    unpack_covered,
    within_spans,
)
from wordtide.operators.ledger import merge_ranges
from wordtide.operators.lookup import Lookup
from wordtide.operators.offsets import BLOCK_KEY
from wordtide.schemas import MESSAGE_KEY
from wordtide.sinks.counts import to_stored_counts
from wordtide.streaming.word_count import WordCountJob
from wordtide.workspace import materialize

MAX_COUNT = (1 << 31) - 1


class RecountError(RuntimeError):
    """Raised when the supplied messages do not reconcile with the job's tables. The tables are left unchanged."""


def recount_batches(job: WordCountJob, messages: DataFrame) -> DataFrame:
    """Recount all uncompacted batches for reuse across steps. The result is valid until the next run or compaction."""
    return _recount(job, get_uncompacted_entries(job), messages)


def backfill_missing_batches(
    job: WordCountJob,
    messages: DataFrame,
    among: Column | None = None,
    recounted: DataFrame | None = None,
) -> DataFrame:
    """Recount the ledger batches missing from the counts table, append them, and return the new rows.

    ``among`` is an optional predicate on ``batch_id`` that limits which batches are checked.
    """
    entries_df = (
        get_uncompacted_entries(job)
        if among is None
        else get_uncompacted_entries(job).filter(among)
    )
    missing_batches = Lookup(
        entries_df.select("batch_id").subtract(
            job.counts.read().select("batch_id").distinct()
        ),
        ["batch_id"],
    )
    if not missing_batches.table.isEmpty():
        if recounted is None:
            totals_df = _recount(
                job, missing_batches.attach(entries_df, "semi"), messages
            )
        else:
            totals_df = missing_batches.attach(recounted, "semi")
        job.counts.add_batches(to_stored_counts(totals_df, job.counts.schema))
    return missing_batches.attach(job.counts.read(), "semi")


def find_count_mismatches(
    job: WordCountJob, messages: DataFrame, recounted: DataFrame | None = None
) -> DataFrame:
    """Return word count mismatches in uncompacted batches. ``excess`` is the stored count minus the recount."""
    entries_df = get_uncompacted_entries(job)
    keys = ["batch_id", *_get_word_key_columns(job)]
    stored_df = Lookup(entries_df.select("batch_id").distinct(), ["batch_id"]).attach(
        job.counts.read(), "semi"
    )
    if recounted is None:
        recounted = _recount(job, entries_df, messages)
    negated_recount_df = recounted.select(*keys, -col("total"))
    combined_df = stored_df.select(
        *keys, col(job.counts.schema.names[-1]).alias("excess")
    ).union(negated_recount_df)
    return (
        combined_df.groupBy(*keys)
        .agg(F.sum("excess").alias("excess"))
        .filter(col("excess") != 0)
    )


def compact_committed_batches(
    job: WordCountJob, messages: DataFrame, recounted: DataFrame | None = None
) -> None:
    """Validate committed batches against a recount, compact them into the last batch, and clear the staging areas.

    Counts are compacted to one row per word, or several if a total overflows a 32-bit integer. The ledger keeps every
    position and one row per contiguous offset range. The job resumes at the next batch id, with or without its
    checkpoint. Compacted rows take the last batch's timestamp, so daily totals must be exported first.
    """
    job.folds.finish()
    last_batch_id = job.ledger.last_batch_id()
    if last_batch_id is not None and last_batch_id > job.last_folded_id():
        if mismatch := find_count_mismatches(job, messages, recounted).first():
            raise RecountError(f"the stored counts differ from a recount: {mismatch}")
        last_batch_ts = job.ledger.read().agg(F.max("batch_ts")).scalar()
        ledger_df = merge_ranges(job.ledger.read()).withColumn(
            "next_offset", col("until_offset")
        )
        job.folds.commit(
            str(last_batch_id),
            counts=_build_compacted_counts(job, last_batch_id)
            .withColumn("batch_ts", last_batch_ts)
            .hint("rebalance"),
            ledger=ledger_df.withColumns(
                {"batch_ts": last_batch_ts, "committed_at": current_timestamp()}
            ).hint("rebalance"),
        )
    for table in (job.counts, job.ledger, job.reads):
        table.staging.clear()


def get_uncompacted_entries(job: WordCountJob) -> DataFrame:
    """Return the ledger entries written since the last compaction."""
    job.folds.finish()
    return job.ledger.read().filter(col("batch_id") > job.last_folded_id())


def _recount(
    job: WordCountJob, entries_df: DataFrame, messages: DataFrame
) -> DataFrame:
    """Recompute each word's ``total`` for the batches in ``entries_df``, from exactly the rows each batch read.

    A batch with no recorded reads is assumed to have read each message in its offset ranges once. Raises
    ``RecountError`` if a batch's row count differs from the ledger, e.g. when ranges overlap or messages are missing.
    """
    agg_exprs = [F.sum("n_rows").alias("n_rows"), F.min("batch_ts").alias("batch_ts")]
    batch_lookup = Lookup(entries_df.groupBy("batch_id").agg(*agg_exprs), ["batch_id"])
    recorded_reads_df = batch_lookup.attach(job.reads.read(), "semi")
    unrecorded_df = Lookup(
        recorded_reads_df.select("batch_id").distinct(), ["batch_id"]
    ).attach(entries_df, "anti")
    in_range_df = within_spans(messages.select(*MESSAGE_KEY, "payload"), entries_df)
    reads_df = recorded_reads_df.unionByName(
        build_coverage_bitmaps(in_range_df, unrecorded_df).withColumn(
            "n_copies", lit(1)
        )
    )
    # Each bitmap covers up to 64 messages, so a hash join on the bitmaps uses less memory than sorting the messages.
    joined_df = pack_blocks(in_range_df).join(
        reads_df.hint("shuffle_hash"), list(BLOCK_KEY)
    )
    replayed_df = unpack_covered(joined_df, ["batch_id", "n_copies"])
    total_expr = F.sum("n_copies").alias("total")
    word_totals_df = (
        explode_words(replayed_df, ["batch_id", "topic", "n_copies"])
        .groupBy("batch_id", *_get_word_key_columns(job))
        .agg(total_expr)
    )
    # Materialize both aggregates together to share one scan and shuffle. Rows with a null word hold batch row counts.
    totals_df = materialize(
        word_totals_df.unionByName(
            replayed_df.groupBy("batch_id").agg(total_expr), allowMissingColumns=True
        )
    )
    row_counts_df = totals_df.filter(col("word").isNull()).select(
        "batch_id", col("total").alias("n_found")
    )
    if (
        mismatch := batch_lookup.table.join(row_counts_df, "batch_id", "left")
        .filter(col("n_rows") != zeroifnull("n_found"))
        .first()
    ):
        raise RecountError(
            f"batch {mismatch.batch_id} read {mismatch.n_rows} rows, but {mismatch.n_found or 0} were found"
        )
    return batch_lookup.attach(totals_df.filter(col("word").isNotNull())).drop("n_rows")


def _build_compacted_counts(job: WordCountJob, last_batch_id: int) -> DataFrame:
    keys = _get_word_key_columns(job)
    count_col = job.counts.schema.names[-1]
    totals_df = (
        job.counts.read_through(last_batch_id)
        .groupBy(*keys)
        .agg(F.sum(count_col).alias("total"))
    )
    chunk_start = explode(
        sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(MAX_COUNT))
    )
    chunk_total = least(col("total") - col("taken"), lit(MAX_COUNT)).alias("total")
    return to_stored_counts(
        totals_df.withColumn("taken", chunk_start).select(*keys, chunk_total),
        job.counts.schema,
    )


def _get_word_key_columns(job: WordCountJob) -> list[str]:
    return [name for name in ("topic", "word") if name in job.counts.schema.names]
