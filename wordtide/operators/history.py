"""Aggregations and duplicate detection over the append-only table of per-batch word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    count_distinct,
    xxhash64,
)

from wordtide.functions.clock import SECONDS_PER_DAY, bucket_number
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.lookup import Lookup
from wordtide.workspace import materialize

CONTENT_COLUMNS = ("word", "word_count")


def word_totals(batch_counts: DataFrame) -> DataFrame:
    """Return each word's total, the number of batches containing it, and its first and last batch timestamps."""
    return batch_counts.groupBy("word").agg(
        F.sum("word_count").alias("total"),
        count_distinct("batch_id").alias("n_batches"),
        F.min("batch_ts").alias("first_ts"),
        F.max("batch_ts").alias("last_ts"),
    )


def compute_running_totals(batch_counts: DataFrame) -> DataFrame:
    """Return the ``added`` count and the ``running_total`` for each word and batch timestamp."""
    increments = batch_counts.groupBy("word", "batch_ts").agg(
        F.sum("word_count").alias("added")
    )
    window = ChunkedWindow(
        ["word"], ["batch_ts"], bucket_number(col("batch_ts"), SECONDS_PER_DAY)
    )
    return window.sum_before(increments, col("added"), "before").select(
        *increments.columns, (col("before") + col("added")).alias("running_total")
    )


def find_duplicate_batches(batch_counts: DataFrame) -> DataFrame:
    """Find batches with the same set of (word, count) pairs as a batch with a lower id.

    No batch is ever collected into a single task. Batches are grouped by an order-independent checksum, the
    lowest id in each group is the candidate original, and a join verifies each match pair by pair. False
    positives from checksum collisions are then compared with each other.
    """
    pairs = batch_counts.select("batch_id", *CONTENT_COLUMNS)
    unresolved = materialize(_compute_batch_checksums(pairs))
    duplicates = None
    while True:
        candidates = Lookup(_find_duplicate_candidates(unresolved), ["batch_id"])
        false_positives = materialize(_find_false_positives(candidates, pairs))
        verified = candidates.table.join(false_positives, "batch_id", "anti")
        duplicates = (
            verified if duplicates is None else duplicates.unionByName(verified)
        )
        if false_positives.isEmpty():
            return duplicates.select("batch_id", "original_batch_id", "n_pairs")
        unresolved = candidates.table.join(false_positives, "batch_id", "semi").drop(
            "original_batch_id"
        )


def _compute_batch_checksums(pairs: DataFrame) -> DataFrame:
    checksum = bit_xor(xxhash64(*CONTENT_COLUMNS)).alias("checksum")
    return (
        pairs.distinct().groupBy("batch_id").agg(count("*").alias("n_pairs"), checksum)
    )


def _find_duplicate_candidates(batches: DataFrame) -> DataFrame:
    join_keys = ["n_pairs", "checksum"]
    originals = batches.groupBy(*join_keys).agg(
        F.min("batch_id").alias("original_batch_id")
    )
    return batches.join(originals, join_keys).filter(
        col("batch_id") > col("original_batch_id")
    )


def _find_false_positives(candidates: Lookup, pairs: DataFrame) -> DataFrame:
    """Find candidates with a pair missing from their original. Pair counts are equal, so a one-way check suffices."""
    candidate_pairs = (
        candidates.attach(pairs)
        .select("batch_id", "original_batch_id", *CONTENT_COLUMNS)
        .distinct()
    )
    original_pairs = pairs.withColumnRenamed("batch_id", "original_batch_id")
    original_ids = candidates.table.select("original_batch_id")
    if candidates.fits_broadcast:
        original_pairs = original_pairs.join(
            broadcast(original_ids), "original_batch_id", "semi"
        )
    return (
        candidate_pairs.join(original_pairs.distinct(), original_pairs.columns, "anti")
        .select("batch_id")
        .distinct()
    )
