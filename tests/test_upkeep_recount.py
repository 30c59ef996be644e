"""Tests that backfill and compaction share a recount that scans messages once and materializes only totals."""

import pytest

from tests.builders import at, make_df, message, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.meter import ScanRowCounter
from tests.streams import Feed
from wordtide.plans.restarts import stream_table_upkeep
from wordtide.schemas import TOPIC_WORD_COUNTS_SCHEMA
from wordtide.sinks.batch_table import BatchTable
from wordtide.streaming import upkeep
from wordtide.streaming.drill import drop_middle_batch
from wordtide.streaming.word_count import WordCountJob


def test_maintenance_scans_log_once_without_materializing_payloads(
    spark, tmp_path, monkeypatch
):
    messages = [
        message(0, "a"),
        message(1, "a b"),
        message(2, "c"),
        message(3, "a", arrived=at(days=1)),
    ]
    scan_counter = ScanRowCounter(spark)
    materialized_columns = []
    original_within_spans = upkeep.within_spans
    original_materialize = upkeep.materialize

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(
        upkeep,
        "within_spans",
        lambda df, ledger_df: original_within_spans(
            scan_counter.watch(df, "payload"), ledger_df
        ),
    )
    monkeypatch.setattr(upkeep, "materialize", materialize_spy)
    totals_df = stream_table_upkeep(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert_rows_equal(totals_df, [("a", 2, 1), ("b", 1, 0), ("c", 1, 0)])
    assert scan_counter.n_rows == len(messages)
    assert "payload" not in materialized_columns


def test_shared_recount_handles_duplicates_and_blank_messages_but_rejects_mismatches(
    spark, tmp_path
):
    first_batch = [message(0, "a"), message(0, " a ", topic="u")]
    dropped_batch = [
        message(0, "a"),
        message(1, ""),
        message(1, ""),
        message(2, None),
        message(2, None),
        message(70, "b"),
    ]
    blank_batch = [message(3, None), message(4, "  ")]
    feed = (
        Feed(spark, tmp_path / "feed")
        .add(*first_batch)
        .add(*dropped_batch)
        .add(*blank_batch)
    )
    counts_table = BatchTable(spark, str(tmp_path / "counts"), TOPIC_WORD_COUNTS_SCHEMA)
    job = WordCountJob(
        spark, str(tmp_path / "state"), counts_table, record_reads=True
    ).drain(feed.stream)
    original_counts = collect_sorted_rows(counts_table.read())
    drop_middle_batch(counts_table)
    with pytest.raises(
        upkeep.RecountError, match="batch 2 read 2 rows, but 1 were found"
    ):
        upkeep.recount_batches(
            job, make_df(spark, first_batch + dropped_batch + blank_batch[1:])
        )

    null_join_key_rows = [
        message(None, "x"),
        message(0, "x", topic=None),
        message(0, "x", partition=None),
    ]
    messages_df = make_df(
        spark, first_batch + dropped_batch + blank_batch + null_join_key_rows
    )
    recounted = upkeep.recount_batches(job, messages_df)
    with pytest.raises(upkeep.RecountError, match="differ from a recount"):
        upkeep.compact_committed_batches(job, messages_df, recounted=recounted)
    backfilled_df = upkeep.backfill_missing_batches(
        job, messages_df, recounted=recounted
    )
    assert_rows_equal(
        backfilled_df, [(1, "t", "a", 1), (1, "t", "", 2), (1, "t", "b", 1)]
    )
    assert_rows_equal(counts_table.read(), original_counts)

    upkeep.compact_committed_batches(job, messages_df, recounted=recounted)
    expected_compacted = [
        ("t", "a", 2),
        ("t", "", 2),
        ("t", "b", 1),
        ("u", "", 1),
        ("u", "a", 1),
    ]
    assert_rows_equal(counts_table.read().drop("batch_id"), expected_compacted)
