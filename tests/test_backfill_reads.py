"""Tests that a backfill reuses batch metadata instead of rescanning the counts table or the ledger."""

from tests.builders import START, at, make_df, make_ledger_range, message, write_tables
from tests.compare import assert_rows_equal
from tests.meter import ScanRowCounter
from wordtide.operators.coverage import replay_ranges
from wordtide.plans.upkeep import archive_backfill
from wordtide.schemas import LEDGER_SCHEMA
from wordtide.sinks.batch_table import BatchTable


def test_backfill_flags_rebuilt_batches_without_scanning_repaired_table(
    spark, tmp_path, monkeypatch
):
    messages = [
        message(0, "a"),
        message(1, "b b"),
        message(1, "b b"),
        message(2, None),
        message(1, "x", partition=None),
    ]
    stored_counts = [
        (1, START, "a", 1),
        (1, at(minutes=1), "a", 1),
        (1, None, None, None),
        (None, START, "a", 5),
    ]
    missing_range = make_ledger_range(2, 1, 3)
    no_words_range = make_ledger_range(3, 2, 3)
    null_ts_range = make_ledger_range(4, 0, 1, cut=None)
    ledger = [
        make_ledger_range(1, 0, 1),
        missing_range,
        missing_range,
        no_words_range,
        null_ts_range,
        make_ledger_range(None, 0, 2),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=messages,
        stored_counts=stored_counts,
        offset_ledger=ledger,
    )
    scan_counter = ScanRowCounter(spark)
    original_read = BatchTable.read
    monkeypatch.setattr(
        BatchTable,
        "read",
        lambda table: scan_counter.watch(original_read(table), "word_count"),
    )
    repaired_df = archive_backfill(spark, data_dir)
    n_scanned_during_backfill = scan_counter.n_rows
    retained_rows = [
        (1, "a", START, 2, False),
        (1, None, None, None, False),
        (None, "a", START, 5, False),
    ]
    assert_rows_equal(
        repaired_df, [*retained_rows, (2, "b", START, 2, True), (4, "a", None, 1, True)]
    )
    assert n_scanned_during_backfill <= len(stored_counts)


def test_replay_planning_scans_ledger_once(spark):
    large_offset, min_long = 1 << 50, -(1 << 63)
    ranges = [
        make_ledger_range(1, 0, 1),
        make_ledger_range(2, 1, large_offset + 1),
        make_ledger_range(3, 1, 1),
        make_ledger_range(4, 0, None),
    ]
    ranges += [make_ledger_range(5, 0, min_long), make_ledger_range(6, None, min_long)]
    scan_counter = ScanRowCounter(spark)
    ledger_df = scan_counter.watch(make_df(spark, ranges, LEDGER_SCHEMA), "batch_ts")
    replayed_df = replay_ranges(
        make_df(spark, [message(0, "a"), message(large_offset, "b")]), ledger_df
    )
    n_scanned_during_planning = scan_counter.n_rows
    assert_rows_equal(replayed_df.select("batch_id", "payload"), [(1, "a"), (2, "b")])
    assert n_scanned_during_planning == len(ranges)
