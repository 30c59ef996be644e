"""Tests that archive pruning scans offsets once and skips fully pruned and unchanged partitions when rewriting."""

import pytest

from tests.builders import (
    START,
    at,
    get_parquet_mtimes,
    make_df,
    make_ledger_range,
    message,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.meter import ScanRowCounter
from wordtide.folder import Folder
from wordtide.operators.offsets import build_offset_bitmaps
from wordtide.plans.upkeep import archive_pruning
from wordtide.schemas import LEDGER_SCHEMA, STORED_COUNTS_SCHEMA
from wordtide.streaming.archive import ARCHIVED_MESSAGES_SCHEMA, MessageArchive


def test_pruning_scans_full_archive_once_for_recount_and_once_for_offsets(
    spark, tmp_path, monkeypatch
):
    fully_pruned = [message(offset, "a", "emptied") for offset in range(5)]
    partially_pruned = [message(0, "a", "thinned"), message(1, "b", "thinned")]
    unchanged = [message(offset, "c", "untouched") for offset in range(3)]
    all_messages = fully_pruned + partially_pruned + unchanged
    retained = partially_pruned[1:] + unchanged
    ledger = [
        make_ledger_range(1, 0, 5, "emptied"),
        make_ledger_range(1, 0, 1, "thinned"),
    ]
    data_dir = write_tables(
        tmp_path, offset_ledger=ledger, stored_counts=[(1, START, "a", 6)]
    )
    scan_counter = ScanRowCounter(spark)
    original_read = Folder.read

    def archive_in_one_batch(archive, _data_dir):
        archive.process(make_df(spark, all_messages), 0)
        return archive

    def read_and_count(folder, schema):
        return (
            scan_counter.watch(original_read(folder, schema), "ts")
            if schema == ARCHIVED_MESSAGES_SCHEMA
            else original_read(folder, schema)
        )

    monkeypatch.setattr(MessageArchive, "drain_log", archive_in_one_batch)
    monkeypatch.setattr(Folder, "read", read_and_count)
    assert_rows_equal(
        archive_pruning(spark, data_dir),
        [(*row[:3], row.payload, "uncounted") for row in retained],
    )
    assert scan_counter.n_rows == 2 * len(all_messages) + len(partially_pruned) + len(
        retained
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_pruning_returns_exactly_the_retained_offsets_for_edge_case_rows(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    prunable = [message(0, "a"), message(0, "a"), message(0, "other"), message(1, None)]
    retained = [
        message(2, "b", arrived=None),
        message(3, None),
        message(3, "c"),
        message(3, "c", arrived=at(days=1)),
    ]
    retained += [
        message(0, "d", topic=None),
        message(0, "e", partition=None),
        message(63, ""),
    ]
    ledger = make_df(spark, [make_ledger_range(1, 0, 3)] * 2, LEDGER_SCHEMA)
    stored_counts = make_df(
        spark,
        [(1, START, word, 1) for word in ("a", "other", "b")],
        STORED_COUNTS_SCHEMA,
    )
    archive = MessageArchive(spark, str(tmp_path / "job"))
    archive.process(make_df(spark, prunable + retained), 0)
    retained_bitmaps = archive.prune(ledger, stored_counts)
    assert_rows_equal(archive.messages().drop("arrival_date"), retained)
    assert_rows_equal(
        retained_bitmaps, collect_sorted_rows(build_offset_bitmaps(archive.messages()))
    )

    mtimes_before = get_parquet_mtimes(archive.archive.path)
    assert_rows_equal(
        archive.prune(ledger, stored_counts), collect_sorted_rows(retained_bitmaps)
    )
    assert get_parquet_mtimes(archive.archive.path) == mtimes_before
