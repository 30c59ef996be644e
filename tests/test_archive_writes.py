"""Tests that the archive compares only potential duplicates and that pruning writes retained rows only once."""

import pytest

from tests.builders import START, make_df, make_ledger_range, message
from tests.compare import assert_rows_equal
from wordtide.folder import Folder
from wordtide.schemas import LEDGER_SCHEMA, STORED_COUNTS_SCHEMA
from wordtide.streaming.archive import MessageArchive

MESSAGES_TO_DELETE = [message(0, "counted", topic) for topic in "tuv"]
MESSAGES_TO_RETAIN = [message(1, "pending", topic) for topic in "tu"]


@pytest.fixture
def archive(spark, tmp_path):
    return MessageArchive(spark, str(tmp_path / "job"))


def prune(archive):
    ledger_df = make_df(
        archive.spark,
        [make_ledger_range(1, 0, 1, row.topic) for row in MESSAGES_TO_DELETE],
        LEDGER_SCHEMA,
    )
    archive.prune(
        ledger_df,
        make_df(
            archive.spark,
            [(1, START, "counted", len(MESSAGES_TO_DELETE))],
            STORED_COUNTS_SCHEMA,
        ),
    )


def test_duplicate_messages_are_archived_once(spark, archive):
    copies_by_offset = {
        0: 1,
        1: 2,
        64: 3,
        65: 1,
        128: 4,
        129: 2,
        191: 3,
        255: 2,
        256: 1,
    }
    archive.process(
        make_df(
            spark,
            [
                message(offset, "a")
                for offset, n in copies_by_offset.items()
                for _ in range(n)
            ],
        ),
        0,
    )
    assert_rows_equal(
        archive.messages().drop("arrival_date"),
        [message(offset, "a") for offset in copies_by_offset],
    )


def test_prune_writes_retained_rows_once_when_move_is_interrupted(
    spark, archive, monkeypatch
):
    archive.process(make_df(spark, MESSAGES_TO_DELETE + MESSAGES_TO_RETAIN), 0)
    original_write = Folder.write
    original_rename = Folder.rename
    written_columns = []

    def spy_write(folder, df, *columns, **options):
        written_columns.extend(df.columns)
        original_write(folder, df, *columns, **options)

    def rename_then_fail(folder, target):
        original_rename(folder, target)
        if target.path.startswith(archive.archive.path):
            raise OSError("power cut")

    monkeypatch.setattr(Folder, "write", spy_write)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "rename", rename_then_fail)
        prune(archive)
    assert_rows_equal(
        MessageArchive(spark, archive.folder.path).messages().drop("arrival_date"),
        MESSAGES_TO_RETAIN,
    )
    assert written_columns.count("payload") == 1
