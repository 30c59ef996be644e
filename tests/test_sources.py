"""Tests for replay sources, table scans and working directories."""

import os
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df, message, read_rows
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.streams import Feed
from wordtide import workspace
from wordtide.folder import Folder
from wordtide.operators.positions import build_position_lookup
from wordtide.plans import counts, offsets
from wordtide.schemas import MESSAGES_SCHEMA, POSITIONS_SCHEMA
from wordtide.session import overridden
from wordtide.sources import files, replay
from wordtide.sources.tables import replay_table
from wordtide.streaming.totals import WordTotals


def collect_batches(stream, checkpoint_dir):
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return batches


@given(
    n_files=st.integers(1, 100_000),
    file_bytes=st.integers(1, 4 << 30),
    min_batches=st.integers(1, 50),
)
def test_files_per_batch_respects_byte_limit_and_min_batches(
    n_files, file_bytes, min_batches
):
    files_per_batch = replay.compute_files_per_batch(
        n_files, n_files * file_bytes, min_batches
    )
    assert 0 <= (files_per_batch - 1) * file_bytes <= files.MAX_BYTES_PER_BATCH
    assert ceil(n_files / files_per_batch) >= min(min_batches, n_files)


def test_single_file_is_fully_replayed_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    stream = replay_table(
        spark, awkward_dir, "topic_messages", Folder(spark, f"{tmp_path}/spool")
    )
    batches = collect_batches(stream, tmp_path / "checkpoint")
    assert len(batches) >= replay.MIN_BATCHES and all(batches)
    assert_rows_equal(
        make_df(spark, read_rows(awkward_dir, "topic_messages")),
        [row for batch in batches for row in batch],
    )


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path):
    feed = Feed(spark, tmp_path / "log")
    spool_dir = Folder(spark, f"{tmp_path}/spool")
    for offset in range(6):
        feed.add(message(offset, "a"))
    stream = replay.replay_parquet(spark, str(feed.folder), MESSAGES_SCHEMA, spool_dir)
    assert list(map(len, collect_batches(stream, tmp_path / "checkpoint"))) == [2, 2, 2]
    assert len(list(feed.folder.iterdir())) == 6 and not spool_dir.exists()


@pytest.mark.parametrize("n_files", [1, 3])
def test_drain_log_is_idempotent(spark, tmp_path, n_files):
    feed = Feed(spark, tmp_path / "topic_messages.parquet")
    for _ in range(n_files):
        feed.add(*[message(0, "a")] * (3 // n_files))
    for _ in range(2):
        job = WordTotals(spark, f"{tmp_path}/job").drain_log(str(tmp_path))
        assert_rows_equal(job.totals.read().select("word", "total"), [("a", 3)])


def test_captured_log_seeks_to_start_offset_and_respects_max_batch_size(
    spark, tmp_path
):
    source = replay.CapturedLogSource(
        make_df(spark, [message(offset, "a") for offset in range(30)]),
        max_messages_per_batch=4,
    )
    start_positions = build_position_lookup(
        make_df(spark, [("t", 0, 11)], POSITIONS_SCHEMA)
    )
    batches = collect_batches(
        source.open(start_positions, Folder(spark, f"{tmp_path}/checkpoint")),
        tmp_path / "checkpoint",
    )
    assert max(map(len, batches)) <= 4
    assert sorted(row[2] for batch in batches for row in batch) == list(range(11, 30))


def test_stream_lines_reads_new_file_with_old_mtime(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = files.stream_lines(spark, str(landing_dir)).select("raw_line")
    (landing_dir / "new.txt").write_text("new")
    assert collect_batches(stream, tmp_path / "checkpoint") == [[("new",)]]
    (landing_dir / "restored.txt").write_text("restored")
    os.utime(landing_dir / "restored.txt", (1e9, 1e9))
    assert collect_batches(stream, tmp_path / "checkpoint") == [[("restored",)]]


def test_scans_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(counts.top_words(spark, small_dir))
    assert "ReadSchema: struct<payload:string>" in plan and plan.count("Exchange") == 1
    assert "payload" not in get_physical_plan(offsets.rewind_offsets(spark, small_dir))


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    with overridden(session, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
        materialized_df = workspace.materialize(session.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_work_dir_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.wordtide.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.make_work_dir_path(spark, "anything")
