"""Tests that the read cost of a small batch with one very late row does not grow with history size."""

import json

import pytest

from tests.builders import at, make_df, message
from tests.streams import Feed, run_until_caught_up
from wordtide.schemas import STORED_COUNTS_SCHEMA
from wordtide.sinks.sliced import SlicedTable
from wordtide.streaming.archive import MessageArchive
from wordtide.streaming.dedup import DeduplicatedCounts
from wordtide.streaming.dumps import OFFSET_BUCKET_BITS, DumpIngest
from wordtide.streaming.senders import LatestPerKeyCounts
from wordtide.streaming.windows import SpikeAlerts


def make_batch(spark, job, steps):
    """Build a batch with one message per step, where a step is one hour (one offset bucket for ``DumpIngest``)."""
    if isinstance(job, DumpIngest):
        lines = [
            json.dumps(
                {
                    "topic": "t",
                    "partition_id": 0,
                    "msg_offset": step << OFFSET_BUCKET_BITS,
                }
            )
            for step in steps
        ]
        return make_df(
            spark,
            [("file", line) for line in lines],
            "file_name string, raw_line string",
        )
    return job.prepare(
        make_df(
            spark,
            [
                message(step, "a", arrived=at(hours=step), ts=at(hours=step))
                for step in steps
            ],
        )
    )


@pytest.mark.parametrize(
    "job_type", [MessageArchive, DeduplicatedCounts, DumpIngest, SpikeAlerts]
)
def test_batch_reads_only_affected_partitions(spark, tmp_path, monkeypatch, job_type):
    history = (
        [make_df(spark, [], STORED_COUNTS_SCHEMA)] if job_type is SpikeAlerts else []
    )
    job = job_type(spark, str(tmp_path / "job"), *history)
    job.process(make_batch(spark, job, range(30)), 0)
    scanned_files = set()
    original_read_slices = SlicedTable.read_slices

    def spy_read_slices(table, *args):
        df = original_read_slices(table, *args)
        scanned_files.update(path for path in df.inputFiles() if "batch_id=0" in path)
        return df

    monkeypatch.setattr(SlicedTable, "read_slices", spy_read_slices)
    monkeypatch.setattr(
        SlicedTable, "read", lambda _table: pytest.fail("the whole history was read")
    )
    job.process(make_batch(spark, job, [0, 29, 30]), 1)
    assert len(scanned_files) == 2


def test_batch_updates_state_only_for_its_own_keys(spark, tmp_path):
    feed = Feed(spark, tmp_path / "feed").add(
        *(message(offset, "a", key=f"k{offset}") for offset in range(200))
    )
    feed.add(*(message(offset, "b", key="k0") for offset in range(200, 400)))
    batch_progress = run_until_caught_up(
        LatestPerKeyCounts(spark, str(tmp_path / "job")), feed.stream
    )
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in batch_progress
    ] == [200, 1]
