"""Tests that latest-per-key counts avoid per-key function calls and recover from a crash between two table writes."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import message
from tests.compare import assert_rows_equal
from tests.streams import Feed, run_until_caught_up
from wordtide.streaming.senders import LatestPerKeyCounts


def test_latest_message_state_uses_built_in_aggregation(spark, tmp_path):
    feed = Feed(spark, tmp_path / "feed").add(
        message(1, "new", key="k"), message(0, "old", key="k")
    )
    job = LatestPerKeyCounts(spark, str(tmp_path / "job"))
    (progress,) = run_until_caught_up(job, feed.stream)
    assert [operator.operatorName for operator in progress.stateOperators] == [
        "stateStoreSave"
    ]
    assert_rows_equal(job.counts.read(), [("t", "new", 1)])


def test_crash_after_counts_upsert_does_not_apply_retractions_twice(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path / "feed").add(
        message(0, "a b", key="k"), message(1, "a", key="other")
    )
    feed.add(message(2, "c", key="k")).add(
        message(3, "d", key="k"), message(1, "a", key="other")
    )
    job = LatestPerKeyCounts(spark, str(tmp_path / "job"))
    original_upsert = job.counts.upsert

    def upsert_then_crash(changes, batch_id):
        original_upsert(changes, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    monkeypatch.setattr(job.counts, "upsert", upsert_then_crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(feed.stream)
    restarted = LatestPerKeyCounts(spark, str(tmp_path / "job")).drain(feed.stream)
    assert_rows_equal(restarted.counts.read(), [("t", "a", 1), ("t", "d", 1)])
