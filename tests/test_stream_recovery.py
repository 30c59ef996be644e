"""Tests that streaming jobs produce correct results after restarts, crashes and batch replays."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START,
    at,
    get_parquet_mtimes,
    make_df,
    message,
    read_rows,
    word_counter,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.streams import Feed, make_crashing_job_type, run_until_caught_up
from wordtide.plans import jobs, streams
from wordtide.schemas import STORED_COUNTS_SCHEMA
from wordtide.sinks import versioned
from wordtide.sinks.sliced import SlicedTable
from wordtide.sources.tables import read_table
from wordtide.streaming.archive import MessageArchive
from wordtide.streaming.base import UnsafeStartError
from wordtide.streaming.dedup import DeduplicatedCounts
from wordtide.streaming.positions import OffsetCommitter
from wordtide.streaming.senders import KeySessions, LatestPerKeyCounts
from wordtide.streaming.totals import (
    HeavyHitters,
    NewWords,
    TopicLeaderboard,
    WordTotals,
)
from wordtide.streaming.windows import (
    EventMinuteCounts,
    SlidingWindowCounts,
    SpikeAlerts,
)

RESULT_CHECKS_BY_JOB = {
    DeduplicatedCounts: (
        lambda job: job.counts.totals(),
        streams.DEDUPLICATED_TOTALS_SQL,
    ),
    EventMinuteCounts: (lambda job: job.counts.read(), streams.EVENT_MINUTE_COUNTS_SQL),
    KeySessions: (lambda job: job.sessions(), streams.KEY_SESSIONS_SQL),
    LatestPerKeyCounts: (
        lambda job: job.counts.read(),
        streams.LATEST_PER_KEY_TOTALS_SQL,
    ),
    MessageArchive: (lambda job: job.inventory(), streams.ARCHIVE_INVENTORY_SQL),
    NewWords: (lambda job: job.new_words.read(), streams.NEW_WORDS_SQL),
    OffsetCommitter: (lambda job: job.positions.read(), jobs.READ_POSITIONS_SQL),
    SlidingWindowCounts: (lambda job: job.windows(), streams.SLIDING_COUNTS_SQL),
    SpikeAlerts: (lambda job: job.alerts(), streams.SPIKE_ALERTS_SQL),
    TopicLeaderboard: (lambda job: job.leaders.read(), streams.TOPIC_LEADERBOARD_SQL),
    WordTotals: (lambda job: job.totals.read(), streams.WORD_LIFETIMES_SQL),
}


def _assert_recovers_from_crash(job_type, spark, data_dir, folder):
    history_args = (
        [read_table(spark, data_dir, "stored_counts")]
        if job_type in (NewWords, SpikeAlerts)
        else []
    )
    rows = read_rows(data_dir, "topic_messages")
    feed = (
        Feed(spark, folder / "feed")
        .add(*rows[:900])
        .add(*rows[900:1000])
        .add()
        .add(*rows[1000:])
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job_type(job_type, batch_id=1)(
            spark, str(folder / "job"), *history_args
        ).drain(feed.stream)
    get_result, expected_sql = RESULT_CHECKS_BY_JOB[job_type]
    restarted_job = job_type(spark, str(folder / "job"), *history_args)
    n_input_rows = sum(
        progress.numInputRows
        for progress in run_until_caught_up(restarted_job, feed.stream)
    )
    assert n_input_rows <= len(
        rows[900:]
    ), "a batch was fetched from the source more than once"
    assert_matches_sql(get_result(restarted_job), expected_sql, data_dir)


@pytest.fixture(scope="module")
def crash_runs(spark, awkward_dir, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        # Exercise the merge-on-read path used by large tables.
        patch.setattr(versioned, "ALWAYS_REWRITE_BYTES", 0)
        return {
            job_type: pool.submit(
                _assert_recovers_from_crash,
                job_type,
                spark,
                awkward_dir,
                tmp_path_factory.mktemp("crash"),
            )
            for job_type in RESULT_CHECKS_BY_JOB
        }


@pytest.mark.parametrize("job_type", RESULT_CHECKS_BY_JOB)
def test_written_but_uncommitted_batch_is_counted_exactly_once(crash_runs, job_type):
    crash_runs[job_type].result()


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_start_fails_when_output_exists_without_checkpoint(spark, feed, folder):
    job = WordTotals(spark, folder)
    job.process(make_df(spark, [message(0, "a")]), 0)
    with pytest.raises(UnsafeStartError):
        job.drain(feed.stream)


def test_minute_counts_quarantine_invalid_event_times_and_apply_allowed_late_rows(
    spark, feed, folder
):
    feed.add(
        message(0, "a", ts=START), message(1, "b"), message(2, "c", ts=at(minutes=11))
    )
    feed.add(
        message(3, "z", arrived=at(days=1), ts=at(days=1)),
        message(4, "d", ts=at(minutes=-11)),
    )
    feed.add(message(5, "a", arrived=at(minutes=10), ts=START))
    job = EventMinuteCounts(spark, folder).drain(feed.stream)
    assert_rows_equal(job.counts.read(), [(START, "a", 2), (at(days=1), "z", 1)])
    assert_rows_equal(
        job.untimely.read().select("payload", "timing"),
        [("b", "undated"), ("c", "early"), ("d", "late")],
    )


def test_late_rows_retract_alert_without_affecting_other_windows(spark, feed, folder):
    job = SpikeAlerts(
        spark, folder, make_df(spark, [(0, START, "usual", 9)], STORED_COUNTS_SCHEMA)
    )
    job.drain(
        feed.add(
            message(0, "fire " * 10), message(1, "flood " * 10, arrived=at(hours=1))
        ).stream
    )
    assert_rows_equal(
        job.alerts(), [(START, "fire", 10, 10.0), (at(hours=1), "flood", 10, 10.0)]
    )
    job.drain(feed.add(message(2, "usual", arrived=at(minutes=14))).stream)
    assert_rows_equal(job.alerts(), [(at(hours=1), "flood", 10, 10.0)])


def test_known_words_are_fixed_at_first_start(spark, feed, folder):
    NewWords(spark, folder, make_df(spark, [("old",)], "word string")).drain(
        feed.add(message(0, "old new")).stream
    )
    updated_vocabulary_df = make_df(spark, [("old",), ("new",)], "word string")
    job = NewWords(spark, folder, updated_vocabulary_df).drain(
        feed.add(message(1, "new")).stream
    )
    assert_rows_equal(
        job.new_words.read().select("word", "total", "msg_offset"), [("new", 2, 0)]
    )


def test_batch_upserts_one_row_per_new_word_with_earliest_message(
    spark, folder, monkeypatch
):
    job = NewWords(spark, folder, make_df(spark, [("old",)], "word string"))
    upserted_rows = []
    monkeypatch.setattr(
        job.new_words,
        "upsert",
        lambda changes_df, _batch_id: upserted_rows.extend(
            collect_sorted_rows(changes_df)
        ),
    )
    tied_messages = [
        message(7, "new new", topic="u"),
        message(9, "old new"),
        message(8, "new", partition=1),
    ]
    job.process(
        make_df(spark, [message(0, "new old", arrived=at(seconds=1)), *tied_messages]),
        0,
    )
    assert upserted_rows == collect_sorted_rows(
        make_df(spark, [("new", 5, START, "t", 0, 9)], job.new_words.schema)
    )


def test_counts_reflect_latest_message_per_key_after_each_batch(spark, feed, folder):
    job = LatestPerKeyCounts(spark, folder)
    steps = [
        (
            [message(1, "a b", key="k"), message(2, "b", key="")],
            [("t", "a", 1), ("t", "b", 2)],
        ),
        ([message(9, None, key="k")], [("t", "b", 1)]),
        ([message(5, "revived", key="k"), message(2, "b", key="")], [("t", "b", 1)]),
    ]
    for batch, expected in steps:
        assert_rows_equal(job.drain(feed.add(*batch).stream).counts.read(), expected)


def test_leaderboard_includes_counts_from_before_word_entered_top_k(
    spark, feed, folder
):
    job = TopicLeaderboard(spark, folder, k=1)
    assert_rows_equal(
        job.drain(feed.add(message(0, "a a a b b")).stream).leaders.read(),
        [("t", 1, "a", 3)],
    )
    assert_rows_equal(
        job.drain(feed.add(message(1, "b b")).stream).leaders.read(), [("t", 1, "b", 4)]
    )


def test_archive_round_trips_messages_and_writes_no_empty_files(
    spark, awkward_dir, feed, folder
):
    rows = read_rows(awkward_dir, "topic_messages")
    job = MessageArchive(spark, folder).drain(feed.add(*rows).add(*rows).stream)
    assert_rows_equal(job.messages().drop("arrival_date"), set(rows))
    assert_rows_equal(
        job.messages("Chat").drop("arrival_date"),
        {row for row in rows if row.topic == "Chat"},
    )
    files = get_parquet_mtimes(job.archive.path)
    assert all(
        pq.read_metadata(path).num_rows and path.parent.name == "batch=0"
        for path in files
    )
    assert len({path.parent for path in files}) == len(
        {(row.topic, row.arrived_at.date()) for row in rows}
    )


def test_archive_has_no_duplicates_after_crash_between_data_and_index_writes(
    spark, feed, folder, monkeypatch
):
    def failing_write(*_):
        raise OSError("power cut")

    rows = [message(offset, "a") for offset in (63, 64, 65)]
    MessageArchive(spark, folder).drain(feed.add(rows[0]).stream)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SlicedTable, "write", failing_write)
        MessageArchive(spark, folder).drain(feed.add(*rows[:2]).stream)
    job = MessageArchive(spark, folder).drain(feed.add(*rows).stream)
    assert_rows_equal(job.messages().drop("arrival_date"), rows)


def test_fixed_size_summary_detects_emerging_heavy_hitter_after_crash(
    spark, feed, folder
):
    payloads = [
        " ".join(f"w{batch_id}x{i}" for i in range(300))
        + " late" * n_late
        + " steady" * 70
        for batch_id, n_late in enumerate([1, 1, 150])
    ]
    for offset, payload in enumerate(payloads):
        feed.add(message(offset, payload))
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job_type(HeavyHitters, batch_id=0)(
            spark, folder, share=0.1
        ).drain(feed.stream)
    job = HeavyHitters(spark, folder, share=0.1)
    assert [
        progress.numInputRows for progress in run_until_caught_up(job, feed.stream)
    ] == [1, 1]
    exact_counts = word_counter(payloads)
    heavy_hitters = collect_sorted_rows(job.heavy_words())
    assert [(word, n_words) for word, _, n_words in heavy_hitters] == [
        ("late", exact_counts.total()),
        ("steady", exact_counts.total()),
    ]
    assert all(
        0 < exact_counts[word] - estimate <= exact_counts.total() / 80
        for word, estimate, _ in heavy_hitters
    )
    assert job.summary.read().count() == 81
