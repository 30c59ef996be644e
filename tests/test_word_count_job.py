"""Tests for WordCountJob batch output and recovery after a shutdown, crash or checkpoint loss."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.builders import (
    START,
    get_parquet_mtimes,
    make_df,
    make_ledger_range,
    message,
)
from tests.compare import assert_rows_equal
from tests.streams import Feed, make_crashing_job_type, run_until_caught_up
from wordtide.schemas import (
    BROKER_POLLS_SCHEMA,
    LEDGER_SCHEMA,
    POSITIONS_SCHEMA,
    STORED_COUNTS_SCHEMA,
    TOPIC_WORD_COUNTS_SCHEMA,
    WORD_COUNTS_SCHEMA,
)
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.sinks.counts import PlainCountsTable
from wordtide.sinks.ledger import Ledger
from wordtide.streaming import word_count
from wordtide.streaming.base import UnsafeStartError
from wordtide.streaming.drill import crash_before_commit
from wordtide.streaming.word_count import WordCountJob
from wordtide.workspace import make_unique_name


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs sharing the counts and ledger tables. Change ``state_dir`` to simulate checkpoint loss."""

    def build_job(state_dir="state", schema=WORD_COUNTS_SCHEMA, **options):
        counts_table = BatchTable(spark, str(tmp_path / "counts"), schema)
        ledger = Ledger(spark, str(tmp_path / "ledger"))
        return WordCountJob(
            spark, str(tmp_path / state_dir), counts_table, ledger, **options
        )

    return build_job


def read_offset_ranges(job):
    return job.ledger.read().select(
        "batch_id", "partition_id", "from_offset", "until_offset"
    )


def test_batches_append_counts_and_batches_without_words_only_advance_offsets(
    spark, feed, tmp_path
):
    feed.add(message(0, "a b a"), message(7, "", partition=1)).add(
        message(1, "  "), message(2, None)
    )
    feed.add().add(message(3, "a"), message(3, "a"))
    database = create_database(
        spark, make_unique_name("test"), str(tmp_path / "database")
    )
    counts_table = CatalogBatchTable(spark, database, "counts", WORD_COUNTS_SCHEMA)
    job = WordCountJob(spark, str(tmp_path / "state"), counts_table).drain(feed.stream)

    stored_counts_df = spark.sql(f"SELECT batch_id, word, count FROM {database}.counts")
    assert_rows_equal(
        stored_counts_df, [(0, "", 1), (0, "a", 2), (0, "b", 1), (3, "a", 2)]
    )
    idle_ranges = [(1, 1, 8, 8), (2, 0, 3, 3), (2, 1, 8, 8), (3, 1, 8, 8)]
    assert_rows_equal(
        read_offset_ranges(job),
        [(0, 0, 0, 1), (0, 1, 7, 8), (1, 0, 1, 3), (3, 0, 3, 4), *idle_ranges],
    )
    assert_rows_equal(
        job.ledger.read().select(col("batch_ts") <= col("committed_at")).distinct(),
        [(True,)],
    )
    assert sorted(path.name for path in (tmp_path / "database/counts").iterdir()) == [
        "batch_id=0",
        "batch_id=3",
    ]


def test_batch_writes_at_most_ten_files_and_prints_top_ten_counts(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed = Feed(session, tmp_path / "feed").add(
        *(message(offset, f"w{offset} w499") for offset in range(500))
    )
    counts_table = BatchTable(session, str(tmp_path / "counts"), WORD_COUNTS_SCHEMA)
    WordCountJob(session, str(tmp_path / "state"), counts_table).drain(feed.stream)

    assert len(get_parquet_mtimes(tmp_path / "counts")) == 10
    header, *count_lines = [
        line.strip() for line in capsys.readouterr().out.splitlines()
    ]
    assert (header, count_lines[0], len(count_lines)) == ("batch 0", "501 'w499'", 10)


def test_batch_is_read_once_and_reports_size_metrics(feed, new_job):
    (progress,) = run_until_caught_up(
        new_job(), feed.add(message(0, "a b"), message(1, None), message(2, " ")).stream
    )
    assert progress.numInputRows == 3
    assert progress.observedMetrics["batch"].asDict() == {
        "n_messages": 3,
        "n_payloads": 2,
    }


def test_appends_to_existing_two_column_table_without_duplicating_committed_batch(
    spark, feed, tmp_path
):
    database = create_database(
        spark, make_unique_name("test"), str(tmp_path / "database")
    )
    spark.sql(f"CREATE TABLE {database}.old USING orc AS SELECT 'a' AS term, 5 AS n")
    job_args = (
        spark,
        str(tmp_path / "state"),
        PlainCountsTable(spark, database, "old"),
    )
    feed.add(message(0, "a")).add(message(1, "a b")).add(message(2, "b"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_crashing_job_type(WordCountJob, batch_id=1)(*job_args).drain(feed.stream)
    assert_rows_equal(
        WordCountJob(*job_args).drain(feed.stream).totals(), [("a", 7), ("b", 2)]
    )


def test_count_overflow_fails_batch_without_committing_offsets(
    feed, new_job, monkeypatch
):
    original_tallied_words = word_count.tallied_words
    monkeypatch.setattr(
        word_count,
        "tallied_words",
        lambda df: original_tallied_words(df).withColumn(
            "total", col("total") * (1 << 31)
        ),
    )
    job = new_job()
    with pytest.raises(StreamingQueryException, match="does not fit 32 bits"):
        job.drain(feed.add(message(0, "a")).stream)
    assert list(Path(job.counts.folder.path).iterdir()) == []
    assert_rows_equal(read_offset_ranges(job), [])


def test_crash_between_counts_write_and_offset_commit_does_not_double_count(
    feed, new_job
):
    feed.add(message(0, "a")).add(message(1, "a b")).add(message(2, "b"))
    crashed_job = new_job()
    assert crash_before_commit(crashed_job, feed.stream, batch_id=1)
    assert (crashed_job.counts.last_batch_id(), crashed_job.ledger.last_batch_id()) == (
        1,
        0,
    )

    with pytest.raises(UnsafeStartError, match="holds batch 1"):
        new_job("lost").drain(feed.stream)

    restarted_job = new_job().drain(feed.stream)
    assert_rows_equal(restarted_job.totals(), [("a", 2), ("b", 2)])
    assert_rows_equal(
        read_offset_ranges(restarted_job), [(0, 0, 0, 1), (1, 0, 1, 2), (2, 0, 2, 3)]
    )


def test_start_fails_when_table_has_batches_without_saved_state(spark, feed, new_job):
    job = new_job()
    job.counts.add_batches(make_df(spark, [(0, "a", 1)], WORD_COUNTS_SCHEMA))
    with pytest.raises(UnsafeStartError):
        job.drain(feed.add(message(0, "b")).stream)
    assert_rows_equal(job.totals(), [("a", 1)])


def test_initial_positions_apply_only_without_committed_offsets(spark, feed, new_job):
    initial_positions_df = make_df(spark, [("t", 0, 5), ("t", 1, 5)], POSITIONS_SCHEMA)
    feed.add(message(4, "backlog"), message(5, "one"), message(0, "new", partition=2))
    assert_rows_equal(
        new_job(initial_positions=initial_positions_df).drain(feed.stream).totals(),
        [("new", 1), ("one", 1)],
    )

    ignored_positions_df = make_df(
        spark, [("t", 0, 100), ("t", 1, 100)], POSITIONS_SCHEMA
    )
    feed.add(
        message(6, "two"),
        message(4, "backlog", partition=1),
        message(5, "woken", partition=1),
    )
    resumed_job = new_job("lost", initial_positions=ignored_positions_df).drain(
        feed.stream
    )
    assert_rows_equal(
        resumed_job.totals(), [("new", 1), ("one", 1), ("two", 1), ("woken", 1)]
    )


def test_trust_ledger_appends_to_existing_tables_and_recovers_from_crash(
    spark, feed, new_job, tmp_path
):
    def build_successor_job(state_dir="state"):
        return new_job(state_dir, STORED_COUNTS_SCHEMA, trust_ledger=True)

    job = build_successor_job()
    job.counts.add_batches(
        make_df(spark, [(50, START, "old", 3)], STORED_COUNTS_SCHEMA)
    )
    job.ledger.add_batches(
        make_df(spark, [make_ledger_range(40, 0, 10)], LEDGER_SCHEMA)
    )
    original_mtimes = get_parquet_mtimes(tmp_path / "counts")
    feed.add(message(9, "read"), message(30, "far")).add(message(10, "straggler")).add(
        message(31, "last")
    )
    assert crash_before_commit(job, feed.stream, batch_id=52)
    job = build_successor_job().drain(feed.stream)

    expected = [(50, "old", 3), (51, "far", 1), (52, "straggler", 1), (53, "last", 1)]
    assert_rows_equal(job.counts.read().drop("batch_ts"), expected)
    assert_rows_equal(
        read_offset_ranges(job),
        [(40, 0, 0, 10), (51, 0, 30, 31), (52, 0, 10, 11), (53, 0, 31, 32)],
    )
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path / "counts").items()

    mtimes_before_restart = get_parquet_mtimes(
        tmp_path / "counts"
    ) | get_parquet_mtimes(tmp_path / "ledger")
    build_successor_job().drain(feed.stream)
    assert (
        get_parquet_mtimes(tmp_path / "counts")
        | get_parquet_mtimes(tmp_path / "ledger")
        == mtimes_before_restart
    )
    restarted_job = build_successor_job("lost").drain(feed.stream)
    assert (
        get_parquet_mtimes(tmp_path / "counts").items() <= mtimes_before_restart.items()
    )
    assert_rows_equal(
        read_offset_ranges(restarted_job).filter("batch_id > 53"),
        [(batch_id, 0, 32, 32) for batch_id in (54, 55, 56)],
    )


def test_trust_ledger_preserves_idle_partition_offset_after_checkpoint_loss(
    spark, feed, new_job
):
    job = new_job(
        initial_positions=make_df(spark, [("t", 0, 5), ("t", 1, 5)], POSITIONS_SCHEMA),
        trust_ledger=True,
    )
    job.counts.add_batches(make_df(spark, [(50, "old", 1)], WORD_COUNTS_SCHEMA))
    job.drain(feed.add(message(5, "one")).stream)
    resumed_job = new_job("lost").drain(
        feed.add(
            message(4, "read", partition=1), message(5, "woken", partition=1)
        ).stream
    )
    assert_rows_equal(resumed_job.totals(), [("old", 1), ("one", 1), ("woken", 1)])


def test_recover_resets_out_of_range_offsets_and_logs_all_positions(
    spark, feed, new_job, caplog
):
    job = new_job(topics=["t", "new"])
    job.ledger.add_batches(
        make_df(
            spark,
            [
                make_ledger_range(7, 0, 50, partition=partition_id)
                for partition_id in range(3)
            ],
            LEDGER_SCHEMA,
        )
    )
    broker_polls_df = make_df(
        spark,
        [("t", 0, START, 0, 50), ("t", 1, START, 60, 90), ("t", 2, START, 0, 3)],
        BROKER_POLLS_SCHEMA,
    )
    with caplog.at_level(logging.INFO, logger="wordtide"):
        job.recover(broker_polls_df)
    logged_args = {record.args for record in caplog.records}
    assert {
        ("t", 1, 50, 60, 10),
        ("t", 2, 50, 0, 0),
        ("t", 0, 50),
        (8, "t", 2, 0, 0),
        ("new",),
    } <= logged_args

    feed.add(
        message(49, "read"),
        message(59, "expired", partition=1),
        message(1, "anew", partition=2),
    )
    assert_rows_equal(new_job("lost").drain(feed.stream).totals(), [("anew", 1)])


def test_resubscribed_topic_resumes_from_committed_offset(feed, new_job, capsys):
    for offset, topics in enumerate([["t", "u"], ["t"], ["t", "u"]]):
        feed.add(
            message(offset, "a"),
            message(offset, "a", topic="u"),
            message(offset, "a", topic="other"),
        )
        job = new_job(schema=TOPIC_WORD_COUNTS_SCHEMA, topics=topics).drain(feed.stream)
    assert_rows_equal(job.totals(), [("t", "a", 3), ("u", "a", 3)])
    assert "1 'a' in 'u'" in capsys.readouterr().out


def test_topic_without_saved_offset_is_logged_once_when_first_seen(
    spark, feed, new_job, caplog
):
    feed.add(message(5, "a")).add(message(0, "b", topic="late")).add(
        message(1, "c", topic="late")
    )
    with caplog.at_level(logging.WARNING, logger="wordtide"):
        new_job(
            initial_positions=make_df(spark, [("t", 0, 5)], POSITIONS_SCHEMA)
        ).drain(feed.stream)
    assert [
        record.args for record in caplog.records if record.name == word_count.__name__
    ] == [("late",)]
