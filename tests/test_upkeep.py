"""Tests that backfill, compaction, pruning and export do not lose or duplicate data, even if retried or interrupted."""

import csv
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.builders import (
    START,
    at,
    get_parquet_mtimes,
    make_df,
    make_ledger_range,
    message,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.streams import Feed
from wordtide import folder
from wordtide.operators.history import word_totals
from wordtide.schemas import (
    LEDGER_SCHEMA,
    MESSAGES_SCHEMA,
    STORED_COUNTS_SCHEMA,
    WORD_COUNTS_SCHEMA,
)
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.export import export_daily_totals, read_export
from wordtide.sinks.staging import StagingArea
from wordtide.streaming.archive import MessageArchive
from wordtide.streaming.drill import drop_middle_batch
from wordtide.streaming.upkeep import (
    RecountError,
    compact_committed_batches,
    backfill_missing_batches,
)
from wordtide.streaming.word_count import WordCountJob


@pytest.fixture
def feed(spark, tmp_path):
    """Return a three-batch feed with overlapping offset ranges. Batch 1 duplicates one of its own rows and one from batch 0."""
    feed = Feed(spark, tmp_path / "feed").add(message(0, "a"), message(5, "b"))
    return feed.add(
        message(1, "c"), message(1, "c"), message(5, "b"), message(70, "d")
    ).add(message(3, "a"))


@pytest.fixture
def new_job(spark, tmp_path):
    def build_job(record_reads=True, **options):
        counts_table = BatchTable(spark, str(tmp_path / "counts"), WORD_COUNTS_SCHEMA)
        return WordCountJob(
            spark,
            str(tmp_path / "state"),
            counts_table,
            record_reads=record_reads,
            **options,
        )

    return build_job


def inject_crash_after_retire(patch):
    original_retire = StagingArea.retire

    def retire_and_crash(staging, target_dir):
        original_retire(staging, target_dir)
        raise OSError("power cut")

    patch.setattr(StagingArea, "retire", retire_and_crash)


def test_job_restarts_after_backfill_validation_and_compaction(
    spark, feed, new_job, monkeypatch
):
    job, messages_df = new_job().drain(feed.stream), spark.read.schema(
        MESSAGES_SCHEMA
    ).parquet(str(feed.folder))
    original_counts = collect_sorted_rows(job.counts.read())
    drop_middle_batch(job.counts)
    with pytest.raises(RecountError, match="differ from a recount"):
        compact_committed_batches(job, messages_df)
    assert_rows_equal(
        backfill_missing_batches(job, messages_df),
        [(1, "b", 1), (1, "c", 2), (1, "d", 1)],
    )
    assert_rows_equal(job.counts.read(), original_counts)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_crash_after_retire(patch)
        compact_committed_batches(job, messages_df)
    assert_rows_equal(backfill_missing_batches(new_job(), messages_df), [])
    compact_committed_batches(new_job(), messages_df)
    assert [
        len(get_parquet_mtimes(table.folder.path))
        for table in (job.counts, job.ledger, job.reads)
    ] == [1, 1, 0]

    job = new_job().drain(feed.add(message(71, "a")).stream)
    assert_rows_equal(
        job.counts.read(),
        [(2, "a", 2), (2, "b", 2), (2, "c", 2), (2, "d", 1), (3, "a", 1)],
    )
    assert_rows_equal(job.ledger.positions(), [("t", 0, 72)])
    assert_rows_equal(
        word_totals(job.stored_counts())
        .filter("first_ts < last_ts")
        .select("word", "total"),
        [("a", 3)],
    )


def test_backfill_rejects_batch_with_ambiguous_offset_range(spark, feed, new_job):
    job = new_job(record_reads=False).drain(
        feed.add(message(4, "e")).add(message(80, "f")).stream
    )
    (job.counts.folder / "batch=1").discard()
    (job.counts.folder / "batch=4").discard()
    messages_df = spark.read.schema(MESSAGES_SCHEMA).parquet(str(feed.folder))
    with pytest.raises(RecountError, match="batch 1 read 4 rows, but 5 were found"):
        backfill_missing_batches(job, messages_df)
    assert_rows_equal(
        backfill_missing_batches(job, messages_df, among=col("batch_id") == 4),
        [(4, "f", 1)],
    )


def test_compaction_splits_total_exceeding_int32_across_rows(spark, new_job):
    job = new_job(trust_ledger=True)
    int32_max = (1 << 31) - 1
    job.counts.add_batches(
        make_df(
            spark,
            [
                (0, "a", int32_max),
                (1, "a", int32_max),
                (2, "a", 5),
                (2, "b", int32_max),
            ],
            WORD_COUNTS_SCHEMA,
        )
    )
    job.ledger.add_batches(make_df(spark, [make_ledger_range(3, 9, 9)], LEDGER_SCHEMA))
    compact_committed_batches(job, make_df(spark, []))
    assert_rows_equal(
        job.counts.read(),
        [(3, "a", int32_max), (3, "a", int32_max), (3, "a", 5), (3, "b", int32_max)],
    )


def test_failed_write_leaves_table_clean_and_cleanup_removes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path / "counts"), WORD_COUNTS_SCHEMA)
    failing_df = spark.range(1).selectExpr(
        "'a' AS word", "int(raise_error('disk on fire')) AS count"
    )
    for count in (1, 2):
        monkeypatch.setattr(folder, "_own_paths", set())
        table.write(0, make_df(spark, [("a", count)], "word string, count int"))
        with pytest.raises(PySparkException, match="disk on fire"):
            table.write(1, failing_df)
    table.staging.clear()
    assert [path.name for path in (tmp_path / "counts").iterdir()] == ["batch=0"]
    assert sorted(
        path.parent.name for path in tmp_path.glob(".counts.staging/*/*")
    ) == ["drafts", "superseded"]
    assert_rows_equal(table.read(), [(0, "a", 2)])


def test_prune_retains_unverified_messages_after_crash_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [message(offset, word) for offset, word in enumerate("abcd")] + [
        message(0, "e", topic="gone")
    ]
    ledger_df = make_df(
        spark,
        [
            make_ledger_range(1, 0, 2),
            make_ledger_range(1, 0, 1, "gone"),
            make_ledger_range(2, 1, 3),
        ],
        LEDGER_SCHEMA,
    )
    stored_counts_df = make_df(
        spark,
        [(1, START, word, 1) for word in "abe"] + [(2, START, "b", 1)],
        STORED_COUNTS_SCHEMA,
    )
    archive = MessageArchive(spark, str(tmp_path / "job"))
    archive.process(make_df(spark, rows), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_crash_after_retire(patch)
        archive.prune(ledger_df, stored_counts_df)

    archive = MessageArchive(spark, str(tmp_path / "job"))
    assert_rows_equal(archive.messages().drop("arrival_date"), rows[1:4])
    assert_rows_equal(archive.recountable(ledger_df).select("batch_id"), [(2,)])
    mtimes_before = get_parquet_mtimes(archive.archive.path)
    archive.prune(ledger_df, stored_counts_df)
    assert (
        get_parquet_mtimes(archive.archive.path) == mtimes_before
        and len(mtimes_before) == 1
    )


def test_export_round_trips_through_csv_reader_and_overwrites_only_exported_day(
    spark, tmp_path
):
    words = [
        "",
        " a ",
        "007",
        "null",
        "\\N",
        "word",
        "#",
        '"',
        '""',
        'a,"b"\\',
        "\r",
        "\r\n",
        "\n",
        "\x00",
        "\ufeffa",
    ]
    path = str(tmp_path / "export")
    first_day = date(2024, 3, 4)
    next_day = date(2024, 3, 5)
    export_daily_totals(
        make_df(
            spark,
            [(0, START, "replaced", 1), (1, at(days=1), "stays", 1)],
            STORED_COUNTS_SCHEMA,
        ),
        path,
    )
    exported_df = export_daily_totals(
        make_df(
            spark, [(0, START, word, 1) for word in words * 2], STORED_COUNTS_SCHEMA
        ),
        path,
    )
    assert_rows_equal(exported_df, [(first_day, word, 2) for word in words])
    assert_rows_equal(
        read_export(spark, path),
        [*collect_sorted_rows(exported_df), (next_day, "stays", 1)],
    )
    (csv_path,) = tmp_path.glob(f"export/batch_date={first_day}/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert sorted(record["word"] for record in csv.DictReader(csv_file)) == sorted(
            words
        )
