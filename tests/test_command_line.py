"""End-to-end CLI tests covering argument parsing, output tables and exit status.

The broker addresses are placeholders, and no broker is contacted.
"""

import json

import pytest

from tests.builders import message, write_tables
from tests.compare import assert_rows_equal
from tests.streams import Feed
from wordtide import cli
from wordtide.streaming.dumps import DumpWordCount
from wordtide.workspace import make_unique_name

BROKERS = "one.invalid:9092,two.invalid:9092"


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "log")


@pytest.fixture
def database():
    return make_unique_name("test")


@pytest.fixture
def run(feed, database, tmp_path):
    """Return a callable that runs the same deployment against the feed, with settings from an argument file."""
    args_file = tmp_path / "job.args"
    args_file.write_text(
        f"--brokers={BROKERS}\n--topics=t u\n--database={database}\n--state-dir={tmp_path}/state"
    )
    return lambda *extra_args: cli.main(
        ["run", f"@{args_file}", f"--log-dir={feed.folder}", *extra_args]
    )


@pytest.mark.parametrize("topics", [" ", "a,b"])
def test_rejects_invalid_settings_before_starting_spark(monkeypatch, capsys, topics):
    monkeypatch.setattr(
        cli, "build_session", lambda *_: pytest.fail("a session was started")
    )
    assert (
        cli.main(["run", "--brokers", BROKERS, "--topics", topics, "--database", "db"])
        == 1
    )
    assert "usage: wordtide run" in capsys.readouterr().err


def test_rejects_event_time_counts_for_broker_source(capsys, tmp_path):
    source_args = [f"--brokers={BROKERS}", "--topics=t", f"--state-dir={tmp_path}"]
    assert cli.main(["follow", "event-minute-counts", *source_args]) == 1
    assert "a broker's record has only one" in capsys.readouterr().err


def test_run_counts_log_files_incrementally_and_reports_failure(
    spark, feed, database, run, tmp_path
):
    for offset in range(2):
        feed.add(message(offset, "a"), message(offset, "other", topic="v"))
        assert run("--view=plain") == 0
    assert_rows_equal(
        spark.sql(f"SELECT batch_id, word, count FROM {database}.word_counts"),
        [(0, "a", 1), (1, "a", 1)],
    )
    assert_rows_equal(spark.table(f"{database}.plain"), [("a", 1), ("a", 1)])
    assert run(f"--log-dir={tmp_path}/no such log") == 1


def test_first_run_reads_starting_offsets_from_store_export(
    spark, feed, database, run, tmp_path
):
    write_tables(
        tmp_path,
        position_store=[("t.partition", "0"), ("t.offset", "5"), ("u.offset", "9")],
    )
    feed.add(message(4, "read"), message(5, "unread"), message(0, "unsaved", topic="u"))
    assert run(f"--store={tmp_path}/position_store.parquet") == 0
    assert_rows_equal(
        spark.table(f"{database}.word_counts").select("word"),
        [("unread",), ("unsaved",)],
    )


def test_backfill_restores_selected_missing_batches_from_archive(
    spark, feed, database, run, tmp_path
):
    for offset, payload in enumerate(["a a", "b", "c"]):
        feed.add(message(offset, payload))
        assert run() == 0
    source_args = [f"--brokers={BROKERS}", "--topics=t", f"--log-dir={feed.folder}"]
    assert (
        cli.main(["follow", "archive", *source_args, f"--state-dir={tmp_path}/archive"])
        == 0
    )
    table = f"{database}.word_counts"
    spark.sql(
        f"ALTER TABLE {table} DROP PARTITION (batch_id = 0), PARTITION (batch_id = 2)"
    )
    spark.sql(f"INSERT INTO {table} (word, count, batch_id) VALUES ('kept', 1, 1)")

    path_args = [
        f"--state-dir={tmp_path}/state",
        f"--log-dir={tmp_path}/archive/tables/messages",
    ]
    assert (
        cli.main(
            ["backfill", f"--database={database}", "--batches", "0", "1", *path_args]
        )
        == 0
    )
    assert_rows_equal(spark.table(table), [("a", 2, 0), ("b", 1, 1), ("kept", 1, 1)])


def test_compacts_and_exports_batches_of_stopped_job(
    spark, feed, database, run, tmp_path
):
    for offset in range(2):
        feed.add(message(offset, "a"))
        assert run() == 0
    job_args = [f"--database={database}", f"--state-dir={tmp_path}/state"]
    assert cli.main(["fold", *job_args, f"--log-dir={feed.folder}"]) == 0
    assert_rows_equal(spark.table(f"{database}.word_counts"), [("a", 2, 1)])
    assert cli.main(["export", *job_args, f"--output={tmp_path}/export"]) == 0
    assert [path.read_text() for path in tmp_path.glob("export/*/*.csv")] == [
        '"word","total"\n"a","2"\n'
    ]


@pytest.mark.parametrize(
    ("brokers", "status", "exit_status"), [(BROKERS, "ok", 0), ("", "refused", 1)]
)
def test_run_all_fails_if_any_deployment_fails(
    feed, tmp_path, capsys, brokers, status, exit_status
):
    database = make_unique_name("test")
    write_tables(
        tmp_path,
        job_settings=[("one", BROKERS, "t", database), ("two", brokers, "t", database)],
    )
    feed.add(message(0, "a"))
    path_args = [
        f"--settings={tmp_path}/job_settings.parquet",
        f"--log-dir={feed.folder}",
        f"--state-dir={tmp_path}/state",
    ]
    assert cli.main(["run-all", *path_args]) == exit_status
    assert f"one: ok\ntwo: {status}" in capsys.readouterr().out


def test_load_ingests_exported_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    line = json.dumps(
        {"topic": "t", "partition_id": 0, "msg_offset": 0, "value": "a a"}
    )
    (tmp_path / "landing/export.jsonl").write_text(line)
    assert (
        cli.main(
            [
                "load",
                "counts",
                f"--landing-dir={tmp_path}/landing",
                f"--state-dir={tmp_path}/state",
            ]
        )
        == 0
    )
    assert_rows_equal(
        DumpWordCount(spark, f"{tmp_path}/state").counts.totals(), [("t", "a", 2)]
    )


def test_lists_and_runs_queries(spark, small_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "top_words: The ten most frequent words" in capsys.readouterr().out
    assert cli.main(["query", "top_words", "--data-dir", small_dir]) == 0
    assert "|place|" in capsys.readouterr().out
