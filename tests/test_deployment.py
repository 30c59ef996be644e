"""Tests for deployment: settings validation, Kafka options, and running multiple jobs.

All broker addresses are fake, and no broker is contacted.
"""

import json
import sys
import unicodedata

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tests.builders import START, at, make_df, make_ledger_range, message, write_tables
from tests.compare import assert_rows_equal
from tests.streams import Feed, make_crashing_job_type
from wordtide.plans.jobs import live_broker_word_count
from wordtide.schemas import (
    BROKER_POLLS_SCHEMA,
    JOB_SETTINGS_SCHEMA,
    LEDGER_SCHEMA,
    MESSAGES_SCHEMA,
    POSITIONS_SCHEMA,
)
from wordtide.settings import JobSettings, SettingsError
from wordtide.sources import kafka
from wordtide.streaming import deployments, word_count
from wordtide.streaming.deployments import DeploymentRunner
from wordtide.streaming.live import create_deployed_job, start_live_query
from wordtide.workspace import make_unique_name

BROKERS = "one.invalid:9092,two.invalid:9092"
KAFKA_SOURCE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_topics_are_split_on_breaking_whitespace_only():
    characters = [chr(code) for code in range(min(sys.maxunicode, 0x3100))]
    delimiters = {
        c
        for c in characters
        if JobSettings(BROKERS, f"b{c}a{c}b", "db").topic_names == ["a", "b"]
    }
    unicode_separators = {
        c for c in characters if unicodedata.category(c).startswith("Z")
    }
    assert delimiters == (unicode_separators - set("\u00a0\u2007\u202f")) | set(
        "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
    )


@pytest.mark.parametrize("blank", [None, "", " \t\u3000"])
@pytest.mark.parametrize("name", ["brokers", "topics", "database"])
def test_blank_settings_are_rejected_with_usage_message(name, blank):
    with pytest.raises(SettingsError, match=f"(?s)'{name}'.*usage:"):
        JobSettings(
            **{"brokers": BROKERS, "topics": "a", "database": "db", name: blank}
        )


def test_settings_map_to_kafka_options_and_default_to_60_second_interval():
    settings = JobSettings(BROKERS, "b a\tb", "db", max_messages_per_batch=500)
    assert settings.interval_seconds == 60
    assert kafka.build_stream_options(settings, "latest") == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_starting_offsets_cover_all_partitions_of_subscribed_topics(spark):
    positions = make_df(
        spark,
        [("a", 10, 7), ("a", 2, 40), ("b", 1, -1), ("retired", 0, 1)],
        POSITIONS_SCHEMA,
    )
    partitions = make_df(
        spark,
        [("a", 2), ("a", 2), ("a", 10), ("b", 0), ("b", 1)],
        "topic string, partition_id long",
    )
    assert (
        kafka.build_starting_offsets(positions, partitions)
        == '{"a":{"2":40,"10":7},"b":{"0":-2,"1":-2}}'
    )


def test_event_time_is_set_only_for_producer_timestamps(spark):
    records = make_df(
        spark,
        [(b"k", b"a", "t", 0, 1, START, 0), (None, None, "t", 0, 2, START, 1)],
        KAFKA_SOURCE_SCHEMA,
    )
    messages = kafka.to_messages(records).select(*MESSAGES_SCHEMA.names)
    assert_rows_equal(messages, [message(1, "a", ts=START, key="k"), message(2, None)])


def test_ledger_ranges_map_to_bounded_read_options(spark):
    ranges = [
        make_ledger_range(1, 5, 9),
        make_ledger_range(2, 9, 12),
        make_ledger_range(2, 0, 3, "u", 4),
    ]
    ranges.append(make_ledger_range(2, 8, 8, "idle"))
    options = kafka.build_range_options(BROKERS, make_df(spark, ranges, LEDGER_SCHEMA))
    assert [
        json.loads(options[name])
        for name in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        {"t": [0], "u": [4]},
        {"t": {"0": 5}, "u": {"4": 0}},
        {"t": {"0": 12}, "u": {"4": 3}},
    ]


def test_live_job_starts_at_latest_offsets_then_resumes_from_ledger(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path / "broker", StructType.fromDDL(KAFKA_SOURCE_SCHEMA))
    settings = JobSettings(BROKERS, "t", make_unique_name("test"))
    requested_offsets = []
    monkeypatch.setattr(
        kafka,
        "open_stream",
        lambda _, options: requested_offsets.append(options["startingOffsets"])
        or feed.stream,
    )

    def run_with_new_checkpoint(latest_offsets):
        polls = [
            ("t", partition_id, START, 0, latest)
            for partition_id, latest in enumerate(latest_offsets)
        ]
        monkeypatch.setattr(
            kafka, "poll_broker", lambda *_: make_df(spark, polls, BROKER_POLLS_SCHEMA)
        )
        job = create_deployed_job(
            spark, settings.database, settings.table, str(tmp_path / "state")
        )
        job.checkpoint = job.folder / make_unique_name("checkpoint")
        query = start_live_query(
            job, kafka.KafkaSource(spark, settings), interval_seconds=1
        )
        query.processAllAvailable()
        assert query.isActive
        query.stop()
        return job

    feed.add((None, b"a \xff", "t", 0, 41, START, 1))
    run_with_new_checkpoint([41, 7])
    feed.add(
        (b"k", b"a", "t", 0, 42, START, 1),
        (b"k", None, "t", 0, 43, START, 1),
        (None, b"x", "t", 1, 6, START, 1),
    )
    assert_rows_equal(
        run_with_new_checkpoint([44, 7]).totals(), [("a", 2), ("\ufffd", 1)]
    )
    assert requested_offsets == ['{"t":{"0":41,"1":7}}', '{"t":{"0":42,"1":7}}']


def test_live_query_counts_only_new_messages_in_subscribed_topics_every_60_seconds(
    spark, tmp_path, monkeypatch
):
    triggers = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda self, **kwargs: triggers.append(kwargs)
        or original_trigger(self, **kwargs),
    )
    later = at(hours=2)
    rows = [
        message(5, "backlog"),
        message(4, "below", arrived=later),
        message(6, "counted", arrived=later),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[*rows, message(0, "unsubscribed", topic="u", arrived=later)],
    )
    assert_rows_equal(
        live_broker_word_count(spark, data_dir, topics=["t"]), [("counted", 1)]
    )
    assert triggers == [{"processingTime": "60 seconds"}]


def test_deployments_write_separate_tables_and_report_each_outcome(spark, tmp_path):
    database = make_unique_name("test")
    settings = [
        ("one", BROKERS, "t t", database),
        ("One", BROKERS, "t u", database),
        ("none", None, "t", database),
    ]
    runner = DeploymentRunner(
        spark, str(tmp_path / "jobs"), make_df(spark, settings, JOB_SETTINGS_SCHEMA)
    )
    assert "usage:" in runner.outcomes["none"].message

    feed = Feed(spark, tmp_path / "feed").add(
        message(0, "a"), message(0, "a b", topic="u")
    )
    statuses = {
        name: outcome.status for name, outcome in runner.run(feed.stream).items()
    }
    assert statuses == {"one": "ok", "One": "ok", "none": "refused"}
    assert len(spark.catalog.listTables(database)) == 2
    assert_rows_equal(runner.jobs["one"].counts.read(), [(0, "a", 1)])
    assert_rows_equal(runner.jobs["One"].counts.read(), [(0, "a", 2), (0, "b", 1)])

    # Synthetic test data: a deliberately corrupted file.
    (feed.folder / "broken.parquet").write_text("no Parquet")
    statuses = {
        name: outcome.status for name, outcome in runner.run(feed.stream).items()
    }
    assert statuses == {"one": "failed", "One": "failed", "none": "refused"}


def test_deployments_count_crashed_batch_exactly_once_after_restart(
    spark, tmp_path, monkeypatch
):
    settings = make_df(
        spark,
        [("one", BROKERS, "t", "db"), ("two", BROKERS, "t u", "db")],
        JOB_SETTINGS_SCHEMA,
    )
    runner_args = (spark, str(tmp_path / "jobs"), settings, make_unique_name("test"))
    feed = (
        Feed(spark, tmp_path / "feed")
        .add(message(0, "a"))
        .add(message(0, "a", topic="u"))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            deployments,
            "WordCountJob",
            make_crashing_job_type(word_count.WordCountJob, batch_id=0),
        )
        assert DeploymentRunner(*runner_args).run(feed.stream)["one"].status == "failed"
    restarted = DeploymentRunner(*runner_args)
    assert restarted.run(feed.stream)["one"].status == "ok"
    assert_rows_equal(
        restarted.totals(), [("one", "db", "a", 1), ("two", "db", "a", 2)]
    )


def test_overflow_fails_one_deployment_and_fixed_deployments_read_from_beginning(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path / "feed")
    namespace = make_unique_name("test")
    feed.add(message(0, "a"), message(0, "huge", topic="u"))

    def run(late_brokers):
        rows = [
            ("one", BROKERS, "t", "db"),
            ("two", BROKERS, "u", "db"),
            ("late", late_brokers, "t", "db"),
        ]
        runner = DeploymentRunner(
            spark,
            str(tmp_path / "jobs"),
            make_df(spark, rows, JOB_SETTINGS_SCHEMA),
            namespace,
        )
        return runner, {
            name: outcome.status for name, outcome in runner.run(feed.stream).items()
        }

    original_tallied_words = word_count.tallied_words
    overflow_total = expr("if(word = 'huge', 2147483648, total)")
    with monkeypatch.context() as patch:
        patch.setattr(
            word_count,
            "tallied_words",
            lambda df: original_tallied_words(df).withColumn("total", overflow_total),
        )
        assert run(None)[1] == {"one": "ok", "two": "failed", "late": "refused"}
    assert_rows_equal(
        run(BROKERS)[0].totals(),
        [("one", "db", "a", 1), ("two", "db", "huge", 1), ("late", "db", "a", 1)],
    )
