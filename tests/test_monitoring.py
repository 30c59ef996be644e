"""Tests for job monitoring reports, checked against hand-computed results."""

from tests.builders import START, at, make_df, make_ledger_range, message
from tests.compare import assert_rows_equal
from wordtide.operators.lag import (
    estimate_retention_headroom,
    compute_processing_latency,
)
from wordtide.operators.senders import count_duplicates, find_multi_partition_keys
from wordtide.operators.traffic import evaluate_lateness_tolerances
from wordtide.schemas import BROKER_POLLS_SCHEMA, LEDGER_SCHEMA


def test_every_polled_partition_has_status_and_only_valid_offsets_have_headroom(spark):
    polls = [
        ("t", partition_id, at(hours=hours), 50 * hours, 500)
        for partition_id in range(4)
        for hours in (0, 2)
    ]
    polls += [("t", 0, at(hours=3), None, None), ("t", 4, START, None, 9)]
    ledger = [
        make_ledger_range(1, 0, until, partition=partition_id)
        for partition_id, until in enumerate([250, 60, 501])
    ]
    assert_rows_equal(
        estimate_retention_headroom(
            make_df(spark, polls, BROKER_POLLS_SCHEMA),
            make_df(spark, ledger, LEDGER_SCHEMA),
        ),
        [
            ("t", 0, "ok", 150, 50.0, 3.0),
            ("t", 1, "expired", -40, 50.0, 0.0),
            ("t", 2, "ahead", 0, 50.0, 0.0),
            ("t", 3, "unread", 0, 50.0, 0.0),
            ("t", 4, "unknown", None, None, None),
        ],
    )


def test_processing_latency_ends_at_first_batch_that_commits_message(spark):
    messages = [
        message(0, "a"),
        message(0, "a"),
        message(1, "b", arrived=at(seconds=50)),
        message(2, "unread"),
    ]
    ledger = [
        make_ledger_range(1, 0, 1, committed=at(seconds=30)),
        make_ledger_range(2, 0, 2, cut=at(seconds=120)),
    ]
    assert_rows_equal(
        compute_processing_latency(
            make_df(spark, messages), make_df(spark, ledger, LEDGER_SCHEMA)
        ),
        [("t", START, 2, 50.0, 70.0)],
    )


def test_messages_outside_lateness_tolerance_are_excluded(spark):
    events = [("a", 0), ("b c", -60), ("d", 61), ("e f g h", -601)]
    rows = [message(0, text, ts=at(seconds=seconds)) for text, seconds in events] + [
        message(0, "undated")
    ]
    expected = [
        (10, 2, 1, 7 / 8),
        (60, 1, 1, 5 / 8),
        (600, 1, 0, 4 / 8),
        (3600, 0, 0, 0.0),
        (86400, 0, 0, 0.0),
    ]
    assert_rows_equal(
        evaluate_lateness_tolerances(make_df(spark, rows)),
        [("t", *row) for row in expected],
    )


def test_count_duplicates_distinguishes_redeliveries_from_retries(spark):
    with_ts = [message(offset, "a", ts=START, key="k") for offset in (0, 0, 0, 1)] + [
        message(2, "b", ts=START, key="k")
    ]
    without_ts = [message(offset, "a", key="undated") for offset in (3, 4)]
    assert_rows_equal(
        count_duplicates(make_df(spark, with_ts + without_ts)), [("t", "k", 5, 2, 1)]
    )


def test_multi_partition_key_reports_most_frequent_partition_with_lowest_id_on_ties(
    spark,
):
    rows = [
        message(0, "a", partition=partition_id, key=key)
        for partition_id in (7, 7, 3, 3, 1)
        for key in ("k", None)
    ]
    assert_rows_equal(
        find_multi_partition_keys(
            make_df(spark, [*rows, message(0, "a", key="settled")])
        ),
        [("t", "k", 3, 3, 3)],
    )
