"""Tests for column expressions, each checked against an independent reference."""

from datetime import UTC, date, datetime
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, sequence

from tests.builders import make_df, split_words
from tests.compare import assert_rows_equal, collect_sorted_rows
from wordtide.functions import blocks, clock, numbers, text


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"number int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("number", column_fn(col("value")))
        )
    ]


def test_words_splits_on_single_spaces_and_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a   ": ["a"],
        "": [""],
        "   ": None,
        "  a  b  ": ["", "", "a", "", "b"],
        "a\tb\u00a0c\u3000": ["a\tb\u00a0c\u3000"],
        "a \n": ["a", "\n"],
        None: None,
    }
    assert evaluate(spark, text.words, cases) == list(cases.values())


def test_words_matches_java_split_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(" \t\u3000é😀", repeat=length)
    ]
    space_pattern = spark._jvm.java.util.regex.Pattern.compile(" ")
    expected = [list(space_pattern.split(value)) for value in texts]
    assert [split_words(value) for value in texts] == expected
    assert [tokens or [] for tokens in evaluate(spark, text.words, texts)] == expected
    assert evaluate(spark, text.word_total, [*texts, None]) == [*map(len, expected), 0]
    assert evaluate(spark, text.has_words, [*texts, None]) == [
        *map(bool, expected),
        False,
    ]
    assert evaluate(spark, text.filled_words, texts) == [
        list(filter(None, tokens)) for tokens in expected
    ]


def test_decode_utf8_replaces_ill_formed_sequences_per_unicode_standard(spark):
    # Synthetic test data: deliberately corrupted text built from the boundary values of UTF-8's byte ranges.
    boundary_bytes = bytes.fromhex(
        "00 20 41 7f 80 8f 90 9f a0 bb bd bf c0 c2 df e0 ec ed ef f0 f3 f4 f5 ff"
    )
    rng = Random(0)
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 6))) for _ in range(5000)
    ] + ["\ufffd".encode()]
    decoded = [value.decode(errors="replace") for value in values]
    ill_formed_flags = [
        result.encode() != value for result, value in zip(decoded, values, strict=True)
    ]
    assert evaluate(spark, text.decode_utf8, [*values, None], "binary") == [
        *decoded,
        None,
    ]
    assert evaluate(spark, text.is_ill_formed, [*values, None], "binary") == [
        *ill_formed_flags,
        False,
    ]


def test_safe_name_sanitizes_similar_names_without_collisions(spark):
    names = evaluate(
        spark,
        text.safe_name,
        ["app.log", "App.Log", "app_log", "", "../тема", "x" * 300],
    )
    assert len(set(names)) == 6
    assert all(
        name.isascii() and f"t{name}".isidentifier() and name == name.lower()
        for name in names
    )
    assert names[0].startswith("app_log_") and max(map(len, names)) < 64


def test_time_buckets_use_utc_in_any_session_time_zone_and_before_epoch(strained_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 4, 23, tzinfo=UTC),
    ]
    hours = evaluate(
        strained_spark,
        lambda c: clock.bucket_start(c, clock.SECONDS_PER_HOUR),
        timestamps,
        "timestamp",
    )
    assert hours == [datetime(1969, 12, 31, 23), datetime(2024, 3, 4, 23)]
    dates = evaluate(strained_spark, clock.utc_date, timestamps, "timestamp")
    assert dates == [date(1969, 12, 31), date(2024, 3, 4)]


def test_parse_integer_accepts_only_decimal_integers_in_range(spark):
    valid_cases = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        "-2147483648": -(1 << 31),
    }
    invalid_inputs = [
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "0x7",
        "٣",
        "2147483648",
        None,
    ]
    parsed = evaluate(
        spark,
        lambda value: numbers.parse_integer(value, "int"),
        [*valid_cases, *invalid_inputs],
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_checked_int32_raises_on_overflow_even_without_ansi_mode(strained_spark):
    assert evaluate(strained_spark, numbers.checked_int32, [(1 << 31) - 1], "long") == [
        (1 << 31) - 1
    ]
    with pytest.raises(PySparkException, match="2147483648 does not fit 32 bits"):
        make_df(strained_spark, [(1 << 31,)], "n long").select(
            numbers.checked_int32(col("n"))
        ).collect()


def test_range_bitmaps_contain_exactly_the_offsets_in_range(spark):
    endpoints = [-65, -64, -1, 0, 1, 62, 63, 64, 130]
    ranges = [
        (first, last) for first, last in product(endpoints, endpoints) if first <= last
    ]
    ranges += [((1 << 63) - 3, (1 << 63) - 1), (-(1 << 63), 1 - (1 << 63))]
    first, last, block, slot = map(col, ("first", "last", "block", "slot"))
    offsets = (
        make_df(spark, ranges, "first long, last long")
        .withColumn(
            "block",
            explode(sequence(blocks.block_index(first), blocks.block_index(last))),
        )
        .withColumn("slot", explode(blocks.all_slots()))
        .filter(blocks.has_slot(blocks.range_bitmap(block, first, last), slot))
        .select(first, last, blocks.offset_at(block, slot))
    )
    assert_rows_equal(
        offsets, [(a, b, offset) for a, b in ranges for offset in range(a, b + 1)]
    )


def test_highest_slot(spark):
    assert evaluate(
        spark, blocks.highest_slot, [0, 1, 6, (1 << 63) - 1, -1], "long"
    ) == [None, 0, 2, 62, 63]
