"""Tests that retried or interrupted table writes do not lose or duplicate data."""

from datetime import datetime
from math import log2

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from tests.builders import at, get_parquet_mtimes, make_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from wordtide import folder
from wordtide.folder import Folder
from wordtide.schemas import (
    LONG,
    STORED_COUNTS_SCHEMA,
    STRING,
    WORD_COUNTS_SCHEMA,
    build_schema,
)
from wordtide.sinks import versioned
from wordtide.sinks.batch_table import BatchTable
from wordtide.sinks.catalog import CatalogBatchTable, create_database
from wordtide.sinks.counts import PlainCountsTable
from wordtide.sinks.daily_counts import DailyCounts
from wordtide.sinks.staging import StagingArea
from wordtide.sinks.versioned import SnapshotTable, UpsertTable, publish
from wordtide.workspace import make_unique_name

TOTALS_SCHEMA = build_schema(word=STRING, total=LONG)


def counts(spark, **counts_by_word):
    return make_df(spark, counts_by_word.items(), "word string, count int")


def totals(spark, **totals_by_word):
    return make_df(spark, totals_by_word.items(), TOTALS_SCHEMA)


def make_failing_totals_df(spark):
    total = when(col("id") == 7, raise_error("disk on fire")).otherwise(col("id"))
    return spark.range(8).select(
        col("id").cast("string").alias("word"), total.alias("total")
    )


@pytest.fixture
def database(spark, tmp_path):
    return create_database(
        spark, make_unique_name("test"), str(tmp_path / "it's a database")
    )


@pytest.fixture(params=["folder", "catalog"])
def batch_table(request, spark, tmp_path):
    if request.param == "folder":
        return BatchTable(spark, str(tmp_path / "counts"), WORD_COUNTS_SCHEMA)
    return CatalogBatchTable(
        spark, request.getfixturevalue("database"), "Counts", WORD_COUNTS_SCHEMA
    )


def test_replayed_batch_overwrites_only_its_own_partition(spark, batch_table):
    assert batch_table.last_batch_id() is None
    batch_table.add_batches(
        make_df(spark, [(1, "old", 1), (2, "old", 2)], WORD_COUNTS_SCHEMA)
    )
    batch_table.write(3, counts(spark, a=1, b=1))
    batch_table.write(4, counts(spark, a=5))
    batch_table.write(3, counts(spark, a=2))
    assert_rows_equal(
        batch_table.read(), [(1, "old", 1), (2, "old", 2), (3, "a", 2), (4, "a", 5)]
    )
    assert batch_table.has_written(3) and not batch_table.has_written(5)
    assert batch_table.last_batch_id() == 4


def test_empty_writes_create_no_files(spark, batch_table):
    batch_table.write(0, counts(spark))
    batch_table.add_batches(make_df(spark, [], WORD_COUNTS_SCHEMA))
    assert batch_table.folder.glob("*") == []
    assert_rows_equal(batch_table.read(), [])


def test_catalog_table_reopens_and_registers_existing_files(spark, database, tmp_path):
    location = str(tmp_path / "elsewhere")
    CatalogBatchTable(spark, database, "first", WORD_COUNTS_SCHEMA, location).write(
        0, counts(spark, a=1)
    )
    CatalogBatchTable(spark, database, "first", WORD_COUNTS_SCHEMA).write(
        1, counts(spark, b=1)
    )
    assert_rows_equal(
        CatalogBatchTable(
            spark, database, "second", WORD_COUNTS_SCHEMA, location
        ).read(),
        [(0, "a", 1), (1, "b", 1)],
    )


@pytest.mark.parametrize("external", [False, True])
def test_replace_batches_backs_up_files_from_previous_run(
    spark, database, tmp_path, monkeypatch, external
):
    table = CatalogBatchTable(
        spark,
        database,
        "counts",
        WORD_COUNTS_SCHEMA,
        str(tmp_path / "own") if external else None,
    )
    table.add_batches(
        make_df(
            spark, [(1, "old", 1), (2, "old", 2), (3, "old", 3)], WORD_COUNTS_SCHEMA
        )
    )
    original_files = {
        (path.name, path.read_bytes()) for path in get_parquet_mtimes(tmp_path)
    }
    monkeypatch.setattr(folder, "_own_paths", set())
    table.replace_batches(
        make_df(spark, [(1,), (2,)], "batch_id long"),
        make_df(spark, [(1, "new", 5)], WORD_COUNTS_SCHEMA),
    )
    assert_rows_equal(table.read(), [(1, "new", 5), (3, "old", 3)])
    assert table.folder.matches("*") == ["batch_id=1", "batch_id=3"]
    assert original_files < {
        (path.name, path.read_bytes()) for path in get_parquet_mtimes(tmp_path)
    }


def test_catalog_table_rejects_incompatible_layout(spark, database):
    PlainCountsTable(spark, database, "plain")
    with pytest.raises(ValueError, match="partitioned by batch_id"):
        CatalogBatchTable(spark, database, "plain", WORD_COUNTS_SCHEMA)


def test_append_resolves_columns_by_position_and_writes_at_most_ten_files(
    spark, database, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.sql(
        f"CREATE TABLE {database}.other_names (term STRING, n INT) USING parquet"
    )
    totals_df = (
        session.range(500)
        .groupBy(col("id").cast("string").alias("word"))
        .agg(count("*").alias("total"))
    )
    PlainCountsTable(session, database, "other_names").append(totals_df)
    assert_rows_equal(
        session.table(f"{database}.other_names"), [(str(i), 1) for i in range(500)]
    )
    assert len(get_parquet_mtimes(tmp_path)) == 10


def test_count_overflow_on_append_leaves_table_unchanged(
    strained_spark, database, tmp_path
):
    table = PlainCountsTable(strained_spark, database, "plain")
    table.append(totals(strained_spark, a=1))
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="does not fit 32 bits"):
        table.append(totals(strained_spark, b=1, c=1 << 31))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(table.read(), [("a", 1)])


def test_publish_replaces_snapshot_only_on_success(spark, tmp_path):
    publish(totals(spark, old=1), str(tmp_path))
    assert_rows_equal(publish(totals(spark, new=2), str(tmp_path)), [("new", 2)])
    with pytest.raises(PySparkException, match="disk on fire"):
        publish(make_failing_totals_df(spark), str(tmp_path))
    assert_rows_equal(
        SnapshotTable(spark, str(tmp_path), TOTALS_SCHEMA).read(), [("new", 2)]
    )


def test_snapshot_table_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), TOTALS_SCHEMA).replace(
        totals(spark, earlier_run=1)
    )
    table = SnapshotTable(spark, str(tmp_path), TOTALS_SCHEMA)
    for version in range(1, 5):
        table.replace(totals(spark, a=version))
    assert sorted(path.name.split("_")[1] for path in tmp_path.iterdir()) == [
        "0",
        "3",
        "4",
    ]
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


@pytest.mark.parametrize("large", [False, True])
def test_upserts_apply_each_batch_once(spark, tmp_path, monkeypatch, large):
    if large:
        monkeypatch.setattr(
            versioned,
            "n_versions_left_alone",
            lambda sizes: 1 if len(sizes) == 3 else len(sizes),
        )

    def open_table():
        return UpsertTable(
            spark,
            str(tmp_path),
            TOTALS_SCHEMA,
            {"total": F.sum("total")},
            keep=col("total") != 0,
        )

    steps = [
        ({"a": 1, "b": 1}, [("a", 1), ("b", 1)]),
        ({"a": 2, "c": 1}, [("a", 3), ("b", 1), ("c", 1)]),
        ({"b": -1}, [("a", 3), ("c", 1)]),
        ({"c": -1, "b": 4}, [("a", 3), ("b", 4)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        with pytest.raises(PySparkException, match="disk on fire"):
            open_table().upsert(make_failing_totals_df(spark), batch_id)
        for replayed_batch_id in (batch_id, batch_id, 0):
            open_table().upsert(totals(spark, **changes), replayed_batch_id)
        assert_rows_equal(open_table().read(), expected)
    parent_versions = [
        int(marker.parent.name.split("_")[3])
        for marker in sorted(tmp_path.glob("*/_SUCCESS"))
    ]
    assert parent_versions == ([-1, 0, 1, 0] if large else [-1] * 4)


def test_upsert_write_amplification_is_logarithmic():
    n_batches = 10_000
    batch_bytes = 2 * versioned.ALWAYS_REWRITE_BYTES
    version_sizes, bytes_written = [], 0
    for _ in range(n_batches):
        n_retained = versioned.n_versions_left_alone(version_sizes)
        version_sizes[n_retained:] = [batch_bytes + sum(version_sizes[n_retained:])]
        bytes_written += version_sizes[-1]
        assert len(version_sizes) <= 1 + log2(n_batches)
    assert bytes_written <= n_batches * batch_bytes * log2(n_batches)


@pytest.fixture
def three_days(spark, tmp_path):
    table = DailyCounts(spark, str(tmp_path))
    for batch_id, hours in enumerate([-30, -29, 1, 2, 5, 6]):
        batch_ts = at(hours=hours)
        table.append(
            make_df(
                spark,
                [(batch_id, batch_ts, "a", (1 << 31) - 1), (batch_id, batch_ts, "", 1)],
                STORED_COUNTS_SCHEMA,
            )
        )
    return table


def test_compaction_rewrites_closed_days_once_and_skips_open_day(three_days, tmp_path):
    open_day_mtimes = get_parquet_mtimes(tmp_path / "days/day=2024-03-05")
    totals_before = collect_sorted_rows(three_days.period_totals())
    three_days.fold_closed_days()
    assert [
        len(get_parquet_mtimes(tmp_path / f"days/day=2024-03-0{day}")) for day in (3, 4)
    ] == [1, 1]
    assert get_parquet_mtimes(tmp_path / "days/day=2024-03-05") == open_day_mtimes
    assert three_days.read().count() == 8
    assert collect_sorted_rows(three_days.period_totals()) == totals_before
    assert (datetime(2024, 3, 3), "a", True, (1 << 32) - 2) in totals_before
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    assert compacted_mtimes == get_parquet_mtimes(tmp_path / "days")
    three_days.fold_closed_days()
    assert get_parquet_mtimes(tmp_path) == compacted_mtimes


def test_compaction_backs_up_files_from_previous_run(three_days, tmp_path, monkeypatch):
    original_files = {path.name for path in get_parquet_mtimes(tmp_path)}
    monkeypatch.setattr(folder, "_own_paths", set())
    three_days.fold_closed_days()
    assert three_days.read().count() == 8
    assert original_files < {path.name for path in get_parquet_mtimes(tmp_path)}


def test_compaction_crash_during_partition_swap_loses_no_data(
    spark, three_days, tmp_path, monkeypatch
):
    def retire_partition_and_crash(staging, *_args):
        staging.retire(staging.table / "day=2024-03-03")
        raise OSError("power cut")

    totals_before = collect_sorted_rows(three_days.period_totals())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(StagingArea, "publish", retire_partition_and_crash)
        three_days.fold_closed_days()
    reopened_table = DailyCounts(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_table.period_totals()) == totals_before
    reopened_table.fold_closed_days()
    assert collect_sorted_rows(reopened_table.period_totals()) == totals_before
    assert spark.read.parquet(str(tmp_path / "days")).count() == 8
