"""Tests that skew-handling operators return the same results as their naive equivalents."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, shiftright

from tests.builders import get_parquet_mtimes, make_df, make_ledger_range, message
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from wordtide.operators import components, coverage, lookup
from wordtide.operators.chunked_window import ChunkedWindow
from wordtide.operators.lookup import Lookup
from wordtide.schemas import LEDGER_SCHEMA


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_lookup_matches_plain_join(request, monkeypatch, session, how):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(lookup, "N_HOT_KEYS", 3)
    keys = (
        ["hot"] * 50
        + ["hot but unknown"] * 20
        + [None] * 10
        + ["", "cold", "cold", "unknown"]
    )
    df = make_df(
        spark,
        [(key, index) for index, key in enumerate(keys)],
        "key string, number int",
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("", 2), ("cold", None), ("unused", 4)],
        "key string, value int",
    )
    key_lookup = Lookup(lookup_df, ["key"])
    assert key_lookup.fits_broadcast == (session == "spark")
    assert_rows_equal(
        key_lookup.attach(df, how), collect_sorted_rows(df.join(lookup_df, "key", how))
    )


def test_lookup_size_estimate_accounts_for_string_length(spark):
    session = spark.newSession()
    session.conf.set(lookup.BROADCAST_LIMIT_SETTING, "10000")
    assert Lookup(make_df(session, [("x",)], "key string"), ["key"]).fits_broadcast
    assert not Lookup(
        make_df(session, [("x" * 20000,)], "key string"), ["key"]
    ).fits_broadcast


def test_lookup_deletes_temporary_copy_but_not_stored_table(spark, tmp_path):
    make_df(spark, [("x",)], "key string").write.parquet(str(tmp_path / "table"))
    lookup_df = spark.read.parquet(str(tmp_path / "table"))
    with Lookup(lookup_df, ["key"]) as copied_lookup, Lookup(
        lookup_df, ["key"], stored=True
    ) as stored_lookup:
        assert copied_lookup.fits_broadcast and stored_lookup.fits_broadcast
        copy_dir = copied_lookup.table.inputFiles()[0].rpartition("/")[0]
        assert get_parquet_mtimes(copy_dir)
    assert not get_parquet_mtimes(copy_dir)
    assert_rows_equal(lookup_df, [("x",)])


def test_chunked_window_accumulates_across_chunk_boundaries(spark):
    rng = Random(1)
    groups = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in [("hot", 150), ("b", 4), ("c", 1)]
    }
    rows, expected = [], []
    for key, steps in groups.items():
        values = [rng.choice([None, rng.randint(-50, 50) + step]) for step in steps]
        prefix_sums = accumulate((value or 0 for value in values), initial=0)
        for index, (step, value, prefix_sum) in enumerate(
            zip(steps, values, prefix_sums, strict=False)
        ):
            rows.append((key, step, value))
            expected.append(
                (
                    key,
                    step,
                    value,
                    prefix_sum,
                    max((v for v in values[:index] if v is not None), default=None),
                )
            )
    window = ChunkedWindow(["key"], ["step"], shiftright("step", 3))
    summed = window.sum_before(
        make_df(spark, rows, "key string, step int, value long"), col("value"), "sum"
    )
    assert_rows_equal(window.max_before(summed, col("value"), "max"), expected)


def test_chunked_window_shuffles_aggregated_input_only_once(spark):
    df = spark.range(1000).groupBy((col("id") % 100).alias("step")).count()
    summed = ChunkedWindow([], ["step"], shiftright("step", 3)).sum_before(
        df, col("count"), "before"
    )
    assert sorted(summed.collect()) == [(step, 10, 10 * step) for step in range(100)]
    assert "ReusedExchange" in get_physical_plan(summed)


@pytest.mark.parametrize("n_stuck", [0, 30])
def test_replay_shards_blocks_read_by_many_batches(spark, monkeypatch, n_stuck):
    monkeypatch.setattr(coverage, "BATCHES_PER_SHARD", 4)
    messages = [
        message(offset, None if offset == 63 else f"m{offset}")
        for offset in range(0, 900, 3)
    ]
    ranges = [
        make_ledger_range(index, 100 * index, 100 * index + 110) for index in range(8)
    ]
    ranges += [
        make_ledger_range(100 + index, 58, 64 + index % 2 * 9)
        for index in range(n_stuck)
    ]
    replayed = coverage.replay_ranges(
        make_df(spark, messages * 2), make_df(spark, ranges * 2, LEDGER_SCHEMA)
    )
    expected = [
        (offset_range.batch_id, *row[:3], row.payload)
        for offset_range in ranges
        for row in messages
        if offset_range.from_offset <= row.msg_offset < offset_range.until_offset
    ]
    assert ("shard" in get_physical_plan(replayed)) == bool(n_stuck)
    assert_rows_equal(replayed, expected)


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    chain = range(500)
    star = range(1000, 1200)
    pair = (-5, -4)
    edges = [
        *pairwise(chain),
        *((star[7], leaf) for leaf in star),
        pair,
        pair[::-1],
        (2000, 2000),
    ]
    seeds = []
    original_moves = components._moves
    monkeypatch.setattr(
        components,
        "_moves",
        lambda df, seed: seeds.append(seed) or original_moves(df, seed),
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        components.connected_components(make_df(spark, edges, "node long, other long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(pair), list(chain), list(star)]
    assert len(seeds) <= 16
