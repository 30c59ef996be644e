"""Tests that the Maglev lookup table is balanced and stable, and that rows are written to their shards unchanged."""

from collections import Counter

import pytest

from tests.builders import read_rows
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from wordtide.llm import queries, sharding
from wordtide.llm.sharding import assign_shards, build_maglev_table, write_shards


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_maglev_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]


def test_table_is_balanced_and_shard_removal_remaps_few_other_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table([shard for shard in range(64) if shard != 17])
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    ) < 0.02 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([0], 9), ([], 7), ([1, 1], 7), (range(8), 7), ([0], 2**31 - 1)],
)
def test_rejects_invalid_table_parameters(shards, n_slots):
    with pytest.raises(ValueError, match="must be"):
        build_maglev_table(shards, n_slots)


def test_each_document_is_assigned_once_according_to_lookup_table(spark, medium_dir):
    lookup_table = build_maglev_table(range(queries.N_SHARDS))
    assignments = queries.document_shards(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(
        doc.doc_id for doc in read_rows(medium_dir, "documents")
    )
    assert all(row.shard == lookup_table[row.slot] for row in assignments)


def test_shard_assignment_avoids_python_udfs_and_shuffles(spark, small_dir):
    plan = get_physical_plan(
        assign_shards(
            queries.read_corpus_table(spark, small_dir, "documents"), range(4)
        )
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_TEXTS)])
def test_edge_case_rows_are_written_unchanged_and_equal_keys_are_colocated(
    spark, tmp_path, n_rows
):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS[:n_rows], [None, None, 1, 2, 3, 3, 4, 5, 6, 7][:n_rows]
    )
    written_df = write_shards(
        assign_shards(with_conflicting_columns(docs_df, ["shard", "slot"]), range(5)),
        f"{tmp_path}/shards",
    )
    assert_rows_equal(written_df.select(*docs_df.columns), collect_sorted_rows(docs_df))
    assignments = set(collect_sorted_rows(written_df.select("doc_id", "shard")))
    assert len(assignments) == len(dict(assignments)) and {
        shard for _, shard in assignments
    } <= set(range(5))
