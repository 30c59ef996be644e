"""Tests for substring deduplication against a brute-force reference, and for suffix group sizing."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    prose,
    with_conflicting_columns,
    words_of,
)
from wordtide.llm import queries
from wordtide.llm.substring_dedup import remove_duplicate_substrings
from wordtide.llm.suffix_groups import plan_groups
from wordtide.llm.suffix_tree import SubtreeBuilder
from wordtide.llm.words import Words


def brute_force_removed_positions(words_by_id, width):
    """Return, per document ID, the word positions covered by windows that also occur under a smaller ID."""
    seen, removed = set(), {}
    for doc_id, words in sorted(words_by_id.items()):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(width)
        }
        seen.update(windows)
    return removed


def assert_removes_like_brute_force(result_df, texts, width):
    words_by_id = {doc_id: words_of(text) for doc_id, text in texts.items()}
    expected = brute_force_removed_positions(words_by_id, width)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, removed = words_by_id[row.doc_id], expected[row.doc_id]
        assert words_of(row.kept_text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [span.start for span in row.removed_spans] == sorted(
            removed - {position + 1 for position in removed}
        )
        assert removed or row.kept_text == texts[row.doc_id]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "b", "\x01"]), max_size=14), max_size=6
    ),
    st.integers(1, 4),
)
def test_suffix_tree_finds_longest_match_in_earlier_documents(docs, min_depth):
    suffixes = [
        (doc_id, start, words[start:])
        for doc_id, words in enumerate(docs)
        for start in range(len(words))
    ]
    builder = SubtreeBuilder(min_depth)
    expected = set()
    for leaf in sorted(
        (f"{' '.join(words)} ".encode(), doc_id, [start], len(words))
        for doc_id, start, words in suffixes
    ):
        builder.add(*leaf)
    builder.finish()
    for doc_id, start, words in suffixes:
        earlier_suffixes = [
            other for other_doc_id, _, other in suffixes if other_doc_id < doc_id
        ]
        match_lengths = [
            n
            for n in range(min_depth, len(words) + 1)
            for other in earlier_suffixes
            if other[:n] == words[:n]
        ]
        expected |= {(doc_id, start, max(match_lengths))} if match_lengths else set()
    assert {
        (doc_id, start, length)
        for doc_id, starts, length in builder.take_repeats()
        for start in starts
    } == expected


def test_corpus_deduplication_matches_reference_sql(spark, medium_dir):
    assert assert_matches_sql(
        queries.repeated_passages(spark, medium_dir),
        queries.PASSAGE_REMOVAL_SQL,
        medium_dir,
    )


def test_edge_case_deduplication_matches_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f" lead\t{LONG_TEXT[:90_000]} \n tail  ",
        "la " * 12,
        "la\n" * 13,
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.repeated_passages(spark, str(tmp_path)),
        queries.PASSAGE_REMOVAL_SQL,
        str(tmp_path),
    )


@pytest.mark.parametrize(
    ("width", "group_suffixes"), [(13, 1500), (6, 1500), (1, 10**6)]
)
def test_removal_of_overlapping_and_frequent_duplicates_matches_brute_force(
    spark, width, group_suffixes
):
    rng = Random(width)
    passage = generate_words(rng, 16)
    base_words = generate_words(rng, 80)
    word_lists = [rng.choices("ab", [5, 1], k=rng.randrange(60)) for _ in range(150)]
    word_lists += [
        generate_words(rng, rng.randrange(4)) + passage + rng.choices("ab", k=5)
        for _ in range(400)
    ]
    word_lists += [
        [word if rng.random() < 0.96 else "x" for word in base_words][
            rng.randrange(20) :
        ]
        for _ in range(60)
    ]
    texts = dict(
        zip(
            rng.sample(range(-(2**62), 2**62 - 1), len(word_lists)),
            map(" ".join, word_lists),
            strict=True,
        )
    )
    docs_df = documents(spark, texts.values(), texts).repartition(4)
    assert_removes_like_brute_force(
        remove_duplicate_substrings(docs_df, width, group_suffixes), texts, width
    )


def test_skewed_prefix_is_split_into_groups_near_target_size(spark):
    rng = Random(0)
    texts = [
        " ".join(rng.choice(["the", word]) for word in generate_words(rng, 400))
        for _ in range(100)
    ]
    groups = plan_groups(documents(spark, texts).select("doc_id", "text"), 13, 2000)
    words = Words(pa.array(texts))
    group_sizes = np.bincount(groups.route(words, words.windows(13)[0])[0])
    assert groups.n_groups == 20 and group_sizes.max() <= 2 * 2000


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    first = prose(Random(1), 30)
    second = prose(Random(2), 30)
    docs_df = documents(
        spark,
        [second, first, first, second, f"~ {first}", first],
        [None, 1, 1, 2, 2, 3],
    )
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_df, ["n_words", "kept_text", "marks", "starts"])
    )
    assert_removes_like_brute_force(result_df, {1: first, 2: second, 3: first}, 13)
    assert {"odd.name", "marks", "lang"} <= set(result_df.columns)


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_texts_shorter_than_window_are_unchanged(spark, texts):
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, texts)).select(
            "doc_id", "kept_text"
        ),
        enumerate(texts),
    )
