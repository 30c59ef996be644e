"""Tests that packing preserves all tokens, respects capacity and reaches the optimal sequence count where known."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)
from wordtide.llm import queries
from wordtide.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from wordtide.llm.packing_plan import (
    pack_best_fit_decreasing,
    pack_exact_fit,
    plan_sequences,
)
from wordtide.llm.tokens import DocumentEncoder, get_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"


def n_sequences(patterns):
    return sum(pattern.n_sequences for pattern in patterns)


def assert_contiguous_packing(assignments, capacity):
    """Assert that pieces are packed contiguously within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_assigns_each_piece_once_and_exact_fit_patterns_are_full(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=25)
    assigned_counts = Counter()
    for pieces, count in plan_sequences(histogram):
        assert count > 0 and 0 < sum(pieces.elements()) <= 24
        assigned_counts.update(list(pieces.elements()) * count)
    assert assigned_counts == Counter(lengths)
    assert all(
        sum(pieces.elements()) == 24 for pieces, _ in pack_exact_fit(histogram)[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        if not any(gap >= length for gap in gaps):
            gaps.append(24)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    patterns = pack_best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=25)
    )
    assert sorted(
        24 - sum(pieces.elements()) for pieces, count in patterns for _ in range(count)
    ) == sorted(gaps)


def test_plan_beats_best_fit_on_large_worst_case_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**10
    assert (
        n_sequences(plan_sequences(histogram)),
        n_sequences(pack_best_fit_decreasing(histogram)),
    ) == (9 * 10**10, 11 * 10**10)


def test_sequence_packing_matches_reference_tokenizer_and_minimizes_sequences(
    spark, medium_dir
):
    docs = read_rows(medium_dir, "documents")
    expected = []
    for doc, token_ids in zip(
        docs,
        reference_token_ids("word_bpe_49k.json", [doc.text for doc in docs], 0),
        strict=True,
    ):
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = np.array(token_ids[start : start + 2048], "<u4")
            expected.append(
                (doc.doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    assignments = queries.sequence_packing(spark, medium_dir).collect()
    assert sorted(row[:5] for row in assignments) == sorted(expected)
    assert assert_contiguous_packing(assignments, 2048) == ceil(
        sum(row.length for row in assignments) / 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    encoder = DocumentEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=0)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts, doc_ids), ["length", "piece"]),
        encoder,
        64,
    )
    actual = []
    for row in assemble_sequences(
        assign_pieces_to_sequences(
            with_conflicting_columns(pieces_df, ["offset", "sequence_id"]), 64
        )
    ).collect():
        assert len(row.token_ids) <= 64
        ends = [*row.offsets[1:], None]
        actual += [
            (doc_id, tuple(row.token_ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends)
        ]
    encoded = zip(
        doc_ids, reference_token_ids("word_bpe_49k.json", texts, 0), strict=True
    )
    expected = [
        (doc_id, tuple(tokens[start : start + 64]))
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 64)
    ]
    assert Counter(actual) == Counter(expected)


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    rng = Random(0)
    pieces_df = make_df(
        spark,
        [(doc_id, 0, rng.choice([7, 7, rng.randint(1, 30)])) for doc_id in range(3000)],
        PIECES_SCHEMA,
    )
    assignments = assign_pieces_to_sequences(pieces_df, 30).collect()
    assert_contiguous_packing(assignments, 30)
    assert_rows_equal(
        assign_pieces_to_sequences(pieces_df.repartition(5), 30), assignments
    )


@pytest.mark.parametrize("length", [None, 31])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 30"):
        assign_pieces_to_sequences(make_df(spark, [(0, 0, length)], PIECES_SCHEMA), 30)


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(queries.pack_documents(documents(spark, [])), [])
