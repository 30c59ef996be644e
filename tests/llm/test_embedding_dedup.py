"""Tests for embedding deduplication, checking edges and components against brute-force cosine similarity."""

from collections import Counter
from itertools import combinations
from math import inf, nan, sqrt

import numpy as np
import pytest

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from wordtide.llm import queries
from wordtide.llm.embedding_dedup import (
    FALSE_NEGATIVE_RATE,
    FALSE_POSITIVES_PER_TABLE,
    find_near_duplicate_vectors,
)
from wordtide.llm.projections import ProjectionTables, l2_normalize

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    valid_rows = [
        row for row in rows if row[2] is not None and row[1] and None not in row[1]
    ]
    normalized_rows = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), label)
        for vec_id, vector, label in valid_rows
        if any(vector) and np.isfinite(vector).all()
    ]
    pairs = combinations(normalized_rows, 2)
    edges = [
        (a[0], b[0])
        for a, b in pairs
        if a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("n_vectors", [100, 100_000])
def test_lsh_tables_meet_target_recall_at_threshold_with_few_false_positives(n_vectors):
    rng = np.random.default_rng(0)
    tables = ProjectionTables.sized_for(0.93, 0.01, n_vectors, 1 / 8)
    vectors = l2_normalize(rng.standard_normal((2000, 32)))
    keys = tables.keys(vectors)
    assert (keys == tables.keys(rotate_to_cosine(rng, vectors, 0.93))).any(
        axis=1
    ).mean() >= 0.98
    assert (
        keys == tables.keys(rotate_to_cosine(rng, vectors, 0.0))
    ).mean() <= 2 / n_vectors
    assert (
        keys[:3] == np.vstack([tables.keys(vectors[[row]]) for row in range(3)])
    ).all()


@pytest.mark.parametrize("n_vectors", [100, 100_000, 10_000_000])
def test_default_lsh_tables_find_pairs_at_threshold_and_bound_false_positives(
    n_vectors,
):
    rng = np.random.default_rng(0)
    tables = ProjectionTables.sized_for(
        0.93, FALSE_NEGATIVE_RATE, n_vectors, FALSE_POSITIVES_PER_TABLE
    )
    vectors = l2_normalize(rng.standard_normal((5000, 32)))
    keys = tables.keys(vectors)
    assert (keys == tables.keys(rotate_to_cosine(rng, vectors, 0.93))).any(
        axis=1
    ).mean() >= 0.999
    assert (
        keys == tables.keys(rotate_to_cosine(rng, vectors, 0.0))
    ).mean() <= 2 * FALSE_POSITIVES_PER_TABLE / n_vectors
    assert (keys[:, 3:7] == tables.keys(vectors, range(3, 7))).all()


def test_near_vectors_query_matches_brute_force(spark, medium_dir):
    assert_rows_equal(
        queries.near_vectors(spark, medium_dir),
        brute_force_dedup(read_rows(medium_dir, "embeddings")),
    )


@pytest.mark.parametrize(
    ("session", "tables_per_pass"), [("spark", 4), ("strained_spark", 10)]
)
def test_matches_brute_force_with_skew_chains_duplicates_and_edge_cases(
    request, session, tables_per_pass
):
    rng = np.random.default_rng(1)
    seeds = l2_normalize(rng.standard_normal((20, 16)))
    cluster = rotate_to_cosine(rng, np.repeat(seeds[:1], 120, axis=0), 0.97)
    chain = [seeds[1:2]]
    for _ in range(6):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.95))
    vector_groups = [
        seeds,
        rotate_to_cosine(rng, seeds, 0.9301),
        rotate_to_cosine(rng, seeds, 0.9299),
        cluster,
        *[cluster[:9]] * 3,
        *chain,
    ]
    labelled = [
        (vector, 1)
        for vector in np.vstack([*vector_groups, 1e100 * seeds[2:3]]).tolist()
    ]
    labelled += [(seeds[0].tolist(), label) for label in (2, None, None)]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [nan] * 16,
        [inf] * 16,
        [1.0, None],
        [1.0, 0.1],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    labelled += [(vector, 1) for vector in edge_cases * 2]
    rows = [
        (int(vec_id), *rest)
        for vec_id, rest in zip(
            rng.permutation(len(labelled)) - 5, labelled, strict=True
        )
    ]
    embeddings_df = make_df(
        request.getfixturevalue(session),
        [*rows, rows[0], (None, *labelled[0])],
        EMBEDDINGS_SCHEMA,
    )
    input_df = with_conflicting_columns(embeddings_df, ["n_links", "kept"])
    assert_rows_equal(
        find_near_duplicate_vectors(
            input_df, block_vectors=16, tables_per_pass=tables_per_pass
        ),
        brute_force_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)), []
    )
