"""Tests for the quality ranker on held-out labels, pairwise preferences and edge-case rows."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from wordtide.llm import queries
from wordtide.llm.quality_features import extract_text_features
from wordtide.llm.quality_ranker import apply_ranker, classify_quality, fit_preferences

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_match_labels(spark, medium_dir):
    labels = {row.doc_id: row.quality for row in read_rows(medium_dir, "labels")}
    scored_rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(scored_rows) == len(read_rows(medium_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_features_use_full_text_and_are_independent_of_batching():
    batch_features = extract_text_features(pa.array(EDGE_CASE_TEXTS))
    assert np.isfinite(batch_features).all()
    assert (
        batch_features
        == np.vstack(
            [
                extract_text_features(pa.array([text], pa.string()))
                for text in EDGE_CASE_TEXTS
            ]
        )
    ).all()
    assert (
        extract_text_features(pa.array([EDGE_CASE_TEXTS[-1] + " ###"]))
        != batch_features[-1]
    ).any()


def test_ranker_learns_pairwise_preferences_and_applies_quantile_threshold(spark):
    rng = Random(0)
    texts = [
        prose(rng, 300).replace(" ", "### ", 15 * (doc_id // 5))
        for doc_id in range(100)
    ]
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(600)] + [
        (0, 999),
        (None, 1),
    ]
    docs_df = documents(spark, texts)
    ranker = fit_preferences(
        docs_df, make_df(spark, pairs, "winner_id long, loser_id long"), max_pairs=500
    )
    doc_ids, strengths, keep_flags = zip(
        *collect_sorted_rows(
            apply_ranker(docs_df, ranker, 0.25).select("doc_id", "strength", "kept")
        )
    )
    assert np.corrcoef(doc_ids, strengths)[0, 1] < -0.95
    assert sum(keep_flags) == 75 and all(keep_flags[:60]) and not any(keep_flags[90:])


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    rng = Random(1)
    texts = [
        (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(40, 400))
        for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    labels += [(1, 1), (2, 0), (3, None), (5, 7), (None, 0), (999, 0)]
    doc_ids = [*range(160), 0, None, *range(200, 200 + len(EDGE_CASE_TEXTS))]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, texts[0], texts[1], *EDGE_CASE_TEXTS], doc_ids),
        ["score", "kept", "quality"],
    )
    scored_rows = classify_quality(
        docs_df, make_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(doc_ids) and all(
        0 <= row.score <= 1 and row["odd.name"] == "extra" for row in scored_rows
    )
    assert scores[200] == scores[201] and scores[None] == scores[1]
    assert all(
        (scores[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(100, 160)
    )


@pytest.mark.parametrize("texts", [[], ["a", None]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, texts):
    scored_df = classify_quality(
        documents(spark, texts), make_df(spark, [(0, 0)], LABELS_SCHEMA)
    )
    assert_rows_equal(scored_df.select("score", "kept"), [(0.5, True)] * len(texts))
