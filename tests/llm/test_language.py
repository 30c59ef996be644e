"""Tests for byte network gradients and language identification on held-out and edge-case texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from wordtide.llm import queries
from wordtide.llm.byte_network import (
    WIDTH_MASK,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from wordtide.llm.language import identify_language, train_language_model

LABELLED_SCHEMA = "text string, lang string"


def test_windows_cover_every_byte_once():
    texts = ["", "Ab", "é" * 64, None, "xyz" * 100]
    windows, text_indices, n_bytes = split_into_windows(pa.array(texts))
    for i, text in enumerate(texts):
        text_windows = zip(
            windows[text_indices == i], n_bytes[text_indices == i], strict=True
        )
        assert (
            b"".join(window[:size].tobytes() for window, size in text_windows)
            == (text or "").lower().encode()
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows, labels = split_into_windows(
        pa.array([prose(Random(0), 30, lang) for lang in SYLLABLES])
    )[:2]
    network = ByteNetwork(
        *(weights.astype(np.float64) for weights in train_network(windows, labels, 1))
    )
    assert not network.filters[~WIDTH_MASK].any()

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(
            perturbed.probabilities(windows)[np.arange(len(windows)), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = (
            1e-7 * rng.standard_normal(gradient.shape) * (getattr(network, name) != 0)
        )
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_langs = {doc.doc_id: doc.lang for doc in read_rows(medium_dir, "documents")}
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(true_langs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_learns_rare_language_from_bounded_sample_and_predicts_on_full_text(spark):
    rng = Random(1)
    rows = [
        (prose(rng, 80, lang), lang) for lang in ["aa"] * 600 + ["bb"] * 40 + ["cc"] * 5
    ]
    rows += [rows[0], (None, "dd"), ("123", "ee"), ("text", None)]
    model = train_language_model(
        with_conflicting_columns(
            make_df(spark, rows, LABELLED_SCHEMA), ["window", "turn"]
        ),
        max_windows=300,
    )
    assert model.languages == ("aa", "bb", "cc")

    mixed_language_text = f"{prose(rng, 2000)} {prose(rng, 20_000, 'bb')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! 😀", "und"),
        (mixed_language_text, "bb"),
    ]
    cases += [(prose(rng, 20, lang), lang) for lang in SYLLABLES] * 2
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in cases], [None] * len(cases)),
        ["score", "lang_pred"],
    )
    result_df = identify_language(docs, model).selectExpr(
        "text", "lang_pred", "score > 0.5", "score = 0"
    )
    assert_rows_equal(
        result_df, [(text, lang, lang != "und", lang == "und") for text, lang in cases]
    )


@pytest.mark.parametrize("texts", [[], ["text"]])
def test_language_is_undetermined_without_training_data(spark, texts):
    docs = documents(spark, texts)
    result_df = identify_language(docs, train_language_model(docs))
    assert_rows_equal(
        result_df.select("lang_pred", "score"), [("und", 0.0)] * len(texts)
    )
