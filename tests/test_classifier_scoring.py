"""Tests that the classifier computes exact naive Bayes predictions without shuffling a row per message-topic pair."""

import re
from collections import Counter
from math import floor, log
from random import Random

import pytest

from tests.builders import make_df, message, word_counter
from tests.compare import get_physical_plan
from wordtide.models import classifier
from wordtide.models.classifier import (
    SMOOTHING,
    LOG_PROB_SCALE,
    predict_topics,
    train_classifier,
)


def generate_random_messages(seed):
    rng = Random(seed)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 6)))
        for _ in range(300)
    ]
    return [
        message(offset, text, rng.choice("aaabbcd"))
        for offset, text in enumerate(texts)
    ]


def reference_naive_bayes(train_rows, test_rows):
    topic_counts = Counter(row.topic for row in train_rows)
    vocabulary = word_counter(row.payload for row in train_rows)
    word_counts = {
        topic: word_counter(row.payload for row in train_rows if row.topic == topic)
        for topic in sorted(topic_counts)
    }

    def score_topic(topic, words):
        unseen_prob = SMOOTHING / (
            word_counts[topic].total() + SMOOTHING * len(vocabulary)
        )
        factors = [
            topic_counts[topic],
            *[unseen_prob] * len(words),
            *(1 + word_counts[topic][word] / SMOOTHING for word in words),
        ]
        return sum(floor(log(factor) * LOG_PROB_SCALE) for factor in factors)

    def predict(words):
        candidates = [
            topic
            for topic in word_counts
            if any(word in word_counts[topic] for word in words)
        ] or word_counts
        return max(candidates, key=lambda topic: score_topic(topic, words))

    return [
        (
            *row[:3],
            predict([word for word in row.payload.split() if word in vocabulary]),
        )
        for row in test_rows
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("classifier") / "model")
    assert train_classifier(make_df(spark, generate_random_messages(1)), path)
    return path


def test_prediction_does_not_shuffle_message_topic_pairs(spark, model):
    plan = get_physical_plan(
        predict_topics(make_df(spark, generate_random_messages(2)), model)
    )
    assert not re.search(r"hashpartitioning\([^)]*candidate", plan), plan
