"""Tests for queries with no SQL equivalent, checked against plain Python, error bounds, or held-out messages."""

import unicodedata
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import groupby, pairwise
from math import ceil, floor
from random import Random

import numpy as np
import pytest

from tests.builders import at, make_df, message, read_rows, split_words, word_counter
from tests.compare import assert_rows_equal, assert_scalable_plan, collect_sorted_rows
from tests.test_plans_match_sql import SQL_BY_QUERY
from wordtide.models import classifier
from wordtide.models.forecast import forecast_volume
from wordtide.operators import neighbours
from wordtide.plans import discover_queries, ingest, jobs, streams, vocabulary
from wordtide.workspace import materialize

MINUTE = timedelta(minutes=1)
SCENARIOS = {
    "typical": ("spark", "medium_dir"),
    "awkward": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


class Scenario:
    """Runs all queries without reference SQL concurrently on one data directory and holds their results."""

    def __init__(self, spark, data_dir):
        self._data_dir = data_dir
        queries = [
            query for query in discover_queries().values() if query not in SQL_BY_QUERY
        ]
        with ThreadPoolExecutor(max_workers=6) as pool:
            self._results = {
                query: pool.submit(self._compute, query, spark) for query in queries
            }

    def result(self, query):
        return self._results[query].result()

    def rows(self, table="topic_messages"):
        return read_rows(self._data_dir, table)

    def payloads(self):
        return [row.payload for row in self.rows()]

    def _compute(self, query, spark):
        result = query(spark, self._data_dir)
        assert_scalable_plan(result)
        return materialize(result)


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request):
    with pytest.MonkeyPatch.context() as patch:
        # Lower the shard size so that high-degree nodes are sharded even in a small word graph.
        patch.setattr(neighbours, "LINKS_PER_SHARD", 16)
        return Scenario(*map(request.getfixturevalue, SCENARIOS[request.param]))


def decoded(raw):
    return None if raw is None else raw.decode(errors="replace")


def test_wire_decode(scenario):
    def build_expected_row(row):
        is_ill_formed = any(
            raw is not None and decoded(raw).encode() != raw for raw in row[4:]
        )
        return (*row[:4], *map(decoded, row[4:]), is_ill_formed)

    assert_rows_equal(
        scenario.result(ingest.wire_decode),
        map(build_expected_row, set(scenario.rows("wire_records"))),
    )


def test_wire_word_count_job(scenario):
    expected = word_counter(
        decoded(row.payload_bytes) for row in scenario.rows("wire_records")
    )
    assert_rows_equal(scenario.result(jobs.wire_word_count_job), expected.items())


def test_folded_word_counts(scenario):
    terms = defaultdict(Counter)
    for payload in filter(None, scenario.payloads()):
        for is_word, chars in groupby(
            payload, lambda char: unicodedata.category(char)[0] in "LMN"
        ):
            if is_word:
                spelling = "".join(chars)
                terms[spelling.lower()][spelling] += 1
    expected = [
        (term, counts.total(), len(counts), max(sorted(counts), key=counts.get))
        for term, counts in terms.items()
    ]
    result = scenario.result(vocabulary.folded_word_counts)
    assert [data_type for _, data_type in result.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows_equal(result, expected)


def test_word_graph_rank(scenario):
    weights = defaultdict(Counter)
    for payload in scenario.payloads():
        for first, second in pairwise(filter(None, split_words(payload))):
            if first != second:
                weights[first][second] += 1
                weights[second][first] += 1
    weighted_degree = {word: edges.total() for word, edges in weights.items()}
    scores = dict.fromkeys(weights, 1.0)
    for _ in range(10):
        scores = {
            word: 0.15
            + 0.85
            * sum(
                scores[src] * weight / weighted_degree[src]
                for src, weight in edges.items()
            )
            for word, edges in weights.items()
        }
    assert_rows_equal(
        scenario.result(vocabulary.word_graph_rank),
        [(word, weighted_degree[word], scores[word]) for word in weights],
    )


def test_heavy_hitter_estimates_are_within_error_bounds(scenario):
    exact_counts = word_counter(scenario.payloads())
    total = exact_counts.total()
    estimates = collect_sorted_rows(scenario.result(streams.stream_heavy_words))
    assert {word for word, count in exact_counts.items() if count >= 0.002 * total} <= {
        word for word, _, _ in estimates
    }
    for word, estimate, n_words in estimates:
        assert (
            n_words == total
            and exact_counts[word] >= 0.001 * total
            and abs(estimate - exact_counts[word]) <= 0.0005 * total
        )


def reference_ridge_forecasts(rows):
    counts = Counter(
        (row.topic, row.arrived_at.replace(second=0, microsecond=0)) for row in rows
    )
    minutes = sorted(minute for _, minute in counts)
    for topic in {row.topic for row in rows}:
        series = [
            counts[topic, minutes[0] + step * MINUTE]
            for step in range((minutes[-1] - minutes[0]) // MINUTE + 1)
        ]
        if len(series) > 3:
            features = np.array(
                [[1, *series[step : step + 3]] for step in range(len(series) - 2)],
                dtype=float,
            )
            weights = np.linalg.lstsq(
                np.vstack([features[:-1], np.eye(4)[1:]]), [*series[3:], 0, 0, 0]
            )[0]
            *fitted, forecast = features @ weights
            yield topic, minutes[-1] + MINUTE, forecast, np.sqrt(
                np.mean(np.subtract(fitted, series[3:]) ** 2)
            )


@pytest.mark.parametrize(
    "sizes", [[1, 2, 3], [5, 0, 0, 1], [7] * 9, list(range(10, 400, 10))]
)
def test_volume_forecast_matches_reference_on_short_constant_and_increasing_series(
    spark, sizes
):
    rows = [
        message(minute, None, arrived=at(minutes=minute))
        for minute, size in enumerate(sizes)
        for _ in range(size)
    ]
    rows.append(message(0, None, topic="only at first"))
    assert_rows_equal(
        forecast_volume(make_df(spark, rows)), reference_ridge_forecasts(rows)
    )


def test_classifier_is_accurate_on_1000_topics(spark, tmp_path):
    rng = Random(4)

    def generate_messages(n_per_topic):
        topics = [f"t{index}" for index in range(1000)] * n_per_topic
        texts = [
            " ".join(["the", *(f"{topic}w{rng.randrange(6)}" for _ in range(3))])
            for topic in topics
        ]
        return make_df(
            spark,
            [
                message(offset, *row)
                for offset, row in enumerate(zip(texts, topics, strict=True))
            ],
        )

    assert classifier.train_classifier(generate_messages(5), str(tmp_path / "model"))
    predictions = collect_sorted_rows(
        classifier.predict_topics(generate_messages(1), str(tmp_path / "model"))
    )
    assert sum(topic == predicted for topic, _, _, predicted in predictions) >= 950
