"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of its text features, and it is preferred over another with probability
``sigmoid(strength - other strength)``. The weights minimize the logistic loss on the feature differences of
preference pairs. Strengths are only relative, so the quality threshold is a quantile of the corpus-wide strength
distribution.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    struct,
)

from wordtide.llm.arrays import to_list_array
from wordtide.llm.frames import bounded_sample, with_struct_fields
from wordtide.llm.quality_features import N_FEATURES, extract_text_features

MAX_LABELLED = 20_000
MAX_PAIRS = 50_000
PAIRS_PER_DOCUMENT = 3
L2_PENALTY = 1e-3
# Lower bound on the standard deviation used for scaling, so near-constant training features are not over-amplified.
MIN_FEATURE_SCALE = 0.02

# Strengths are clipped and quantized, so their exact histogram over any corpus has at most 2 * 64 * 128 + 1 rows.
MAX_STRENGTH = 64
BINS_PER_UNIT = 128


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model. A text whose features equal ``centre`` has strength 0."""

    centre: np.ndarray
    weights: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the clipped, quantized strength of each feature row."""
        raw_strengths = ((features - self.centre) * self.weights).sum(axis=1)
        return (
            np.round(raw_strengths.clip(-MAX_STRENGTH, MAX_STRENGTH) * BINS_PER_UNIT)
            / BINS_PER_UNIT
        )

    def strength(self, text: Column | str) -> Column:
        """Return a column with the strength of the full text. Null text is treated as empty."""

        @arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            return pa.array(self.strengths(extract_text_features(texts)))

        return compute_strength(text)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score all ``docs`` as in ``apply_ranker``.

    The model is fitted on positive/negative pairs from at most ``max_labelled`` labelled documents, sampled by hash.
    ``reject_fraction`` defaults to the expected fraction of low-quality documents in the corpus, estimated from the
    rate of negative labels at each strength.

    Labels that are null, non-binary, conflicting or unmatched in ``docs`` are ignored, and duplicates count once.
    Unless both classes are present, there are no training pairs and every document is kept with score 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    sample_df = bounded_sample(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi"),
        max_labelled,
    )
    sample_table, features = _collect_sample_features(docs, sample_df)
    is_positive = sample_table["quality"].to_numpy() == 1
    ranker = _fit_pairwise_ranker(
        features,
        *_sample_training_pairs(
            np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
        ),
    )
    strengths, counts = _compute_strength_histogram(docs, ranker)
    if reject_fraction is None:
        low_quality_probs = _estimate_low_quality_probabilities(
            ranker.strengths(features), is_positive, strengths
        )
        reject_fraction = float(low_quality_probs @ counts) / max(counts.sum(), 1)
    return _score_documents(
        docs, ranker, _quantile_threshold(strengths, counts, reject_fraction)
    )


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` preference pairs (``winner_id``, ``loser_id``), sampled by hash.

    Duplicate pairs each count. Pairs that reference an id missing from ``docs`` are ignored.
    """
    valid_pairs = preferences.select(
        col("winner_id").cast("long"), col("loser_id").cast("long")
    ).dropna()
    sampled_pairs = bounded_sample(valid_pairs, max_pairs)
    sampled_ids_df = sampled_pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()
    sample_table, features = _collect_sample_features(docs, sampled_ids_df)
    doc_ids = sample_table["doc_id"].to_numpy()
    pair_ids = np.array(
        [column.to_numpy() for column in sampled_pairs.toArrow().columns]
    )
    return _fit_pairwise_ranker(
        features,
        *np.searchsorted(doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]),
    )


def apply_ranker(docs: DataFrame, ranker: Ranker, reject_fraction: float) -> DataFrame:
    """Add ``strength``, ``score`` and ``kept``, marking the lowest-ranked ``reject_fraction`` of rows as rejected.

    ``score`` is the probability that the text is preferred over one at the threshold, and ``kept`` is true when it
    is at least 0.5. Tied rows are rejected together if most of them fall below the quantile, but the highest-strength
    rows are always kept. Scoring uses only the full ``text``, treating null as empty. All rows are returned, including
    duplicates; existing columns with the output names are overwritten, and empty input yields empty output.
    """
    return _score_documents(
        docs,
        ranker,
        _quantile_threshold(
            *_compute_strength_histogram(docs, ranker), reject_fraction
        ),
    )


def _score_documents(docs: DataFrame, ranker: Ranker, threshold: float) -> DataFrame:
    strength_df = with_struct_fields(
        docs, struct(ranker.strength("text").alias("strength"))
    )
    score = 1 / (1 + exp(threshold - col("strength")))
    return strength_df.withColumns({"score": score, "kept": score >= 0.5})


def _collect_sample_features(
    docs: DataFrame, sample_df: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect the sample rows that match a document, sorted by id, along with their features.

    ``sample_df`` must be bounded in size and have unique ids.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * N_FEATURES
        )

    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .withColumn("row", extract_features("text"))
    )
    sample_table = (
        features_df.groupBy(*sample_df.columns)
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    return sample_table, sample_table[
        "row"
    ].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def _sample_training_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document with a few random documents from the opposite class."""
    n_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    return np.resize(positives, n_pairs), np.random.default_rng(0).permutation(
        np.resize(negatives, n_pairs)
    )


def _fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    if not len(winners):
        return Ranker(np.zeros(N_FEATURES), np.zeros(N_FEATURES))
    scale = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
    weights = _minimize_logistic_loss(
        (features[winners] - features[losers]) / scale, L2_PENALTY
    )
    return Ranker(features.mean(axis=0), weights / scale)


def _minimize_logistic_loss(features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Find weights minimizing ``mean(log(1 + exp(-features @ w))) + l2_penalty * |w|^2 / 2`` by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).mean()
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        error_probs = _sigmoid(-(features @ weights))
        gradient = l2_penalty * weights - error_probs @ features / len(features)
        hessian = (features.T * (error_probs * (1 - error_probs))) @ features / len(
            features
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _estimate_low_quality_probabilities(
    labelled_strengths: np.ndarray, is_positive: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Estimate the probability of low quality at each strength by logistic regression on the labelled strengths."""
    if not len(labelled_strengths):
        return np.zeros(len(strengths))
    signed_features = (
        np.column_stack([labelled_strengths, np.ones(len(labelled_strengths))])
        * np.where(is_positive, -1, 1)[:, None]
    )
    slope, intercept = _minimize_logistic_loss(
        signed_features, 0.01 / len(signed_features)
    )
    return _sigmoid(slope * strengths + intercept)


def _compute_strength_histogram(
    docs: DataFrame, ranker: Ranker
) -> tuple[np.ndarray, np.ndarray]:
    histogram_df = (
        docs.select(ranker.strength("text").alias("strength"))
        .groupBy("strength")
        .count()
    )
    table = histogram_df.toArrow().sort_by("strength")
    return table["strength"].to_numpy(), table["count"].to_numpy()


def _quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, reject_fraction: float
) -> float:
    """Return the midpoint between the highest rejected strength and the lowest kept strength."""
    if not 0 <= reject_fraction <= 1:
        raise ValueError(
            f"the share to reject must be between 0 and 1, not {reject_fraction}"
        )
    if not len(strengths):
        return 0.0
    n_rejected_bins = np.count_nonzero(
        (np.cumsum(counts) - counts / 2)[:-1] < reject_fraction * counts.sum()
    )
    return (
        float(strengths[max(n_rejected_bins - 1, 0)] + strengths[n_rejected_bins]) / 2
    )
