"""Predict a message's topic from its word counts with multinomial naive Bayes.

The model is stored as two tables, so its schema does not depend on the number of topics or words. A topic's score for
a message is a baseline that treats every word as unseen, plus a log-likelihood gain for each word seen in that topic.
Only those gains are stored. Scores are fixed-point integers, which makes their sums independent of row order.

Each message is scored within a single task, so (message, topic) rows are never shuffled. Gains for common words are
broadcast, and gains for rare words are joined to their messages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    ln,
    posexplode,
    struct,
)

from wordtide.folder import Folder
from wordtide.functions.text import filled_words
from wordtide.models.common_words import (
    NO_SLOT,
    common_words,
    enlarged,
    locate,
    owners_of,
)
from wordtide.operators.counts import tokenize_messages
from wordtide.schemas import MESSAGE_KEY
from wordtide.workspace import materialize

SMOOTHING = 0.1
LOG_PROB_SCALE = 1 << 20
BYTES_PER_WEIGHT = 12
# Approximate number of scores or gains a task keeps in memory at once, regardless of the topic count.
SCORES_PER_STEP = 1 << 20


def train_classifier(messages: DataFrame, path: str) -> bool:
    """Train the topic classifier and save it to a new path. Return False if the vocabulary is empty."""
    occurrences = tokenize_messages(messages).select(
        "topic", posexplode("words").alias("place", "word")
    )
    counts = materialize(
        occurrences.groupBy(col("topic").alias("candidate"), "word").agg(
            count("*").alias("total"), count_if(col("place") == 0).alias("n_messages")
        )
    )
    model_dir = Folder(messages.sparkSession, path)
    spark = messages.sparkSession
    gain = struct(
        "candidate", _fixed_point_log(1 + col("total") / SMOOTHING).alias("gain")
    )
    (model_dir / "words").write(
        counts.groupBy("word").agg(collect_list(gain).alias("gains"))
    )
    vocab_size = spark.read.parquet((model_dir / "words").path).count()
    unseen_log_prob = _fixed_point_log(
        SMOOTHING / (F.sum("total") + SMOOTHING * vocab_size)
    ).alias("unseen")
    (model_dir / "topics").write(
        counts.groupBy("candidate").agg(
            _fixed_point_log(F.sum("n_messages")).alias("prior"), unseen_log_prob
        )
    )
    return vocab_size > 0


def predict_topics(messages: DataFrame, path: str) -> DataFrame:
    """Return the ``predicted_topic`` of each distinct message with a non-empty word, using the model at ``path``.

    Picks the highest-scoring topic that shares a word with the message, falling back to the most frequent topic.
    """
    spark = messages.sparkSession
    word_gains = spark.read.parquet(f"{path}/words")
    topics = spark.read.parquet(f"{path}/topics").toArrow().sort_by("candidate")
    texts = materialize(tokenize_messages(messages).drop("words"))
    tokenized = texts.select(*MESSAGE_KEY, filled_words(col("payload")).alias("words"))
    null_predictions = texts.select(
        *MESSAGE_KEY, lit(None).cast("string").alias("predicted_topic")
    )
    if not len(topics):
        return null_predictions
    common_vocab = broadcast(common_words(texts, BYTES_PER_WEIGHT * len(topics)))
    scorer = spark.sparkContext.broadcast(
        _Scorer(topics, word_gains.join(common_vocab, "word", "semi").toArrow())
    )
    rare_words = tokenized.select(*MESSAGE_KEY, explode("words").alias("word")).join(
        common_vocab, "word", "anti"
    )
    rare_gains = (
        rare_words.join(word_gains, "word")
        .groupBy(*MESSAGE_KEY)
        .agg(collect_list("gains").alias("rare_gains"))
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in enlarged(batches):
            for chunk in pa.table(batch).to_batches(scorer.value.step):
                predictions = scorer.value.best_topics(
                    chunk["words"], chunk["rare_gains"]
                )
                yield chunk.select(list(MESSAGE_KEY)).append_column(
                    "predicted_topic", predictions
                )

    return tokenized.join(rare_gains, list(MESSAGE_KEY), "left").mapInArrow(
        predict, null_predictions.schema
    )


class _Scorer:
    """Naive Bayes scorer that holds the topics, in tie-breaking order, and the gains for common words."""

    def __init__(self, topics: pa.Table, common_gains: pa.Table):
        self.step = max(1, SCORES_PER_STEP // len(topics))
        self._names = topics["candidate"].combine_chunks()
        self._prior = topics["prior"].to_numpy()
        self._unseen = topics["unseen"].to_numpy()
        self._common = common_gains["word"]
        self._common_gains = self._unpacked(common_gains["gains"].combine_chunks())

    def best_topics(self, words: pa.ListArray, rare_gains: pa.ListArray) -> pa.Array:
        """Predict each message's topic from its words and the gains for its in-vocabulary rare words."""
        row_ids, word_ids = locate(words, self._common)
        is_common = word_ids != NO_SLOT
        rare_row_ids = owners_of(rare_gains)
        n_known = np.bincount(
            np.concatenate([row_ids[is_common], rare_row_ids]), minlength=len(words)
        )
        gains = self._summed(
            row_ids[is_common], word_ids[is_common], self._common_gains, len(words)
        )
        flat_rare_gains = self._unpacked(rare_gains.flatten())
        gains += self._summed(
            rare_row_ids, np.arange(len(rare_row_ids)), flat_rare_gains, len(words)
        )
        scores = self._prior + n_known[:, None] * self._unseen + gains
        is_eligible = (gains > 0) | (n_known[:, None] == 0)
        return self._names.take(
            np.where(is_eligible, scores, np.iinfo(np.int64).min).argmax(axis=1)
        )

    def _unpacked(self, gains: pa.ListArray) -> tuple[np.ndarray, ...]:
        """Flatten gains into CSR-style arrays: start offset and length per word, topic index and value per gain."""
        lengths = gains.value_lengths().to_numpy()
        flat_gains = gains.flatten()
        topic_ids = pc.index_in(flat_gains.field("candidate"), value_set=self._names)
        return (
            np.cumsum(lengths) - lengths,
            lengths,
            topic_ids.to_numpy(),
            flat_gains.field("gain").to_numpy(),
        )

    def _summed(
        self,
        row_ids: np.ndarray,
        word_ids: np.ndarray,
        gains: tuple[np.ndarray, ...],
        n_rows: int,
    ) -> np.ndarray:
        """Sum the gains for ``word_ids`` into a matrix with one row per message and one column per topic."""
        starts, lengths, topic_ids, values = gains
        sums = np.zeros(n_rows * len(self._names), np.int64)
        for chunk_start in range(0, len(word_ids), self.step):
            chunk = slice(chunk_start, chunk_start + self.step)
            n_gains = lengths[word_ids[chunk]]
            indices = np.repeat(
                starts[word_ids[chunk]] - (np.cumsum(n_gains) - n_gains), n_gains
            ) + np.arange(n_gains.sum())
            np.add.at(
                sums,
                np.repeat(row_ids[chunk] * len(self._names), n_gains)
                + topic_ids[indices],
                values[indices],
            )
        return sums.reshape(n_rows, len(self._names))


def _fixed_point_log(value: Column) -> Column:
    return floor(ln(value) * LOG_PROB_SCALE)
