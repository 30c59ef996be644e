"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, explode

from wordtide.llm.arrays import (
    to_list_array,
    as_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    get_text_buffers,
    slice_texts,
)
from wordtide.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from wordtide.llm.frames import hash_fraction, with_struct_fields
from wordtide.operators.lookup import Lookup

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

MAX_TRAINING_WINDOWS = 32_000
WINDOWS_PER_TEXT = 4
STEPS_PER_LANGUAGE = 150
MAX_STEPS = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language from the mean probabilities of all its windows, weighted by byte count."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            as_numpy(pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False))
        )
        if self.languages and len(valid_idx):
            windows, text_idx, n_bytes = split_into_windows(texts.take(valid_idx))
            votes = np.add.reduceat(
                self.network.probabilities(windows) * n_bytes[:, None],
                run_offsets(text_idx)[:-1],
            )
            class_ids[valid_idx], scores[valid_idx] = votes.argmax(axis=1), votes.max(
                axis=1
            ) / votes.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``max_windows`` windows, roughly balanced by language.

    Texts are sampled by hash, and windows from any position in them, so the sample is independent of ids and
    partitioning. Rows with no language or no letters are ignored, and duplicate rows count once.
    """

    @arrow_udf("array<binary>")
    def sample_windows_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_sample_windows(texts[chunk]) for chunk in slice_texts(texts)]
        )

    df = (
        labelled_docs.select(col("lang").cast("string"), "text")
        .dropna()
        .filter(col("text").rlike(LETTER_PATTERN))
    )
    with Lookup(
        df.groupBy("lang").agg(approx_count_distinct("text").alias("n_texts")), ["lang"]
    ) as text_counts:
        texts_per_language = (
            max_windows / WINDOWS_PER_TEXT / max(text_counts.table.count(), 1)
        )
        ranked = text_counts.attach(df).withColumn(
            "turn", hash_fraction("text") * col("n_texts")
        )
        sampled_texts = ranked.filter(col("turn") < max(texts_per_language, 1))
        windows = sampled_texts.select(
            "turn", "lang", explode(sample_windows_udf("text")).alias("window")
        ).distinct()
        sample = windows.orderBy(*windows.columns).limit(max_windows).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = get_text_buffers(sample["window"].combine_chunks())[0].reshape(
        -1, WINDOW_BYTES
    )
    network = train_network(
        windows, class_ids, min(STEPS_PER_LANGUAGE * len(languages), MAX_STEPS)
    )
    return LanguageModel(tuple(languages), network)


def _sample_windows(texts: pa.Array) -> pa.ListArray:
    """Return up to ``WINDOWS_PER_TEXT`` windows per text, selecting those with the lowest hashes."""
    windows, text_idx, _ = split_into_windows(texts)
    order = np.lexsort(([zlib.crc32(window) for window in windows], text_idx))
    n_windows = np.bincount(text_idx, minlength=len(texts))
    n_sampled = np.minimum(n_windows, WINDOWS_PER_TEXT)
    sampled = windows[
        order[concat_ranges(lengths_to_offsets(n_windows)[:-1], n_sampled)]
    ]
    return to_list_array(
        pa.array([window.tobytes() for window in sampled], pa.binary()),
        lengths_to_offsets(n_sampled),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based solely on the full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is untrained.
    Ties go to the language that sorts first. All rows are returned, including duplicates. Existing columns with the
    output names are overwritten, and empty input yields empty output. Requires no shuffle.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in slice_texts(texts)]
        )

    return with_struct_fields(docs, predict_udf("text"))
