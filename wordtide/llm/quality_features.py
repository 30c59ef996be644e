"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import row_sums, slice_texts
from wordtide.llm.words import Words

# ASCII character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>",
    "()[]{}",
    "\"'`",
    "+-/=@\\^_~",
    "".join(map(chr, [*range(0x09), *range(0x0E, 0x20)])),
)
BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
        for byte in range(256)
    ],
    np.float64,
)
# Inclusive ranges of word length in bytes, each measured as a fraction of a text's words.
WORD_LENGTH_BINS = ((1, 1), (2, 3), (4, 7), (8, 19), (20, np.inf))
# Word n-gram sizes for which the duplicate ratio is measured.
REPEAT_NGRAM_SIZES = (1, 2, 5)

N_RATIO_FEATURES = (
    len(CHARACTER_CLASSES) + len(WORD_LENGTH_BINS) + len(REPEAT_NGRAM_SIZES) + 1
)
N_FEATURES = 2 * N_RATIO_FEATURES + 2


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` finite values per text. Null text is treated as empty."""
    feature_batches = [
        _compute_features(Words(texts[row_slice])) for row_slice in slice_texts(texts)
    ]
    return np.concatenate([np.zeros((0, N_FEATURES)), *feature_batches])


def _compute_features(words: Words) -> np.ndarray:
    n_bytes = np.maximum(np.diff(words.bounds), 1)
    n_words = np.maximum(words.counts, 1)
    byte_histograms = [
        np.bincount(words.data[start:end], minlength=256)
        for start, end in pairwise(words.bounds.tolist())
    ]
    lengths = words.ends - words.starts
    is_consecutive_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_consecutive_repeat[words.offsets] = False
    ratios = np.column_stack(
        [
            np.array(byte_histograms) @ BYTE_CLASS_MATRIX / n_bytes[:, None],
            *(
                row_sums((lengths >= low) & (lengths <= high), words.offsets) / n_words
                for low, high in WORD_LENGTH_BINS
            ),
            *(
                _duplicate_ngram_ratio(words, ngram_size)
                for ngram_size in REPEAT_NGRAM_SIZES
            ),
            row_sums(is_consecutive_repeat, words.offsets) / n_words,
        ]
    )
    # Square-root features let a linear model weight changes near zero differently from changes at high ratios.
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log(n_words), 1 / np.sqrt(n_words)]
    )


def _duplicate_ngram_ratio(words: Words, ngram_size: int) -> np.ndarray:
    return 1 - np.diff(words.shingles(ngram_size).offsets) / np.maximum(
        words.counts - ngram_size + 1, 1
    )
