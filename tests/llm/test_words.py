"""Tests that vectorized word splitting and shingling match a pure Python reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from wordtide.llm.arrays import slice_by_size
from wordtide.llm.words import Words

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    "\x08",
    "\x0e",
    "\u00a0",
    "abcdefgh",
    " ",
    " ",
    "\t",
    "\n",
    "\r",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_hashes_depend_only_on_bytes(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spaced()[0] == b"".join(word + b" " for word in expected)
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_shingles_are_counted_within_each_text(texts, width):
    shingle_bags = Words(pa.array(texts, pa.string())).shingles(width)
    for i, words in enumerate(map(words_of, texts)):
        expected = Counter(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        )
        assert sorted(shingle_bags.of(i)[1]) == sorted(expected.values())


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes, limit):
    chunks = [
        sizes[row_slice]
        for row_slice in slice_by_size(np.array(sizes, np.int64), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)
