"""Tests that ProbMinHash signatures match their definition and duplicate clusters match a brute-force reference."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from wordtide.llm import queries
from wordtide.llm.arrays import GOLDEN_RATIO_64, mix64
from wordtide.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wordtide.llm.prob_minhash import probability_jaccard, compute_signatures
from wordtide.llm.words import Words

SHORT_TEXTS = st.lists(st.sampled_from("abcde"), max_size=25).map(" ".join)


def shingles(text, width=5):
    words = words_of(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(left, right):
    """Compute probability Jaccard similarity from its definition, grouping shingles with equal weights."""
    weights = Counter((left[key], right[key]) for key in left | right)
    shared = [(x, y, count) for (x, y), count in weights.items() if x and y]
    return sum(
        count / sum(n * max(a / x, b / y) for (a, b), n in weights.items())
        for x, y, count in shared
    )


def brute_force_dedup(texts):
    bags = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (src, dst)
        for src, dst in candidate_pairs
        if similarity(bags[src], bags[dst]) >= 0.8 - 1e-9
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_connected_components(texts, edges).items()
    ]


def replace_random_words(rng, words, n_edits):
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


@settings(deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_probability_jaccard_matches_definition(left, right):
    actual = probability_jaccard(Words(pa.array([left, right])).shingles(2), 0, 1)
    assert actual == pytest.approx(similarity(shingles(left, 2), shingles(right, 2)))


@settings(deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS)
def test_early_stopping_does_not_change_signature(text, other_text):
    bags = Words(pa.array([other_text, text])).shingles(2)
    keys, counts = bags.of(1)
    hashes = mix64(keys + GOLDEN_RATIO_64 * np.arange(1, 400, dtype=np.uint64)[:, None])
    times = -np.log(((hashes >> 32) + 0.5) / 2**32).cumsum(axis=0) / counts
    registers = (hashes & 0xFFFFFFFF) * 8 >> 32
    expected = [
        keys[np.where(registers == register, times, np.inf).min(axis=0).argmin()]
        for register in range(8)
    ]
    assert compute_signatures(bags, 8)[1].tolist() == expected


@pytest.mark.parametrize(
    "other",
    ["a b c d", "a a a a a a a a b c d", "a b b b x", "a a a a b b c c d d", "x y"],
)
def test_register_match_rate_approximates_probability_jaccard(other):
    bags = Words(pa.array(["a a b c d", other])).shingles(1)
    left_signature, right_signature = compute_signatures(bags, 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        probability_jaccard(bags, 0, 1), abs=0.03
    )


def test_corpus_clusters_match_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        {doc.doc_id: doc.text for doc in read_rows(small_dir, "documents")}
    )
    assert not all(is_kept for _, _, is_kept in expected)
    assert_rows_equal(queries.near_duplicate_classes(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("session", "banding"),
    [
        ("strained_spark", SimilarityConfig()),
        ("spark", SimilarityConfig(n_bands=12, band_registers=1)),
    ],
)
def test_matches_brute_force_with_skewed_buckets_chains_and_edge_cases(
    request, session, banding
):
    rng = Random(0)
    base = generate_words(rng, 150)
    chain = [generate_words(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    dissimilar = [replace_random_words(rng, base, 6) for _ in range(20)]
    variants = [
        *chain,
        *dissimilar,
        *(replace_random_words(rng, words, 2) for words in dissimilar),
        *[dissimilar[0]] * 30,
    ]
    variants += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(60)]
    variants = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS,
        "twice\nthe  same",
        LONG_TEXT[:-500],
        LONG_TEXT[:100_000],
    ]
    texts = dict(
        zip(rng.sample(range(-999, 999), len(variants)), variants, strict=True)
    )
    docs = documents(request.getfixturevalue(session), texts.values(), texts)
    assert_rows_equal(
        find_near_duplicates(docs, banding, block_texts=16), brute_force_dedup(texts)
    )


def test_deduplicates_pair_at_threshold_and_handles_null_and_duplicate_ids(spark):
    words, other_words = (generate_words(Random(seed), 104) for seed in (1, 2))
    texts = [words, words, words, words[:84], other_words, other_words[:83], ["~"]]
    docs = with_conflicting_columns(
        documents(spark, map(" ".join, texts), [None, 1, 1, 2, 3, 4, 4]),
        ["kept", "class_id"],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(1, "extra"), (3, "extra"), (4, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])
