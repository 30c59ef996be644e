"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, plain_tokenizer
from wordtide.llm.tokens import DocumentEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"aZé1.,'~!\x01\x1c  \n\t\u00a0\u2003\u3000\u0301Σİ漢😀",
    "'s",
    "ll",
    " the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    encoder = DocumentEncoder(spark, get_tokenizer_path(name), end_id=2)

    @settings(deadline=None, max_examples=300)
    @given(TRICKY_TEXTS)
    @example(EDGE_CASE_TEXTS)
    def assert_matches_reference(texts):
        batches = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist()
            for _, token_ids, offsets in batches
            for start, end in pairwise(offsets)
        ]
        assert actual == reference_token_ids(name, texts, 2)

    assert_matches_reference()


def test_rejects_tokenizer_with_multi_word_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_str(plain_tokenizer("byte_bpe_50k.json").to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.add_tokens([" in the"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="neighbouring words"):
        DocumentEncoder(spark, str(tmp_path / "phrases.json"), end_id=0)
