"""Tests that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

from base64 import b64decode, b64encode
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.builders import make_df, read_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_tokens import TEXT_FRAGMENTS
from wordtide.llm import queries
from wordtide.llm.bpe import SPLIT_PATTERN, BytePairCodec
from wordtide.llm.tokens import get_tokenizer_path


def make_tiktoken_encoder(path):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, path, texts):
    codec = BytePairCodec(spark, path)
    encode = make_tiktoken_encoder(path)
    encoded_df = with_conflicting_columns(documents(spark, texts), ["ids"]).withColumn(
        "ids", codec.encode("text")
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_edge_cases_and_varied_word_lengths(spark, name):
    rng = Random(0)
    fuzz_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    words = [
        "".join(rng.choices(alphabet, k=size))
        for size in [*range(300), 20_000]
        for alphabet in ("e", "ethré")
    ]
    assert_round_trip(
        spark, get_tokenizer_path(name), EDGE_CASE_TEXTS + fuzz_texts + words
    )


def test_ties_merge_leftmost_and_unreachable_tokens_only_match_whole_words(
    spark, tmp_path
):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aaa",
        b"aa",
        b"ab",
        b"baa",
        b"bb",
        b"abab",
        b"cbc",
    ]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (b64encode(token), n) for n, token in enumerate(tokens))
    )
    rng = Random(1)
    texts = [
        "cbc",
        "cbcc",
        *("".join(rng.choices("aabbc", k=size)) for size in range(400)),
    ]
    assert_round_trip(spark, str(tmp_path / "ranks"), texts)


def test_invalid_token_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    df = make_df(
        spark,
        enumerate([None, [64, None], [-1], [10**6], [], [64]]),
        "number long, ids array<long>",
    )
    assert_rows_equal(
        df.select("number", codec.decode(col("ids"))),
        enumerate([None, None, None, None, b"", b"a"]),
    )


@pytest.mark.parametrize("texts", [None, [], [None, "", "a", "a"]])
def test_round_trip_digests_match_tiktoken_ids_and_source_text(
    spark, small_dir, tmp_path, texts
):
    data_dir = small_dir if texts is None else str(tmp_path)
    if texts is not None:
        documents(spark, texts, [None] * len(texts)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    encode = make_tiktoken_encoder(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    expected = []
    for doc_id, text, *_ in read_rows(data_dir, "documents"):
        token_ids = encode(text or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.byte_pair_round_trip(spark, data_dir), expected)
