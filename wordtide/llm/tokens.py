"""Tokenize full texts with a ``tokenizers`` file, encoding each distinct word only once per batch."""

import os
import string
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from wordtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    as_numpy,
    list_offsets,
    get_text_buffers,
    slice_texts,
)

# Larger batches contain more duplicate words, which are only encoded once.
ENCODE_BYTES = 24 << 20

# Every whitespace character starts with one of these bytes in UTF-8.
MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))

# Cannot occur inside a chunk, because the chunk would be split at the space.
CHUNK_SEPARATOR = "\x01 ~"
CHUNKS_PER_CALL = 128

PROBE_TEXTS = [
    "It's a  test, of 12 words: \n\n naïve   Σίσυφος 漢字 !? ",
    " in the end",
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_chunks(
    texts: pa.Array, encode_chunks: Callable[[list[str]], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of the texts in batches, preserving order. Null texts are treated as empty.

    Texts are split at boundaries that no token spans: before a space followed by a visible character, and between a
    letter and a punctuation mark. ``encode_chunks`` receives the distinct chunks, whose ids are reassembled per text.
    """
    for row_slice in slice_texts(texts, ENCODE_BYTES):
        chunk_batches = [
            _split_into_chunks(texts[row_slice][sub_slice])
            for sub_slice in slice_texts(texts[row_slice])
        ]
        dict_encoded = pa.concat_arrays(
            [chunks for chunks, _ in chunk_batches]
        ).dictionary_encode()
        chunk_token_ids = encode_chunks(
            as_numpy(dict_encoded.dictionary.cast(pa.string())).tolist()
        )
        n_processed = 0
        for chunks, chunk_offsets in chunk_batches:
            ids = chunk_token_ids.take(
                dict_encoded.indices[n_processed : n_processed + len(chunks)]
            )
            n_processed += len(chunks)
            yield to_list_array(ids.flatten(), list_offsets(ids)[chunk_offsets])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_idx] = ~MAY_BE_WHITESPACE[data[space_idx + 1]]
    punctuation_idx = np.flatnonzero(IS_PUNCTUATION.take(data[1:])) + 1
    is_boundary[punctuation_idx] = IS_LETTER[data[punctuation_idx - 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


class DocumentEncoder:
    """Tokenizes texts on the executors and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast. No other special tokens are added, and special token strings
    in the input are encoded as plain text. Tokenizers that do not encode each word independently are rejected.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        expected_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch(
                PROBE_TEXTS, add_special_tokens=False
            )
        ]
        (chunked_ids,) = encode_by_chunks(
            pa.array(PROBE_TEXTS), lambda chunks: _encode_chunks(tokenizer, chunks)
        )
        if chunked_ids.to_pylist() != expected_ids:
            raise ValueError(
                f"the tokens of {tokenizer_path} depend on neighbouring words"
            )
        self.end_id = end_id
        self.highest_id = max(end_id, tokenizer.token_to_id(CHUNK_SEPARATOR) - 1)
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text offsets for each batch of texts."""
        self._tokenizer = self._tokenizer or _load_tokenizer(self._definition.value)
        n_processed = 0
        for id_lists in encode_by_chunks(
            texts, lambda chunks: _encode_chunks(self._tokenizer, chunks)
        ):
            offsets = list_offsets(id_lists)
            ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self.end_id)
            yield slice(
                n_processed, n_processed + len(id_lists)
            ), ids, offsets + np.arange(len(offsets))
            n_processed += len(id_lists)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    tokenizer.add_tokens([AddedToken(CHUNK_SEPARATOR, normalized=False)])
    return tokenizer


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> pa.ListArray:
    """Encode chunks in batches joined by a separator token, since per-call overhead dominates for short words."""
    texts = (
        CHUNK_SEPARATOR.join(chunks[start : start + CHUNKS_PER_CALL]) + CHUNK_SEPARATOR
        for start in range(0, len(chunks), CHUNKS_PER_CALL)
    )
    id_batches = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
    is_separator = ids == tokenizer.token_to_id(CHUNK_SEPARATOR)
    return to_list_array(
        ids[~is_separator],
        np.append(0, np.flatnonzero(is_separator) - np.arange(len(chunks))),
    )


def ids_crc32(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the unsigned CRC-32 of each row's token ids, serialized as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<i4", copy=False)
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )
