"""Byte-level BPE encoding and decoding using a token rank file."""

from base64 import b64decode
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wordtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    get_text_buffers,
)
from wordtide.llm.merge_tree import MAX_FOREST_WIDTH, NO_RANK, merge_forest, merge_piece
from wordtide.llm.tokens import encode_by_chunks

# GPT-2's pre-tokenization pattern. BPE merges are applied to each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNKS_PER_STEP = 1 << 16
IDS_PER_STEP = 1 << 18
MAX_LEAVES_PER_FOREST = 1 << 17


class BytePairCodec:
    """BPE codec backed by a rank file. Each line has a Base64 token and its rank, which is also its token id.

    The file is read on the driver and broadcast. Rows are processed independently with no shuffle, so duplicate
    rows, extra columns and empty tables need no special handling. ``encode`` and ``decode`` return column
    expressions. Tasks that process the ids further should call ``encode_texts`` and ``decode_ids`` directly to
    avoid a round trip through the JVM.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = (
            line.split()
            for line in Path(ranks_path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= NO_RANK
        ):
            raise ValueError(
                f"{ranks_path} must rank every single byte, and have no rank from {NO_RANK} on"
            )
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._merges = spark.sparkContext.broadcast(_merges(ranks))
        self._encoder = self._tokens = None

    def encode_texts(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids in input order, in batches of complete texts.

        Null and empty texts produce no tokens. When pairs tie on rank, the leftmost is merged first.
        """
        self._encoder = self._encoder or _ChunkEncoder(
            self._ranks.value, self._merges.value
        )
        return encode_by_chunks(texts, self._encoder.encode)

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        if self._tokens is None:
            id_to_token = {rank: token for token, rank in self._ranks.value.items()}
            self._tokens = pa.array(
                [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
                pa.binary(),
            )
        # Out-of-range ids map to the trailing null sentinel. The unsigned view makes this cover negative ids too.
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)
        )
        token_lists = to_list_array(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1)),
            list_offsets(id_lists),
        )
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(token_lists, pa.scalar(b"")), None
        )

    def encode(self, text: Column | str) -> Column:
        """Apply ``encode_texts`` to a column as an Arrow UDF."""

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(self.encode_texts(texts)))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Apply ``decode_ids`` to a column as an Arrow UDF."""

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            batches = slice_by_size(np.diff(list_offsets(id_lists)), IDS_PER_STEP)
            return pa.concat_arrays(
                [self.decode_ids(id_lists[batch]) for batch in batches]
            )

        return decode(ids)


def _merges(ranks: dict[bytes, int]) -> np.ndarray:
    """Build the merge table: one (left id, right id, merged id) row for each split of a token into two tokens."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


class _ChunkEncoder:
    """BPE encoder that holds the lookup tables for a single task."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))
        self._merged_ids = np.append(merges[:, 2], np.int32(NO_RANK))

    def encode(self, chunks: list[str]) -> pa.ListArray:
        """Return the token ids for each chunk."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            matches = list(map(self._split, chunks[start : start + CHUNKS_PER_STEP]))
            ids = self._encode_pieces(
                *get_text_buffers(
                    pa.array(list(chain.from_iterable(matches)), pa.string())
                )
            )
            chunk_offsets = lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
            encoded.append(
                to_list_array(ids.flatten(), list_offsets(ids)[chunk_offsets])
            )
        return pa.concat_arrays(encoded)

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Look up in-vocabulary pieces and merge the rest: short ones batched by width, long ones individually."""
        pieces = to_binary_array(data, offsets)
        lengths = np.diff(offsets)
        vocab_indices = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        widths = np.where(
            vocab_indices < 0, 1 << np.frexp(lengths)[1].astype(np.int64), 0
        )
        in_vocab_rows = np.flatnonzero(vocab_indices >= 0)
        long_rows = np.flatnonzero(widths > MAX_FOREST_WIDTH)
        row_order = [in_vocab_rows, long_rows]
        encoded = [
            to_list_array(
                self._token_ids[vocab_indices[in_vocab_rows]],
                np.arange(len(in_vocab_rows) + 1),
            ),
            pa.array(
                [merge_piece(pieces[row].as_py(), self._ranks) for row in long_rows],
                pa.list_(pa.int32()),
            ),
        ]
        for width in (2 << shift for shift in range(MAX_FOREST_WIDTH.bit_length() - 1)):
            bucket_rows = np.flatnonzero(widths == width)
            for rows in (
                bucket_rows[batch]
                for batch in slice_by_size(widths[bucket_rows], MAX_LEAVES_PER_FOREST)
            ):
                byte_ids = np.full((len(rows), width), -1, np.int32)
                valid_mask = np.arange(width) < lengths[rows, None]
                byte_ids[valid_mask] = self._byte_ids[
                    data[concat_ranges(offsets[rows], lengths[rows])]
                ]
                ids = merge_forest(byte_ids, self._pair_ranks)
                row_order.append(rows)
                encoded.append(
                    to_list_array(
                        ids[ids >= 0], lengths_to_offsets((ids >= 0).sum(axis=1))
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(row_order), kind="stable")
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged_ids[self._pairs.get_indexer(self._pair_keys(left, right))]

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (NO_RANK + 2) + right
