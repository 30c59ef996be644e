"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

A single packing plan is computed from the corpus-wide histogram of piece lengths. Each piece's placement is then
derived from its rank among pieces of the same length, so no task holds more than its own rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from wordtide.llm.frames import temp_column_name, stored, with_struct_fields
from wordtide.llm.packing_plan import Pattern, plan_sequences
from wordtide.llm.tokens import DocumentEncoder, ids_crc32

MAX_SEQUENCE_LENGTH = 2048
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"

# Maximum number of ranking groups in addition to one per length. Bounds the broadcast table of group offsets.
MAX_RANK_GROUPS = 1 << 16
MIN_RANK_GROUP_ROWS = 128


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``capacity`` tokens; only the last piece may be shorter.

    Each output row has ``doc_id``, the ``piece`` index, the ``start`` token offset in the document, ``length``,
    ``token_ids`` and their checksum ``ids_crc32``. Null or empty text yields one piece containing only the end token.
    Every input row is treated as a document, including duplicates and rows with a null id. Other columns are ignored,
    and empty input yields no pieces.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, token_ids, offsets in encoder.encode(batch["text"]):
                n_pieces = (np.diff(offsets) + capacity - 1) // capacity
                doc_idx = lengths_to_row_indices(n_pieces)
                piece_idx = concat_ranges(0, n_pieces)
                piece_offsets = np.append(
                    offsets[doc_idx] + piece_idx * capacity, offsets[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_offsets),
                        "ids_crc32": ids_crc32(token_ids, piece_offsets),
                        "token_ids": to_list_array(token_ids, piece_offsets),
                    }
                )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in hash
    order, so the result is independent of partitioning; duplicate rows each get their own position. Existing
    ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(pieces, capacity)
    rank_col = temp_column_name()
    return with_struct_fields(
        _rank_by_length(pieces, histogram, rank_col),
        _rank_to_placement(plan_sequences(histogram), rank_col),
    ).drop(rank_col)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        flatten(pieces["token_ids"]).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in pieces.groupBy(length_bin).count().collect():
        histogram[length] = n_pieces
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_by_length(
    pieces: DataFrame, histogram: np.ndarray, rank_col: str
) -> DataFrame:
    """Add a unique zero-based rank by ascending length. Frequent lengths are salted into groups to avoid skew."""
    rows_per_group = max(
        MIN_RANK_GROUP_ROWS, int(histogram.sum()) // MAX_RANK_GROUPS + 1
    )
    n_salts = histogram // rows_per_group + 1
    length = col("length").cast("int")
    group_col = temp_column_name()
    group_offset_col = temp_column_name()
    salt = pmod(xxhash64("*"), lit(n_salts)[length])
    salted_df = pieces.withColumn(
        group_col, lit(lengths_to_offsets(n_salts))[length] + salt
    )
    n_preceding = F.sum("count").over(Window.orderBy(group_col)) - col("count")
    group_offsets_df = (
        salted_df.groupBy(group_col)
        .count()
        .select(group_col, n_preceding.alias(group_offset_col))
    )
    rank_in_group = row_number().over(
        Window.partitionBy(group_col).orderBy("doc_id", "piece", xxhash64("*"))
    )
    return (
        salted_df.join(broadcast(group_offsets_df), group_col)
        .withColumn(rank_col, col(group_offset_col) + rank_in_group - 1)
        .drop(group_col, group_offset_col)
    )


def _rank_to_placement(patterns: list[Pattern], rank_col: str) -> Column:
    """Map each rank to a sequence id and offset. A run is the range of ranks for one length in one pattern."""
    runs, first_sequence_id = [], 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(pieces.items(), reverse=True):
            runs.append((length, copies, n_sequences, first_sequence_id, offset))
            offset += length * copies
        first_sequence_id += n_sequences
    lengths, copies, n_sequences, first_sequence_ids, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = lengths_to_offsets(copies * n_sequences)

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_idx, copy_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run_idx], copies[run_idx]
        )
        fields = [
            first_sequence_ids[run_idx] + sequence_idx,
            offsets[run_idx] + copy_idx * lengths[run_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_placement(rank_col)
