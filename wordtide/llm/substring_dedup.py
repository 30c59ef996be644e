"""Deduplicate substrings across documents using a prefix-partitioned, word-level suffix tree.

Construction follows "ERA" (Mansour et al., VLDB 2011): variable-length prefixes partition the suffixes into task-sized
groups, and each group expands only the suffixes that are still candidates. A deep node is one at a depth of at least
``min_words`` words.

1. Every suffix is shuffled to its group as a fingerprint of its first ``min_words`` words and the preceding word. The
   group marks the suffixes under deep nodes shared by multiple documents, and flags which of those nodes are
   left-diverse. A maximal repeat can start only there; any other deep node continues one that starts a word earlier.
2. The suffixes under left-diverse nodes are shuffled again, with their text. Each group builds its subtrees from
   the actual words, and each deep internal node emits a repeat for every document under it except the earliest.

A suffix's text extends to the end of the repeated passage, or to where the next candidate suffix takes over. The
shuffled text is therefore proportional to the duplicated text. A long repeat with other repeats starting inside it is
found as overlapping spans, which are merged at the end.

A false fingerprint match only costs extra work, since step 2 compares words. A repeat can be truncated only if
different preceding words have a 32-bit hash collision.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from wordtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
    slice_texts,
)
from wordtide.llm.frames import (
    deduplicate_by_id,
    temp_column_name,
    stored,
    with_struct_fields,
)
from wordtide.llm.suffix_groups import SuffixGroups, plan_groups
from wordtide.llm.suffix_tree import SubtreeBuilder
from wordtide.llm.words import Words, compute_rolling_hashes

MIN_WORDS = 13
GROUP_SUFFIXES = 1 << 21
# Suffixes from this many bytes of text are packed into one shuffle row per group.
PACKED_BATCH_BYTES = 4 << 20

PACKED_SUFFIXES_SCHEMA = (
    "group int, fingerprints binary, doc_steps binary, places binary"
)
PACKED_MARKS_SCHEMA = "group int, doc_ids array<long>, marks array<array<int>>"
LEAVES_SCHEMA = "group int, label binary, doc_id long, starts array<int>, length int"
REPEATS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "starts": pa.list_(pa.int32()), "length": pa.int32()}
)
REMOVAL_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_group: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words found in a document with a lower ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them. Spans are matched against the original input, and
    repetition within a document is ignored. A task holds about ``suffixes_per_group`` suffixes, roughly 60 bytes each.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans, in words) and ``kept_text``, which preserves
    whitespace and equals ``text`` if nothing was removed. A null text has no words and stays null; long texts are never
    truncated. Rows with a null id are dropped, and rows are first deduplicated by id, keeping the minimum text.
    Existing columns with the added names are overwritten. Empty input produces an empty result.
    """

    @arrow_udf(REMOVAL_SCHEMA)
    def remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_spans(texts[row_slice], repeats[row_slice])
                for row_slice in slice_texts(texts)
            ]
        )

    docs = deduplicate_by_id(docs, "doc_id", "text")
    repeats_col = temp_column_name()
    repeats = _find_repeats(
        docs.select(col("doc_id").cast("long"), "text"), min_words, suffixes_per_group
    )
    repeats_by_doc = repeats.groupBy("doc_id").agg(
        collect_list(struct("starts", "length")).alias(repeats_col)
    )
    return with_struct_fields(
        docs.join(repeats_by_doc, "doc_id", "left"), remove_repeats("text", repeats_col)
    ).drop(repeats_col)


def _find_repeats(
    texts: DataFrame, min_words: int, suffixes_per_group: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    groups = plan_groups(texts, min_words, suffixes_per_group)

    def repartition_by_group(df: DataFrame) -> DataFrame:
        return df.repartitionById(groups.n_groups, "group")

    packed_suffixes = texts.mapInArrow(
        lambda batches: _pack_suffixes(batches, groups), PACKED_SUFFIXES_SCHEMA
    )
    packed_marks = repartition_by_group(packed_suffixes).mapInArrow(
        lambda batches: _mark_deep_suffixes(batches, groups), PACKED_MARKS_SCHEMA
    )
    marks = stored(
        repartition_by_group(packed_marks).mapInArrow(
            _merge_mark_batches, "doc_id long, marks array<int>"
        )
    )
    # Map-side combining of leaves depends on row order, so sort to keep task retries deterministic.
    marked_texts = texts.join(marks, "doc_id").sortWithinPartitions("doc_id")
    leaves = marked_texts.mapInArrow(
        lambda batches: _emit_leaves(batches, groups), LEAVES_SCHEMA
    )
    sorted_leaves = repartition_by_group(leaves).sortWithinPartitions("label")
    return sorted_leaves.mapInArrow(
        lambda batches: _traverse_suffix_tree(batches, min_words),
        "doc_id long, starts array<int>, length int",
    )


def _pack_suffixes(
    batches: Iterator[pa.RecordBatch], groups: SuffixGroups
) -> Iterator[pa.RecordBatch]:
    """Pack suffixes by group. ``places`` holds twice the word index in the document, plus 1 if the prefix is hot.

    A prefix that is still hot at maximum depth is already a deep node, so its suffixes do not need to be co-located
    and are distributed by document id instead.
    """
    for batch in batches:
        for row_slice in slice_texts(batch["text"], PACKED_BATCH_BYTES):
            words = Words(batch["text"][row_slice])
            starts, doc_idx = words.windows(groups.max_depth)
            if not len(starts):
                continue
            doc_ids = batch["doc_id"][row_slice].to_numpy()[doc_idx]
            group_ids, is_hot = groups.route(words, starts)
            group_ids[is_hot] = groups.deal(doc_ids[is_hot])
            fingerprints = (
                compute_rolling_hashes(words.hashes, groups.max_depth)[starts] << 32
                | words.hashes[starts - 1] >> 32
            )
            positions = (2 * (starts - words.offsets[doc_idx]) + is_hot).astype(
                np.int32
            )
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(groups.n_groups)), kind="stable"
            )
            group_ids, fingerprints, doc_ids, positions = (
                group_ids[order],
                fingerprints[order],
                doc_ids[order],
                positions[order],
            )
            group_offsets = run_offsets(group_ids)
            spans = [
                slice(start, end) for start, end in pairwise(group_offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "group": group_ids[group_offsets[:-1]],
                    "fingerprints": to_binary_array(
                        fingerprints, fingerprints.itemsize * group_offsets
                    ),
                    "doc_steps": [
                        _compress_array(np.diff(doc_ids[span], prepend=0))
                        for span in spans
                    ],
                    "places": [_compress_array(positions[span]) for span in spans],
                }
            )


def _compress_array(values: np.ndarray) -> bytes:
    return pa.compress(values, "zstd", asbytes=True)


def _decompress_array(data: pa.Scalar, n_values: int, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data.as_buffer(), n_values * np.dtype(dtype).itemsize, "zstd"),
        dtype,
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Unpack a group's suffixes into fingerprints, document ids and encoded positions, sorted by fingerprint."""
    columns = [[np.zeros(0, dtype)] for dtype in (np.uint64, np.int64, np.int32)]
    for batch in batches:
        for fingerprints, doc_id_deltas, positions in zip(
            batch["fingerprints"], batch["doc_steps"], batch["places"], strict=True
        ):
            fingerprints = np.frombuffer(fingerprints.as_py(), np.uint64)
            columns[0].append(fingerprints)
            columns[1].append(
                np.cumsum(_decompress_array(doc_id_deltas, len(fingerprints), np.int64))
            )
            columns[2].append(_decompress_array(positions, len(fingerprints), np.int32))
    order = np.argsort(np.concatenate(columns[0]))
    return [np.concatenate(columns.pop(0))[order] for _ in range(3)]


def _mark_deep_suffixes(
    batches: Iterator[pa.RecordBatch], groups: SuffixGroups
) -> Iterator[pa.RecordBatch]:
    """Mark a group's suffixes under deep nodes. A mark is twice the word index, plus 1 if the node is left-diverse.

    A group has only a few marks per document, so they are packed into one shuffle row per group of documents.
    """
    fingerprints, doc_ids, positions = _unpacked(batches)
    node_offsets = run_offsets(fingerprints >> 32)
    node_ids = np.repeat(
        np.arange(len(node_offsets) - 1, dtype=np.int32), np.diff(node_offsets)
    )
    pair_idx = np.flatnonzero(node_ids[1:] == node_ids[:-1])
    is_shared, is_left_diverse = np.zeros((2, len(node_offsets)), bool)
    is_shared[node_ids[pair_idx[doc_ids[pair_idx] != doc_ids[pair_idx + 1]]]] = True
    is_left_diverse[
        node_ids[pair_idx[fingerprints[pair_idx] != fingerprints[pair_idx + 1]]]
    ] = True
    is_left_diverse[node_ids[positions == 0]] = True
    deep_idx = np.flatnonzero(is_shared[node_ids] | (positions & 1 == 1))
    doc_ids, marks = _group_marks_by_document(
        doc_ids[deep_idx], positions[deep_idx] | is_left_diverse[node_ids[deep_idx]]
    )
    order = np.argsort(groups.deal(doc_ids))
    group_ids = groups.deal(doc_ids[order])
    group_offsets = run_offsets(group_ids)
    packed_columns = {
        "doc_ids": to_list_array(doc_ids[order], group_offsets),
        "marks": to_list_array(marks.take(order), group_offsets),
    }
    yield pa.record_batch({"group": group_ids[group_offsets[:-1]], **packed_columns})


def _merge_mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids = [np.zeros(0, np.int64)]
    marks = [np.zeros(0, np.int32)]
    for batch in batches:
        mark_lists = batch["marks"].flatten()
        doc_ids.append(
            np.repeat(
                batch["doc_ids"].flatten().to_numpy(), np.diff(list_offsets(mark_lists))
            )
        )
        marks.append(mark_lists.flatten().to_numpy())
    yield pa.record_batch(
        list(_group_marks_by_document(np.concatenate(doc_ids), np.concatenate(marks))),
        ["doc_id", "marks"],
    )


def _group_marks_by_document(
    doc_ids: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    order = np.argsort(doc_ids)
    doc_offsets = run_offsets(doc_ids[order])
    return doc_ids[order[doc_offsets[:-1]]], to_list_array(marks[order], doc_offsets)


def _emit_leaves(
    batches: Iterator[pa.RecordBatch], groups: SuffixGroups
) -> Iterator[pa.RecordBatch]:
    """Emit the suffixes that may start a repeat as leaves labeled with their text.

    Identical suffixes in a slice end at the same node, so only the earliest document's is shuffled with its label. The
    rest are known full-length repeats and are distributed by document id with a null label. This prevents a frequent
    passage from skewing a group.
    """
    for batch in batches:
        for row_slice in slice_texts(batch["text"], PACKED_BATCH_BYTES // 2):
            words = Words(batch["text"][row_slice])
            starts, lengths, group_ids = _find_candidate_suffixes(
                words, batch["marks"][row_slice], groups
            )
            normalized_text, offsets = words.spaced()
            spans = zip(
                offsets[starts].tolist(),
                offsets[starts + lengths].tolist(),
                strict=True,
            )
            labels = pa.array(
                (normalized_text[start:end] for start, end in spans),
                pa.binary(),
                size=len(starts),
            )
            labels = labels.dictionary_encode()
            doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
            label_ids = labels.indices.to_numpy()
            doc_ids = batch["doc_id"][row_slice].to_numpy()[doc_idx]
            order = np.lexsort((doc_ids, label_ids))
            leaf_offsets = run_offsets(label_ids[order], doc_ids[order])
            leaf_idx = order[leaf_offsets[:-1]]
            is_duplicate = np.diff(label_ids[leaf_idx], prepend=-1) == 0
            yield pa.record_batch(
                {
                    "group": np.where(
                        is_duplicate,
                        groups.deal(doc_ids[leaf_idx]),
                        group_ids[leaf_idx],
                    ),
                    "label": labels.dictionary.take(
                        pa.array(label_ids[leaf_idx], mask=is_duplicate)
                    ),
                    "doc_id": doc_ids[leaf_idx],
                    "starts": to_list_array(
                        (starts - words.offsets[doc_idx])[order].astype(np.int32),
                        leaf_offsets,
                    ),
                    "length": lengths[leaf_idx].astype(np.int32),
                }
            )


def _find_candidate_suffixes(
    words: Words, marks: pa.Array, groups: SuffixGroups
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, length and group of each suffix that begins a run of deep suffixes.

    The suffix after one with a hot prefix also begins a run. This truncates hot suffixes to equal length so that they
    can be combined.
    """
    flat_marks = marks.flatten().to_numpy()
    marked_idx = words.offsets[lengths_to_row_indices(np.diff(list_offsets(marks)))] + (
        flat_marks >> 1
    )
    is_deep, is_start = np.zeros((2, len(words.starts) + 1), bool)
    is_deep[marked_idx], is_start[marked_idx] = True, flat_marks & 1
    left_diverse_idx = np.flatnonzero(is_start)
    is_start[left_diverse_idx[groups.route(words, left_diverse_idx)[1]] + 1] = True
    is_start = is_deep & (is_start | ~np.roll(is_deep, 1))
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(is_start | ~is_deep)
    lengths = (
        stops[np.searchsorted(stops, starts, "right")] - starts + groups.max_depth - 1
    )
    return starts, lengths, groups.route(words, starts)[0]


def _traverse_suffix_tree(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    builder = SubtreeBuilder(min_words)

    def flush_repeats() -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(builder.take_repeats(), pa.struct(REPEATS_SCHEMA))
        )

    for batch in batches:
        yield batch.filter(batch["label"].is_null()).select(REPEATS_SCHEMA.names).cast(
            REPEATS_SCHEMA
        )
        leaves = batch.filter(batch["label"].is_valid())
        flat_starts = leaves["starts"].flatten().to_numpy().tolist()
        starts = (
            flat_starts[start:end]
            for start, end in pairwise(list_offsets(leaves["starts"]).tolist())
        )
        labels, doc_ids, lengths = (
            leaves[name].to_numpy(False).tolist()
            for name in ("label", "doc_id", "length")
        )
        for leaf in zip(labels, doc_ids, starts, lengths, strict=True):
            builder.add(*leaf)
        yield flush_repeats()
    builder.finish()
    yield flush_repeats()


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    """Merge each text's repeats into maximal spans and remove them along with their trailing whitespace."""
    words = Words(texts)
    span_starts, span_ends = _merge_repeated_spans(words, repeats)
    doc_idx = np.searchsorted(words.offsets, span_starts, "right") - 1
    span_offsets = np.searchsorted(span_starts, words.offsets)
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], words.bounds[doc_idx + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_text = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_text = to_binary_array(
        kept_text,
        words.bounds - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[doc_idx], span_ends - span_starts],
        ["start", "length"],
    )
    fields = {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        "removed_spans": to_list_array(spans, span_offsets),
        "kept_text": pc.if_else(texts.is_valid(), kept_text, None),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_repeated_spans(
    words: Words, repeats: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's repeats into maximal spans and return their start and exclusive end word indices."""
    start_lists, lengths = repeats.flatten().flatten()
    repeat_idx = lengths_to_row_indices(np.diff(list_offsets(start_lists)))
    starts = (
        words.offsets[lengths_to_row_indices(np.diff(list_offsets(repeats)))][
            repeat_idx
        ]
        + start_lists.flatten().to_numpy()
    )
    ends = starts + lengths.to_numpy()[repeat_idx]
    n_positions = len(words.starts) + 1
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=n_positions)
            - np.bincount(ends, minlength=n_positions)
        )
        > 0
    )
    is_prev_covered = np.roll(is_covered, 1)
    continues_span = is_covered & is_prev_covered
    continues_span[words.offsets] = False
    return np.flatnonzero(is_covered & ~continues_span), np.flatnonzero(
        is_prev_covered & ~continues_span
    )
