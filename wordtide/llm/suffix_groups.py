"""Partition the word-level suffixes of a corpus into task-sized groups by variable-length prefix.

A hot prefix, one shared by too many suffixes, is extended one word at a time until it is rare enough. The resulting
prefixes are hash-partitioned into groups, so each group holds complete subtrees of the corpus's suffix tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from wordtide.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64, slice_texts
from wordtide.llm.frames import materialize_and_count
from wordtide.llm.words import Words

# Fraction of a group that a prefix can occupy before it is considered hot.
HOT_PREFIX_FRACTION = 1 / 8
# Caps the broadcast of hot prefixes, which take 8 bytes each.
MAX_HOT_PREFIXES = 1 << 24
# Suffixes sampled per full group to estimate sizes. A prefix must exceed MIN_SAMPLES samples to be considered hot.
SAMPLES_PER_GROUP = 4096
MIN_SAMPLES = 4


@dataclass(frozen=True)
class SuffixGroups:
    """Partitioner based on the top levels of the suffix tree. ``crowded`` holds the hashes of the hot prefixes."""

    n_groups: int
    max_depth: int
    crowded: Broadcast

    def route(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the group of the suffix at each start, and whether its prefix is still hot at ``max_depth`` words."""
        prefixes = _extend_prefix_hashes(
            np.zeros(len(starts), np.uint64), words.hashes[starts]
        )
        hot_idx = np.flatnonzero(self.crowded.value.get_indexer(prefixes) >= 0)
        for depth in range(1, self.max_depth):
            prefixes[hot_idx] = _extend_prefix_hashes(
                prefixes[hot_idx], words.hashes[starts[hot_idx] + depth]
            )
            hot_idx = hot_idx[self.crowded.value.get_indexer(prefixes[hot_idx]) >= 0]
        is_hot = np.zeros(len(starts), bool)
        is_hot[hot_idx] = True
        return self.deal(prefixes), is_hot

    def deal(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition 64-bit keys evenly across the groups and return their group ids."""
        return (
            ((keys.view(np.uint64) * GOLDEN_RATIO_64 >> 32) * np.uint64(self.n_groups))
            >> 32
        ).astype(np.int32)


def plan_groups(
    docs: DataFrame, max_depth: int, suffixes_per_group: int
) -> SuffixGroups:
    """Plan groups of about ``suffixes_per_group`` suffixes, covering all suffixes of at least ``max_depth`` words.

    As with range partition bounds, prefix frequencies are estimated from a uniform sample of suffixes across all
    documents. The estimates only affect which group a suffix is sent to and never cause one to be dropped.
    """
    spark = docs.sparkSession
    sample_interval = max(suffixes_per_group // SAMPLES_PER_GROUP, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                words = Words(batch["text"][row_slice])
                starts, doc_idx = words.windows(max_depth)
                seeds = mix64(
                    batch["doc_id"][row_slice].to_numpy().view(np.uint64)
                ) - words.offsets[:-1].view(np.uint64)
                starts = starts[
                    mix64(seeds[doc_idx] + starts.view(np.uint64))
                    <= np.uint64((2**64 - 1) // sample_interval)
                ]
                prefixes = [np.zeros(len(starts), np.uint64)]
                for depth in range(max_depth):
                    prefixes.append(
                        _extend_prefix_hashes(
                            prefixes[-1], words.hashes[starts + depth]
                        )
                    )
                flat_prefixes = np.column_stack(prefixes[1:]).ravel().view(np.int64)
                yield pa.record_batch(
                    {
                        "prefixes": to_list_array(
                            flat_prefixes, np.arange(len(starts) + 1) * max_depth
                        )
                    }
                )

    samples, n_samples = materialize_and_count(
        docs.mapInArrow(sample_prefixes, "prefixes array<long>")
    )
    n_groups = max(
        ceil(n_samples * sample_interval / suffixes_per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_threshold = max(
        HOT_PREFIX_FRACTION * n_samples / n_groups,
        n_samples * max_depth / MAX_HOT_PREFIXES,
        MIN_SAMPLES,
    )
    prefix_counts = (
        samples.select(explode("prefixes").alias("prefix")).groupBy("prefix").count()
    )
    hot_prefixes = (
        prefix_counts.where(col("count") > hot_threshold)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    return SuffixGroups(
        n_groups,
        max_depth,
        spark.sparkContext.broadcast(pd.Index(hot_prefixes.view(np.uint64))),
    )


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + next_word_hashes)
