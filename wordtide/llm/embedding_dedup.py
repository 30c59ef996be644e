"""Embedding deduplication: LSH on quantised random projections finds candidates, and exact cosines verify them.

Identical vectors are hashed once and carry a duplicate count. Vectors in the same bucket are compared in bounded
tiles that emit one count and one edge per vector, so the pairs in a large duplicate group are never materialized.

Computing a cosine within a tile is far cheaper than shuffling a row, so we use few hash tables with large buckets.
Tables are processed a few per pass, which keeps shuffle storage at a fixed multiple of the input size regardless of
how many tables a large corpus needs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wordtide.llm.arrays import to_list_array, as_numpy, list_offsets, slice_by_size
from wordtide.llm.frames import deduplicate_by_id, stored
from wordtide.llm.linking import find_local_components, find_connected_components
from wordtide.llm.projections import ProjectionTables, l2_normalize
from wordtide.operators.lookup import Lookup

MIN_COSINE = 0.93
FALSE_NEGATIVE_RATE = 1e-4
# Approximate upper bound on the unrelated vectors that a vector collides with per table, regardless of data size.
FALSE_POSITIVES_PER_TABLE = 128
TABLES_PER_PASS = 3
BLOCK_VECTORS = 512
VECTORS_PER_STEP = 512


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    block_vectors: int = BLOCK_VECTORS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (minimum id in the connected
    component) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked. A pair exactly
    at the threshold is missed with probability ``false_negative_rate`` regardless of data size, and more similar
    pairs far less often. Each tile holds up to two blocks of about ``block_vectors`` vectors, and each shuffle
    handles ``tables_per_pass`` tables; neither setting affects the result.

    A row is never linked if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate ids
    keep the vector that sorts first. Other columns are ignored, and empty input yields empty output.
    """
    df = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding", "label"),
        "vec_id",
        "embedding",
    )
    df = _find_exact_duplicates(df.filter(_is_comparable())).attach(df, "left")
    df = df.withColumns({"id": coalesce("id", "vec_id"), "n": coalesce("n", lit(1))})
    vectors = stored(
        df.filter(_is_comparable())
        .filter("id = vec_id")
        .select("id", "n", "label", "embedding")
    )

    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    tables = ProjectionTables.sized_for(
        min_cosine, false_negative_rate, max_label_count, FALSE_POSITIVES_PER_TABLE
    )
    table_ids = range(tables.n_tables)
    pass_results = []
    for start in table_ids[::tables_per_pass]:
        members = _assign_lsh_buckets(
            vectors, tables, table_ids[start : start + tables_per_pass]
        )
        pass_results.append(
            stored(
                _compare_tiles(_build_tiles(members, block_vectors), tables, min_cosine)
            )
        )
    edges = reduce(DataFrame.union, pass_results)
    degrees = Lookup(edges.groupBy("id").agg(F.sum("n_links").alias("n_links")), ["id"])
    roots = find_connected_components(edges.select("id", "other"))

    joined = roots.attach(
        degrees.attach(stored(df.select("vec_id", "id", "n")), "left"), "left"
    )
    return joined.select(
        "vec_id",
        (zeroifnull("n_links") + col("n") - 1).alias("n_links"),
        coalesce("root", "id").alias("component_id"),
        (coalesce("root", "id") == col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_exact_duplicates(df: DataFrame) -> Lookup:
    """Map each ``vec_id`` with a duplicated label and vector to its group's size ``n`` and minimum ``id``."""
    digests = stored(
        df.select(
            "vec_id", sha2(to_json(struct("label", "embedding")), 256).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("id"), count("*").alias("n")
    )
    with Lookup(groups.filter("n > 1"), ["digest"]) as duplicates:
        return Lookup(duplicates.attach(digests).drop("digest"), ["vec_id"])


def _assign_lsh_buckets(
    vectors: DataFrame, tables: ProjectionTables, table_ids: range
) -> DataFrame:
    """Return one row per vector and ``table`` in ``table_ids``, with the vector's ``length`` and ``bucket``."""

    @arrow_udf("array<long>")
    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        lengths = np.diff(list_offsets(embeddings))
        keys = np.empty((len(embeddings), len(table_ids)), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.split(
                indices, range(VECTORS_PER_STEP, len(indices), VECTORS_PER_STEP)
            ):
                keys[chunk] = tables.keys(
                    _to_unit_vectors(embeddings.take(chunk)), table_ids
                )
        return to_list_array(
            keys.ravel(), np.arange(len(embeddings) + 1) * len(table_ids)
        )

    keyed = vectors.select(
        "*",
        size("embedding").alias("length"),
        posexplode(hash_vectors("embedding")).alias("at", "key"),
    )
    return keyed.withColumns(
        {"table": table_ids.start + col("at"), "bucket": xxhash64("label", "key")}
    )


def _build_tiles(members: DataFrame, block_vectors: int) -> DataFrame:
    """Split each bucket into blocks and build a tile for each block paired with itself and with every later block.

    A large bucket therefore yields more tasks, not larger ones. Within a tile, the earlier block is the probe side.
    """
    block_counts = members.groupBy("bucket").agg(
        ceil(count("*") / block_vectors).alias("n_blocks")
    )
    with_counts = Lookup(block_counts.filter("n_blocks > 1"), ["bucket"]).attach(
        members, "left"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64("id"), n_blocks)
    other_block = col("partner")
    assignments = with_counts.withColumn(
        "partner", explode(sequence(lit(0), n_blocks - 1))
    ).select(
        "bucket",
        (least(block, other_block) * n_blocks + greatest(block, other_block)).alias(
            "tile"
        ),
        "label",
        "length",
        "table",
        struct(
            "id",
            "n",
            (block <= other_block).alias("is_probe"),
            (block >= other_block).alias("is_target"),
            "embedding",
        ).alias("member"),
    )
    grouped = assignments.repartition("bucket", "tile").groupBy(
        "bucket", "tile", "label", "length", "table"
    )
    tiles = grouped.agg(collect_list("member").alias("members"))
    return tiles.filter(size("members") > 1).select("length", "table", "members")


def _compare_tiles(
    tiles: DataFrame, tables: ProjectionTables, min_cosine: float
) -> DataFrame:
    """Return, per tile, each linked vector's neighbour count and the minimum id (``other``) of its local component."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            for chunk in slice_by_size(
                np.diff(list_offsets(batch["members"])), 8 * VECTORS_PER_STEP
            ):
                if matches := list(
                    _find_similar_pairs(batch[chunk], tables, min_cosine)
                ):
                    ids, root_ids, n_links = map(
                        np.concatenate, zip(*matches, strict=True)
                    )
                    yield pa.record_batch(
                        {"id": ids, "other": root_ids, "n_links": n_links}
                    )

    return tiles.mapInArrow(compare_batches, "id long, other long, n_links long")


def _find_similar_pairs(
    tiles: pa.RecordBatch, tables: ProjectionTables, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the linked ids, their local component roots and their neighbour counts for each tile.

    A pair is counted only in the first table where it collides, which deduplicates pairs without a shuffle.
    """
    members = tiles["members"].flatten()
    ids, counts, is_probe, is_target = (
        as_numpy(members.field(name)) for name in ("id", "n", "is_probe", "is_target")
    )
    unit_vectors = _to_unit_vectors(members.field("embedding"))
    for table_id, (start, end) in zip(
        tiles["table"].to_pylist(), pairwise(list_offsets(tiles["members"]).tolist())
    ):
        rows = start + ids[start:end].argsort()
        tile_vectors = unit_vectors[rows]
        probes = is_probe[rows].nonzero()[0]
        targets = is_target[rows].nonzero()[0]
        is_candidate = (probes[:, None] < targets) | ~is_probe[rows[targets]]
        left, right = (
            (tile_vectors[probes] @ tile_vectors[targets].T >= min_cosine)
            & is_candidate
        ).nonzero()
        if not len(left):
            continue
        left, right = _drop_previously_seen_pairs(
            table_id, tables, tile_vectors, probes[left], targets[right]
        )
        n_links = np.bincount(
            np.append(left, right), counts[rows[np.append(right, left)]], len(rows)
        ).astype(np.int64)
        linked = n_links.nonzero()[0]
        yield ids[rows[linked]], ids[
            rows[find_local_components(len(rows), left, right)[linked]]
        ], n_links[linked]


def _drop_previously_seen_pairs(
    table_id: int,
    tables: ProjectionTables,
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop index pairs that share a bucket in an earlier table. Only vectors that appear in a pair are hashed."""
    is_paired = np.zeros(len(unit_vectors), bool)
    earlier_keys = np.zeros((table_id, len(unit_vectors)), np.int64)
    is_paired[left] = is_paired[right] = True
    earlier_keys[:, is_paired] = tables.keys(unit_vectors[is_paired], range(table_id)).T
    for keys in earlier_keys:
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
    return left, right


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that all vectors in a batch have the same ``length``."""
    for batch in batches:
        for length in batch["length"].unique():
            yield batch.filter(pc.equal(batch["length"], length))


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))
