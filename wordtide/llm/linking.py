"""Clustering of hash bucket members: bounded tiles for pairwise comparison, and connected components of the matches."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wordtide.llm.frames import materialize_and_count
from wordtide.operators.lookup import Lookup

# Each replica of a member's payload is joined to at most this many tiles per bucket.
TILES_PER_REPLICA = 1024


def split_buckets_into_tiles(
    members: DataFrame, payloads: DataFrame, block_cost: int
) -> DataFrame:
    """Split each bucket into tiles so that every (probe, member) pair occurs in exactly one tile.

    ``members`` has columns ``bucket``, ``id``, ``cost`` and ``probes``, and is evaluated more than once. A tile pairs
    a block of the bucket's probes with a block of all its members, each costing about ``block_cost``, so a large
    bucket yields more tasks, not larger ones. Returns one row per member and ``tile``, with the role flags
    ``is_probe`` and ``is_target``, joined to ``payloads`` on id. Members assigned to very many tiles are salted to
    spread that join across tasks. Buckets with no candidate pairs are dropped.
    """
    grids = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("probes"), col("cost"))) / block_cost).alias("height"),
        ceil(F.sum("cost") / block_cost).alias("width"),
        count("*").alias("n_members"),
    )
    grids = Lookup(
        grids.filter("n_members > 1 AND height > 0").drop("n_members"), ["bucket"]
    )
    height = col("height")
    width = col("width")
    salt = col("copy")
    slot = col("seat")
    # Each member is assigned to every tile in its grid column; probes also go to the remaining tiles in their row.
    row = pmod(xxhash64("id"), height)
    column = pmod(xxhash64("id"), width)
    n_slots = height + when(col("probes"), width - 1).otherwise(0)
    n_replicas = ceil(n_slots / TILES_PER_REPLICA)
    slots = sequence(
        salt * TILES_PER_REPLICA, least((salt + 1) * TILES_PER_REPLICA, n_slots) - 1
    )
    column_tile = slot * width + column
    row_tile = row * width + (column + 1 + slot - height) % width
    assignments = (
        _replicate_rows(grids.attach(members), n_replicas)
        .withColumn("seat", explode(slots))
        .select(
            *members.columns,
            "copy",
            when(slot < height, column_tile).otherwise(row_tile).alias("tile"),
            (col("probes") & ((slot == row) | (slot >= height))).alias("is_probe"),
            (slot < height).alias("is_target"),
        )
    )

    hot_buckets = Lookup(
        grids.table.filter(height + width > TILES_PER_REPLICA), ["bucket"], stored=True
    )
    salted = (
        hot_buckets.attach(members)
        .filter(n_replicas > 1)
        .groupBy("id")
        .agg(F.max(n_replicas).alias("n_copies"))
    )
    replicas = _replicate_rows(
        Lookup(salted, ["id"]).attach(payloads, "left"), coalesce("n_copies", lit(1))
    )
    return assignments.join(replicas.drop("n_copies"), ["id", "copy"])


def _replicate_rows(df: DataFrame, n_replicas: Column) -> DataFrame:
    return df.withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))


def find_connected_components(edges: DataFrame) -> Lookup:
    """Map each ``id`` in the materialized edges (``id``, ``other``) to its ``root``, the minimum id in its component.

    Roots themselves are omitted. Each iteration hooks every id onto its smallest neighbour and contracts the
    resulting trees to their roots. Duplicate groups are nearly star graphs and converge in one or two iterations;
    the worst case is about 2 log n.
    """
    forests = []
    while True:
        oriented = edges.select(
            greatest("id", "other").alias("id"), least("id", "other").alias("other")
        )
        roots = _compress_paths(
            oriented.filter("id != other")
            .groupBy("id")
            .agg(F.min("other").alias("root"))
        )
        forests.append(roots.table)
        for _endpoint in range(2):
            edges = (
                roots.attach(edges, "left")
                .select("other", coalesce("root", "id"))
                .toDF("id", "other")
            )
        edges, n_remaining = materialize_and_count(edges.filter("id != other"))
        if not n_remaining:
            return (
                roots
                if len(forests) == 1
                else _compress_paths(reduce(DataFrame.union, forests))
            )


def _compress_paths(forest: DataFrame) -> Lookup:
    """Map every id to the root of its tree by pointer jumping until convergence."""
    parents = Lookup(forest, ["id"])
    while True:
        observation = Observation()
        grandparents = parents.attach(
            parents.table, "left", {"root": "above", "id": "root"}
        )
        grandparents = grandparents.observe(
            observation, count("above").alias("n_moved")
        )
        parents = Lookup(
            grandparents.select("id", coalesce("above", "root").alias("root")), ["id"]
        )
        if not observation.get["n_moved"]:
            return parents


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component, for a tile with nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
