"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wordtide.operators.lookup import Lookup
from wordtide.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``node``, ``other``) with its ``component``, the id of one member.

    Each iteration contracts every node into the lowest-hashing node among itself and its neighbors. This merges
    a constant fraction of the nodes, so even a path of n edges needs only about log n iterations, and components
    contracted to a single node drop out. Self-loops are ignored.
    """
    contractions: list[Lookup] = []
    links = _normalize_edges(links)
    while not links.isEmpty():
        mapping = Lookup(_moves(links, seed=len(contractions)), ["node"])
        contractions.append(mapping)
        source_mapped = mapping.attach(links).select(
            col("other").alias("node"), col("component").alias("other")
        )
        links = _normalize_edges(
            mapping.attach(source_mapped).select(
                col("component").alias("node"), "other"
            )
        )
    if not contractions:
        return links.select("node", col("other").alias("component"))
    labels = contractions.pop()
    while contractions:
        joined = labels.attach(contractions.pop().table.toDF("origin", "node"), "left")
        resolved = joined.select(
            col("origin").alias("node"),
            coalesce("component", "node").alias("component"),
        )
        labels = Lookup(resolved, ["node"])
    return labels.table


def _normalize_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(ordered.filter(col("node") != col("other")).distinct())


def _moves(links: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(col_name: str):
        return struct(
            xxhash64(col_name, lit(seed)).alias("rank"), col(col_name).alias("node")
        )

    endpoints = links.select(
        explode(array("node", "other")).alias("end"),
        least(rank_by_hash("node"), rank_by_hash("other")).alias("lower"),
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        F.min("lower")["node"].alias("component")
    )
