"""Near-duplicate text clustering using ProbMinHash, LSH banding and exact verification.

Two texts are linked if they share a band and their exact similarity meets the threshold. Clusters are the connected
components of the resulting graph. Bucket sizes are not capped and candidate pairs are never materialized as rows:

1. Exact duplicates are collapsed to the document with the minimum id.
2. Each bucket member is verified against the bucket's representative (its minimum id). This connects almost every
   duplicate group, however large, at a cost linear in its size.
3. If a bucket still contains multiple clusters, members outside the largest cluster are compared with all members in
   bounded tiles. Every pair in a bucket is therefore either checked or already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
)

from wordtide.llm import arrays
from wordtide.llm.frames import deduplicate_by_id, stored, materialize_and_count
from wordtide.llm.linking import split_buckets_into_tiles, find_connected_components
from wordtide.llm.prob_minhash import (
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
)
from wordtide.llm.words import Words
from wordtide.operators.lookup import Lookup

# Approximate number of texts per tile block; blocks hold fewer when texts exceed the typical size.
BLOCK_TEXTS = 256
TYPICAL_TEXT_BYTES = 16 << 10
# Skip pairs whose signature agreement is this many standard deviations below that expected at the threshold.
AGREEMENT_MARGIN = 5.5
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and LSH parameters for candidate generation.

    Shingles are n-grams of ``shingle_words`` unnormalized words, weighted by their frequency in the text. A pair with
    similarity s shares no band with probability ``(1 - s ** band_registers) ** n_bands``: by default 6e-5 at 0.8,
    3e-7 at 0.85 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 6

    @property
    def n_registers(self) -> int:
        """Number of registers in a signature."""
        return self.n_bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers to verify a pair. One at the threshold falls short with probability about 1e-7."""
        expected = self.n_registers * self.threshold
        return expected - AGREEMENT_MARGIN * sqrt(expected * (1 - self.threshold)) - 1


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per document.

    Returns ``doc_id``, ``class_id`` (minimum id in the cluster) and ``kept`` (whether the document has that id).

    Full texts are compared. A text shorter than one shingle matches only texts with the same words, and all texts
    with no words, including nulls, form one cluster. Rows with a null id are dropped, and duplicate ids keep the
    text that sorts first. Other columns are ignored, and empty input yields empty output.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    texts = texts.select(
        col("doc_id").alias("id"), coalesce("text", lit("")).alias("text")
    )
    sketches = stored(_compute_sketches(texts, config))
    with_min_id = (
        _min_id_per_duplicate_key(sketches, "digest")
        .attach(sketches, "left")
        .withColumn("first", coalesce("first", "id"))
    )
    band_entries = with_min_id.filter("id = first").select(
        "id", "cost", posexplode("bands").alias("band", "bucket")
    )
    members = stored(
        _min_id_per_duplicate_key(band_entries, "bucket").attach(band_entries)
    )
    candidates = sketches.select("id", "registers", "bands").join(
        members.select("id").distinct(), "id", "semi"
    )
    verifier = _CandidateVerifier(
        stored(texts.join(candidates, "id")), config, block_texts * TYPICAL_TEXT_BYTES
    )

    clusters = find_connected_components(
        stored(verifier.links(_build_star_buckets(members)))
    )
    extra_edges, n_extra_edges = materialize_and_count(
        verifier.links(_find_unresolved_buckets(members, clusters))
    )
    if n_extra_edges:
        clusters = find_connected_components(extra_edges.union(clusters.table))

    result = clusters.attach(
        with_min_id.select(col("id").alias("doc_id"), col("first").alias("id")), "left"
    )
    result = result.select("doc_id", coalesce("root", "id").alias("class_id"))
    return result.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster: the document with the minimum id, with all its columns."""
    kept_ids = find_near_duplicates(docs, config).filter("kept").select("doc_id")
    return deduplicate_by_id(docs, "doc_id", "text").join(kept_ids, "doc_id", "semi")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's digest, band keys, tile cost and one byte per register (enough to compare signatures)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[indices] for indices in arrays.slice_texts(batch["text"])
            ):
                signatures = compute_signatures(
                    Words(chunk["text"]).shingles(config.shingle_words),
                    config.n_registers,
                )
                indices = np.arange(len(chunk) + 1)
                registers = arrays.to_binary_array(
                    signatures.astype(np.uint8), indices * config.n_registers
                )
                bands = arrays.to_list_array(
                    compute_band_keys(signatures, config.n_bands).ravel(),
                    indices * config.n_bands,
                )
                yield chunk.drop_columns("text").append_column(
                    "registers", registers
                ).append_column("bands", bands)

    cost = greatest(octet_length("text"), lit(TYPICAL_TEXT_BYTES))
    with_metadata = texts.select(
        "id", sha2("text", 256).alias("digest"), cost.alias("cost"), "text"
    )
    return with_metadata.mapInArrow(
        sketch_batches,
        "id long, digest string, cost int, registers binary, bands array<long>",
    )


def _min_id_per_duplicate_key(df: DataFrame, key: str) -> Lookup:
    """Map each key that occurs in more than one row to its minimum id (``first``)."""
    groups = df.groupBy(key).agg(F.min("id").alias("first"), count("*").alias("n_rows"))
    return Lookup(groups.filter("n_rows > 1").drop("n_rows"), [key])


def _build_star_buckets(members: DataFrame) -> DataFrame:
    """Build one bucket per representative, in which it is the only probe against texts it represents in any band."""
    stars = stored(
        members.select(col("first").alias("bucket"), "id", "cost").distinct()
    )
    return stars.withColumns(
        {"band": lit(0), "class_id": col("id"), "probes": col("id") == col("bucket")}
    )


def _find_unresolved_buckets(members: DataFrame, clusters: Lookup) -> DataFrame:
    """Return the members of buckets that still span multiple clusters after excluding their representative.

    Members outside the bucket's largest cluster are marked as probes.
    """
    remaining = clusters.attach(members.filter("id != first"), "left")
    remaining = remaining.select(
        "bucket", "id", "cost", "band", coalesce("root", "id").alias("class_id")
    )
    cluster_sizes = remaining.groupBy("bucket", "class_id").count()
    unresolved = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("largest"),
        count("*").alias("n_classes"),
    )
    unresolved = Lookup(
        unresolved.filter("n_classes > 1").drop("n_classes"), ["bucket"]
    )
    return stored(
        unresolved.attach(remaining)
        .withColumn("probes", col("class_id") != col("largest"))
        .drop("largest")
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs in each bucket by exact similarity. ``candidates`` has each member's text and sketch."""

    candidates: DataFrame
    similarity: SimilarityConfig
    block_cost: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges (``id``, ``other``) between the members' clusters, emitting only a spanning forest per tile."""
        config = self.similarity

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = batch["members"]
                n_bytes = pc.binary_length(tiles.flatten().field("text")).to_numpy()
                for chunk in arrays.slice_by_size(
                    arrays.row_sums(n_bytes, arrays.list_offsets(tiles)),
                    arrays.SLICE_BYTES,
                ):
                    edges = np.array(
                        list(_verify_candidate_pairs(tiles[chunk], config)), np.int64
                    ).reshape(-1, 2)
                    yield pa.record_batch(
                        {"id": edges[:, 0].copy(), "other": edges[:, 1].copy()}
                    )

        assignments = split_buckets_into_tiles(
            members, self.candidates, self.block_cost
        ).repartition("bucket", "tile")
        member = struct(
            "id",
            "class_id",
            "band",
            "probes",
            "is_probe",
            "is_target",
            "registers",
            "bands",
            "text",
        )
        tiles = assignments.groupBy("bucket", "tile").agg(
            collect_list(member).alias("members")
        )
        return tiles.select("members").mapInArrow(verify_batches, "id long, other long")


def _verify_candidate_pairs(
    tiles: pa.Array, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between clusters, checking each probe's candidates by descending signature agreement.

    A pair is checked only in the first band where it collides.
    """
    members = tiles.flatten()
    ids, band, probes, is_probe, is_target = (
        arrays.as_numpy(members.field(name))
        for name in ("id", "band", "probes", "is_probe", "is_target")
    )
    clusters = members.field("class_id").to_numpy().copy()
    registers = arrays.get_text_buffers(members.field("registers"))[0].reshape(
        len(members), -1
    )
    bands = members.field("bands").flatten().to_numpy().reshape(len(members), -1)
    shingles = Words(members.field("text")).shingles(config.shingle_words)
    for start, end in pairwise(arrays.list_offsets(tiles).tolist()):
        targets = start + np.flatnonzero(is_target[start:end])
        tile_clusters = clusters[start:end]
        for probe in start + np.flatnonzero(is_probe[start:end]):
            candidates = targets[
                (clusters[targets] != clusters[probe])
                & ((ids[targets] > ids[probe]) | ~probes[targets])
            ]
            candidates = candidates[
                (bands[candidates, : band[probe]] != bands[probe, : band[probe]]).all(
                    axis=1
                )
            ]
            agreement = (registers[candidates] == registers[probe]).sum(axis=1)
            for target in candidates[
                np.argsort(-agreement)[
                    : np.count_nonzero(agreement >= config.least_agreement)
                ]
            ]:
                probe_cluster = clusters[probe]
                target_cluster = clusters[target]
                if (
                    probe_cluster != target_cluster
                    and probability_jaccard(shingles, probe, target)
                    >= config.threshold - ROUNDING_TOLERANCE
                ):
                    tile_clusters[
                        tile_clusters == max(probe_cluster, target_cluster)
                    ] = min(probe_cluster, target_cluster)
                    yield probe_cluster, target_cluster
