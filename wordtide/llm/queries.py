"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label) as ``NAME.parquet``. Large outputs are returned as digests. Where a result
can be specified exactly, a ``*_SQL`` constant provides a DuckDB reference query that the tests compare against.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from wordtide.llm.arrays import to_list_array, list_offsets, get_text_buffers
from wordtide.llm.bpe import BytePairCodec
from wordtide.llm.embedding_dedup import find_near_duplicate_vectors
from wordtide.llm.language import identify_language, train_language_model
from wordtide.llm.line_rules import WHITESPACE_PATTERN, RULES, clean_lines
from wordtide.llm.near_dedup import find_near_duplicates
from wordtide.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from wordtide.llm.quality_ranker import classify_quality
from wordtide.llm.records import read_records, write_records
from wordtide.llm.sharding import assign_shards, write_shards
from wordtide.llm.substring_dedup import remove_duplicate_substrings
from wordtide.llm.tokens import DocumentEncoder, get_tokenizer_path
from wordtide.workspace import make_work_dir_path

N_SHARDS = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out third."""
    return read_corpus_table(spark, data_dir, "labels").filter(~in_fold(1, 3))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens, with a checksum in place of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs,
        DocumentEncoder(
            docs.sparkSession, get_tokenizer_path("word_bpe_49k.json"), end_id=0
        ),
    )
    return assign_pieces_to_sequences(pieces.drop("token_ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on two thirds of the labels."""
    scored_df = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_quality_training_labels(spark, data_dir),
    )
    predicted = col("kept").cast("int")
    return scored_df.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag documents to keep based on length, repetition and content lost to line filters."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    cleaning_cols = ["kept", *(f"n_{rule}_lines" for rule in RULES), "lost_share"]
    cleaned_df = clean_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        *metric_cols,
        *cleaning_cols,
        sha2("clean_text", 256).alias("clean_sha256"),
    )


TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    # Skip whitespace that is already a single space, which avoids most replacements.
    normalized_text = trim(
        regexp_replace(
            coalesce("kept_text", lit("")), rf"(?! \S){WHITESPACE_PATTERN}", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS phrase FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
), covered AS (
    SELECT DISTINCT doc_id, start + step AS place FROM repeated, range(13) steps(step)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in codec.encode_texts(batch["text"]):
                digests = {
                    "ids_sha256": _sha256(_format_token_ids(token_ids)),
                    "decoded_sha256": _sha256(codec.decode_ids(token_ids)),
                }
                chunk_doc_ids = doc_ids[: len(token_ids)]
                doc_ids = doc_ids[len(token_ids) :]
                yield pa.record_batch(
                    {
                        "doc_id": chunk_doc_ids,
                        "n_tokens": np.diff(list_offsets(token_ids)),
                        **digests,
                    }
                )

    docs = read_corpus_table(spark, data_dir, "documents").select(
        col("doc_id").cast("long"), "text"
    )
    return docs.mapInArrow(
        round_trip,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _format_token_ids(id_lists: pa.Array) -> pa.Array:
    """Format each list of token ids as space-separated decimals. Each distinct id is cast to a string only once."""
    token_ids = id_lists.flatten()
    id_strings = pa.array(np.arange(token_ids.to_numpy().max(initial=0) + 1)).cast(
        pa.string()
    )
    return pc.binary_join(
        to_list_array(id_strings.take(token_ids), list_offsets(id_lists)), " "
    )


def _sha256(values: pa.Array) -> list[str]:
    data, offsets = get_text_buffers(values)
    return [
        sha256(data[start:end]).hexdigest() for start, end in pairwise(offsets.tolist())
    ]


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93 and keep the first of each connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as binary records, then read them back and return the record metadata."""
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    path = make_work_dir_path(spark, "records")
    write_records(read_corpus_table(spark, data_dir, "documents"), encoder, path)
    return read_records(spark, path).drop("token_ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and return each document's shard and slot, read back from the output files."""
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), range(N_SHARDS)
    )
    written_df = write_shards(sharded_df, make_work_dir_path(spark, "shards"))
    return written_df.select(
        "doc_id", "shard", "slot", crc32("text").alias("text_crc32")
    )
