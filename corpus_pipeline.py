"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last return the
``documents`` schema; extra columns are dropped to avoid name collisions. Nulls in ``lang``, ``source`` and ``n_chars``
pass through, texts are never truncated on read, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wordtide.llm.frames import stored
from wordtide.llm.line_rules import clean_lines
from wordtide.llm.near_dedup import drop_near_duplicates
from wordtide.llm.quality_ranker import classify_quality
from wordtide.llm.queries import (
    pack_documents,
    read_quality_training_labels,
    read_corpus_table,
)
from wordtide.llm.substring_dedup import remove_duplicate_substrings

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_well_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality ranker.

    Null text is scored as an empty string. Identical texts get the same result, even if ``doc_id`` is null.
    """
    classified_df = classify_quality(
        docs.select(*DOCUMENT_COLUMNS), read_quality_training_labels(spark, sf_dir)
    )
    return classified_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that violate a quality rule and filter out documents that the rules reject.

    Null and empty texts are dropped as too short. Rows are evaluated independently, including duplicates and null IDs.
    """
    return _replace_text(
        clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept"), "clean_text"
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Rows with a null ID are dropped and duplicate IDs count once. Null and empty texts are duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that appear in an earlier document. A document is kept even if all its words are removed.

    Rows with a null ID are dropped and duplicate IDs count once. Null and empty texts are left unchanged.
    """
    return _replace_text(
        remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS)), "kept_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences.

    Every row is packed, including duplicates and null IDs. A null or empty text occupies one token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_well_ranked),
    ("quality_rules", keep_clean_lines),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text`` with ``new_text_col`` and recompute ``n_chars`` where the text changed."""
    n_chars = when(col(new_text_col) != col("text"), length(new_text_col)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"n_chars": n_chars, "text": col(new_text_col)}).select(
        *DOCUMENT_COLUMNS
    )
