"""Bounded-size sketches for estimating word cardinality and frequency without rereading the messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wordtide.functions.clock import arrival_hour
from wordtide.operators.counts import explode_words, roll_up

# 2^14 HyperLogLog registers: at most 16 KiB and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A count-min sketch with 4 rows of 2^16 counters. The probability of overestimating by more than 0.0001 of all
# occurrences is below (1 / (0.0001 * 2^16))^4, or 0.06%.
CMS_DEPTH = 4
CMS_WIDTH_BITS = 16
CMS_WIDTH = 1 << CMS_WIDTH_BITS


def build_vocabulary_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the words for each topic and hour."""
    # Hash the words first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("word"), HLL_LG_CONFIG_K).alias("sketch")
    return (
        explode_words(messages, ["topic", arrival_hour()])
        .groupBy("topic", "hour_ts")
        .agg(sketch)
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct words by topic and hour, by topic, and overall.

    The input can be a union of sketches from multiple runs, even for the same hour.
    """
    return roll_up(
        sketches, [], hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )


def build_frequency_sketch(messages: DataFrame) -> DataFrame:
    """Build a count-min sketch (Cormode and Muthukrishnan, 2005) of all words, as a ``total`` per ``cell``."""
    cells = explode_words(messages).select(
        explode(array(*_hash_to_cells(col("word")))).alias("cell")
    )
    return cells.groupBy("cell").agg(count("*").alias("total"))


def estimate_frequencies(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return an upper-bound frequency ``estimate`` for each distinct ``word``, with the log's exact ``n_words``.

    Pass a union of sketches to estimate frequencies across all of their logs.
    """
    # Safe to broadcast: one row per cell, so at most CMS_DEPTH * CMS_WIDTH rows.
    counters = broadcast(sketch.groupBy("cell").agg(F.sum("total").alias("total")))
    n_words = zeroifnull(
        sketch.filter(col("cell") < CMS_WIDTH).agg(F.sum("total")).scalar()
    )
    estimates = (
        words.select("word").distinct().withColumn("estimate", lit(None).cast("long"))
    )
    for cell in _hash_to_cells(col("word")):
        estimates = (
            estimates.withColumn("cell", cell)
            .join(counters, "cell", "left")
            .select("word", least("estimate", zeroifnull("total")).alias("estimate"))
        )
    return estimates.withColumn("n_words", n_words)


def _hash_to_cells(word: Column) -> list[Column]:
    """Return the word's cell index in each sketch row. Each row uses a different bit range of the same hash."""
    word_hash = xxhash64(word)
    return [
        shiftrightunsigned(word_hash, row * CMS_WIDTH_BITS).bitwiseAND(CMS_WIDTH - 1)
        + row * CMS_WIDTH
        for row in range(CMS_DEPTH)
    ]
