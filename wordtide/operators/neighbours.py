"""Word adjacency analysis: bigram counts and PageRank over the word co-occurrence graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    stack,
    xxhash64,
)

from wordtide.functions.text import filled_words
from wordtide.operators.lookup import Lookup
from wordtide.workspace import materialize

PAIR_COLUMNS = ("first_word", "second_word")
DAMPING = 0.85
ITERATIONS = 10
CHECKPOINT_INTERVAL = 5
LINKS_PER_SHARD = 1_000_000


def explode_bigrams(df: DataFrame, text: str = "payload") -> DataFrame:
    """Return one row (``first_word``, ``second_word``) per pair of consecutive non-empty words in each text."""
    tokenized_df = df.select(filled_words(col(text)).alias("words"))
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")))
    return tokenized_df.select(inline(bigrams).alias(*PAIR_COLUMNS)).filter(
        col("second_word").isNotNull()
    )


def count_bigrams(df: DataFrame, text: str = "payload") -> DataFrame:
    """Return each bigram's ``total`` and ``lift``, the ratio of its observed count to that expected by chance."""
    pairs = materialize(
        explode_bigrams(df, text).groupBy(*PAIR_COLUMNS).agg(count("*").alias("total"))
    )
    unpivoted = stack(
        lit(2), "first_word", "total", lit(None), "second_word", lit(None), "total"
    )
    word_lookup = Lookup(
        pairs.select(unpivoted.alias("word", "leads", "follows"))
        .groupBy("word")
        .agg(F.sum("leads").alias("leads"), F.sum("follows").alias("follows")),
        ["word"],
    )
    n_bigrams = word_lookup.table.agg(F.sum("leads")).scalar()
    lift = (
        col("total").cast("double")
        * n_bigrams
        / (col("first_leads").cast("double") * col("second_follows"))
    )
    return _join_word_attributes(pairs, word_lookup).select(
        *PAIR_COLUMNS, "total", lift.alias("lift")
    )


def rank_words(
    df: DataFrame, text: str = "payload", iterations: int = ITERATIONS
) -> DataFrame:
    """Weighted PageRank over neighbouring words (TextRank; Mihalcea and Tarau, 2004).

    Returns each word with a neighbour other than itself, its ``strength``, which is how often it has one,
    and its ``score``. Scores start at 1 and keep that mean. The iterations run on numbers instead of words.
    """
    pairs = materialize(_count_unordered_pairs(df, text))
    degree_aggs = [F.sum("weight").alias("strength"), count("*").alias("degree")]
    endpoints = pairs.select(explode(array(*PAIR_COLUMNS)).alias("word"), "weight")
    nodes = Lookup(
        endpoints.groupBy("word")
        .agg(*degree_aggs)
        .withColumn("node", monotonically_increasing_id()),
        ["word"],
    )
    edges = materialize(_build_salted_edges(_join_word_attributes(pairs, nodes)))

    scores = nodes.table.withColumn("score", lit(1.0))
    new_score = 1 - DAMPING + DAMPING * F.sum(col("flow") * col("weight"))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contributions = _join_rank_contributions(edges, scores, nodes.fits_broadcast)
        # Edges are symmetric, so strength and degree can be recomputed here instead of being joined back.
        scores = contributions.groupBy(col("target").alias("node")).agg(
            *degree_aggs, new_score.alias("score")
        )
    return (
        nodes.table.select("node", "word")
        .join(scores, "node")
        .select("word", "strength", "score")
    )


def _join_word_attributes(pairs: DataFrame, lookup: Lookup) -> DataFrame:
    """Join the lookup columns for both words of each pair, prefixed with ``first_`` and ``second_``."""

    def prefix_columns(prefix: str) -> dict[str, str]:
        return {name: f"{prefix}_{name}" for name in lookup.table.columns}

    joined_df = lookup.attach(pairs, names=prefix_columns("first"))
    return lookup.attach(
        joined_df if lookup.fits_broadcast else materialize(joined_df),
        names=prefix_columns("second"),
    )


def _count_unordered_pairs(df: DataFrame, text: str) -> DataFrame:
    return (
        explode_bigrams(df, text)
        .filter(col("first_word") != col("second_word"))
        .groupBy(
            least(*PAIR_COLUMNS).alias("first_word"),
            greatest(*PAIR_COLUMNS).alias("second_word"),
        )
        .agg(count("*").alias("weight"))
    )


def _build_salted_edges(pairs: DataFrame) -> DataFrame:
    """Build edges in both directions for each pair, salting high-degree source nodes into shards of bounded size.

    Edges are partitioned by target, so nearly all contributions to a word are aggregated map-side before the shuffle.
    """
    stack_cols = [
        "first_node",
        "first_degree",
        "second_node",
        "second_node",
        "second_degree",
        "first_node",
    ]
    return (
        pairs.select(
            stack(lit(2), *stack_cols).alias("node", "degree", "target"), "weight"
        )
        .select(
            "node",
            pmod(xxhash64("target"), _n_shards()).alias("shard"),
            "target",
            "weight",
        )
        .hint("rebalance", "target")
    )


def _join_rank_contributions(
    edges: DataFrame, scores: DataFrame, fits_broadcast: bool
) -> DataFrame:
    """Add ``flow`` to each edge: the source node's rank contribution per unit of edge weight."""
    contribution = (col("score") / col("strength")).alias("flow")
    if fits_broadcast:
        return edges.join(broadcast(scores.select("node", contribution)), "node")
    shard = explode(sequence(lit(0), _n_shards() - 1)).alias("shard")
    # A shuffle hash join avoids sorting the much larger edge table again in every iteration.
    return edges.join(
        scores.select("node", contribution, shard).hint("shuffle_hash"),
        ["node", "shard"],
    )


def _n_shards() -> Column:
    return ceil(col("degree") / LINKS_PER_SHARD)
