"""Helpers for building small test corpora. All text, both prose and low-quality, is synthetic."""

import re
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import make_df
from wordtide.llm.tokens import get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du"),
    "bb": ("sch", "ung", "ö", "tz", "ber", "ei", "ach", "pf", "ü", "keit"),
    "cc": ("да", "ник", "ло", "сть", "ва", "ми", "ро", "жи", "ку", "те"),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(random: Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(random: Random, n_words: int, lang: str = "aa") -> str:
    """Generate random sentences with occasional line breaks, ending with a period."""
    separators = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words - 1)
    return "".join(
        word + sep
        for word, sep in zip(generate_words(random, n_words, lang), [*separators, "."])
    )


def junk(random: Random, n_words: int) -> str:
    words = generate_words(random, n_words)
    repetitive_text = " ".join(words[i // 8] for i in range(n_words))
    return random.choice(
        [
            "### ".join(words),
            " | ".join(words),
            "!! ".join(words).upper(),
            repetitive_text,
        ]
    )


LONG_TEXT = prose(Random(1), 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "twice the same",
    "twice the same",
    "no\u00a0break\u3000wide\x85next \x00 \x1c\x1f é e\u0301 😀  漢字\r\n\n <|endoftext|> it's \x01 ~ 12 ",
    "x" * 3000,
    "la " * 400,
    LONG_TEXT,
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with null metadata columns. IDs default to a sequence starting at 0."""
    texts = list(texts)
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in id_text_pairs],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns to test name collisions: ``names``, likely intermediate names, and a name that needs quoting."""
    extra_columns = dict.fromkeys(
        [*names, "id", "count", "group", "bucket", "odd.name"]
    )
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    name: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    return [
        [
            *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for text in texts
    ]


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
