"""Line-level quality filtering: drop lines that fail a rule, then reject documents with too much text removed.

All logic uses built-in per-row expressions, so there are no Python UDFs or shuffles. Processing a text of
n words takes O(n log n) time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wordtide.llm.frames import with_struct_fields

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation at the end of a word, or a sentence terminator from a script that needs no trailing space.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›→]| [>»/] "

# A line consisting solely of one of these labels is treated as site navigation.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    # Minimum words per document, maximum percentage of words in repeated n-grams, and the n-gram size.
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # Maximum fraction of a document's characters (excluding newlines) that may be removed.
    max_lost_share: float = 0.5
    # Per-line limits: symbols per character, and repeated punctuation runs or menu separators per word.
    max_symbol_share: float = 0.1
    max_marks_per_word: float = 0.2
    # Symbols allowed regardless of line length, so that short lines with prices or percentages pass.
    free_symbols: int = 4
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_chars: int = 200


def clean_lines(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines of ``text`` that fail a quality rule and flag whether each document should be kept.

    Blank lines are preserved. Any other line fails on the first matching rule:

    - navigation: it is a menu label or has a high density of menu separators.
    - boilerplate: it is short and contains a legal notice or banner phrase.
    - punctuation: it has no sentence terminator, or a high density of symbols or repeated punctuation like ``!!``.

    Adds ``clean_text``, ``n_<rule>_lines`` and ``lost_share``, plus these metrics on the original text:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by repeated n-grams) and ``base_failed`` (too short or too
    repetitive). ``kept`` is true unless ``base_failed`` is true or too much text was removed.

    Rows are evaluated independently, so duplicates get the same result and nulls in other columns have no effect.
    Null text is treated as empty and rejected; long texts are never truncated. Existing columns with the output
    names are overwritten, and empty input yields empty output.
    """
    text = coalesce("text", lit(""))
    scored = with_struct_fields(
        with_struct_fields(docs, _compute_text_metrics(text, limits)),
        _apply_line_rules(text, limits),
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("lost_share") <= limits.max_lost_share),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, however often ``body`` and its lambdas use it."""
    return transform(array(value), body)[0]


def _compute_text_metrics(text: Column, limits: QualityThresholds) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words, limits.repeat_window),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return _let(array_remove(split(text, WHITESPACE_PATTERN), ""), build_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        # The first start has no predecessor, so its gap is null, which ``least`` ignores.
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_unique = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_unique, 0).otherwise(
            _let(_let(sort_array(entries), find_duplicate_starts), count_covered)
        )

    # Avoid ``slice``: inside a lambda it would copy the entire word array for every n-gram.
    starts = sequence(lit(0), size(words) - ngram_size)
    ngrams = transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + i) for i in range(ngram_size))
        ),
    )
    return when(size(words) > ngram_size, _let(ngrams, count_repeated)).otherwise(0)


def _apply_line_rules(text: Column, limits: QualityThresholds) -> Column:
    def count_chars(lines: Column) -> Column:
        return length(concat_ws("", lines["line"]))

    def count_failures(lines: Column, rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["broken"] == rule)).cast("long")

    def summarize(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["broken"].isNull())
        failed = F.filter(lines, lambda line: line["broken"].isNotNull())
        return struct(
            concat_ws("\n", passed["line"]).alias("clean_text"),
            *(count_failures(lines, rule).alias(f"n_{rule}_lines") for rule in RULES),
            (count_chars(failed) / greatest(count_chars(lines), lit(1))).alias(
                "lost_share"
            ),
        )

    def evaluate_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, limits).alias("broken")
        )

    return _let(transform(split(text, "\n"), evaluate_line), summarize)


def _first_failed_rule(line: Column, limits: QualityThresholds) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def exceeds_limit(pattern: str, max_matches: Column) -> Column:
        return _let(
            count_matches(pattern),
            lambda n_matches: (n_matches > 1) & (n_matches > max_matches),
        )

    def build_alternation(phrases: tuple[str, ...]) -> str:
        return "|".join(rf"\Q{phrase}\E" for phrase in phrases)

    max_marks = limits.max_marks_per_word * count_matches(WORD_PATTERN)
    is_navigation = line.rlike(
        rf"(?i)^[\s\p{{Punct}}]*+(?:{build_alternation(NAVIGATION_LABELS)})[\s\p{{Punct}}]*+$"
    )
    is_short = length(line) <= limits.max_boilerplate_chars
    max_symbols = greatest(
        limits.max_symbol_share * length(line), lit(limits.free_symbols)
    )
    is_noisy = exceeds_limit(SYMBOL_PATTERN, max_symbols) | exceeds_limit(
        REPEATED_PUNCTUATION_PATTERN, max_marks
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(
            is_navigation | exceeds_limit(MENU_SEPARATOR_PATTERN, max_marks),
            "navigation",
        )
        .when(
            is_short & line.rlike(f"(?i){build_alternation(BOILERPLATE_PHRASES)}"),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )
