"""Tests for line and document filtering, with text metrics checked against reference SQL."""

from random import Random

from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from wordtide.llm import queries
from wordtide.llm.line_rules import RULES, clean_lines

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic web page lines.
LINES_BY_RULE = {
    None: [
        *(
            "",
            "  ",
            "It rains.",
            "“Does it?”",
            "A word. And a tail",
            "It costs $5 or 4% of a | b.",
            "雨です。",
        ),
        "The court read the privacy policy " + "and more " * 30 + "aloud.",
    ],
    "navigation": [
        "Home | News | Sport.",
        "Shop > Shoes > Boots",
        " [Read more...] ",
        "LOG IN",
    ],
    "boilerplate": [
        "Licensed under the terms of the day.",
        "We use cookies!",
        "© Nobody. All Rights Reserved.",
    ],
    "punctuation": [
        "a heading",
        "see www.example.invalid",
        "BUY!! NOW!! HERE!!",
        "a### b$$$ c.",
        "3.14",
    ],
}


def test_each_line_counts_toward_first_violated_rule(spark):
    cases = [(line, rule) for rule, lines in LINES_BY_RULE.items() for line in lines]
    result_df = clean_lines(documents(spark, [line for line, _ in cases]))
    expected = [
        (line, "" if violated else line, *(int(rule == violated) for rule in RULES))
        for line, violated in cases
    ]
    assert_rows_equal(
        result_df.select("text", "clean_text", *(f"n_{rule}_lines" for rule in RULES)),
        expected,
    )


def test_keeps_document_unless_short_repetitive_or_over_half_removed(spark):
    body = prose(Random(0), 60).replace("\n", " ")
    texts = [
        body,
        f"Home\n{body}\n\nmenu",
        f"{body}\n{'x' * len(body)}",
        f"{body}\nx{'x' * len(body)}",
    ]
    result_df = clean_lines(documents(spark, [*texts, "Too short.", f"{body}\n{body}"]))
    expected_texts = [body, f"{body}\n", body, body, "Too short.", f"{body}\n{body}"]
    assert_rows_equal(
        result_df.select("doc_id", "clean_text", "kept"),
        zip(range(6), expected_texts, [True] * 3 + [False] * 3),
    )


def test_metrics_match_sql_without_python_udfs_or_shuffle(spark, medium_dir):
    result_df = queries.line_quality(spark, medium_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert assert_matches_sql(
        result_df.select(*METRIC_COLUMNS), queries.TEXT_METRICS_SQL, medium_dir
    )


def test_metrics_match_sql_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<a>\t"], k=length))
        for length in range(5, 120)
    ]
    documents(spark, EDGE_CASE_TEXTS + repetitive_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.line_quality(spark, str(tmp_path)).select(*METRIC_COLUMNS)
    assert_matches_sql(result_df, queries.TEXT_METRICS_SQL, str(tmp_path))


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    text = prose(Random(3), 50)
    docs = with_conflicting_columns(
        documents(spark, [text, text, None], [1, 1, None]),
        ["kept", "n_words", "line", "words"],
    )
    result_df = clean_lines(docs).select("doc_id", "n_words", "kept", "`odd.name`")
    assert_rows_equal(
        result_df,
        [(1, 50, True, "extra"), (1, 50, True, "extra"), (None, 0, False, "extra")],
    )
    assert_rows_equal(clean_lines(documents(spark, [])), [])
