"""Tests for each corpus pipeline stage on documents with injected defects and on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from wordtide.llm.frames import stored

JUNK, SHORT, WITH_MENU, COPY, NEAR_COPY, WITH_PASSAGE = range(200, 206)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the data directory, its texts by ID, and the expected cleaned texts of the retained injected documents."""
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(30, 300))
        for doc_id in range(120)
    }
    texts[1], texts[2], body, unique_text = (
        prose(rng, n_words) for n_words in (300, 80, 300, 200)
    )
    texts |= {
        JUNK: junk(rng, 100),
        SHORT: prose(rng, 19),
        WITH_MENU: f"Read more\n{body}",
        COPY: texts[1],
    }
    texts |= {
        NEAR_COPY: f"{texts[1]} And more.",
        WITH_PASSAGE: f"{texts[2]}\n{unique_text}",
    }
    docs_df = documents(spark, texts.values(), texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), texts, {WITH_MENU: body, WITH_PASSAGE: unique_text}


def test_pipeline_drops_or_trims_defective_documents_and_packs_clean_ones_intact(
    spark, corpus, monkeypatch
):
    data_dir, texts, trimmed_texts = corpus
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    clean_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id < JUNK and doc_id % 4
    }
    injected_ids_by_stage = [
        set(range(SHORT, 206)),
        set(range(WITH_MENU, 206)),
        set(trimmed_texts),
        set(trimmed_texts),
    ]
    assert [{row.doc_id for row in df.collect()} for df in stage_outputs[:4]] == [
        {*clean_texts, *ids} for ids in injected_ids_by_stage
    ]
    expected_texts = clean_texts | trimmed_texts
    assert_rows_equal(
        stage_outputs[3],
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in expected_texts.items()
        ],
    )
    n_tokens = map(
        len, reference_token_ids("word_bpe_49k.json", expected_texts.values(), 0)
    )
    assert_rows_equal(
        packed_df.groupBy("doc_id").sum("length"),
        zip(expected_texts, n_tokens, strict=True),
    )


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_TEXTS)])
def test_stages_handle_edge_case_rows_and_filters_return_document_schema(
    spark, corpus, n_rows
):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS[:n_rows], [0, 1, 2, None, 4, 4, 5, 5, 6, 7][:n_rows]
    )
    conflicting_df = with_conflicting_columns(
        docs_df, ["kept", "score", "clean_text", "kept_text", "length"]
    )
    with ThreadPoolExecutor() as pool:
        *filtered_dfs, packed_df = pool.map(
            lambda stage: stored(stage[1](spark, conflicting_df, corpus[0])),
            corpus_pipeline.STAGES,
        )
    assert all(
        df.dtypes == docs_df.dtypes and df.count() <= n_rows for df in filtered_dfs
    )
    assert packed_df.filter("piece = 0").count() == n_rows
