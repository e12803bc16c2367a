"""Tests for the corpus pipeline on injected cases, and for the predefined queries against their reference SQL."""

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    table,
    with_edge_case_rows,
)
from tillcast.llm import queries, queries_sql
from tillcast.sources.scratch import materialize

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 300) for _ in range(30)]
ITEM = generate_text(RNG, 30)
OWN_PART = generate_text(RNG, 200)
LOW_QUALITY_DOCS = {
    doc_id: " ".join(f"{word}###" for word in generate_text(RNG, 90).split())
    for doc_id in range(100, 115)
}
INJECTED_DOCS = {
    200: CLEAN_TEXTS[0],
    201: CLEAN_TEXTS[1] + " w1",
    202: f"{OWN_PART} {' '.join(CLEAN_TEXTS[2].split()[:60])}",
    203: f"{generate_text(RNG, 100)} {ITEM}",
    204: f"{generate_text(RNG, 900)} {ITEM}",
    205: " ".join(CLEAN_TEXTS[3].split()[100:180]),
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = dict(enumerate(CLEAN_TEXTS)) | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": (
            [(doc_id, text, len(text)) for doc_id, text in texts.items()],
            "doc_id bigint, text string, n_chars bigint",
        ),
        "labels": (
            [
                (doc_id, int(doc_id not in LOW_QUALITY_DOCS))
                for doc_id in texts
                if doc_id < 200
            ],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, rows_and_schema in tables.items():
        table(spark, *rows_and_schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_filters_injected_cases_and_keeps_clean_documents(
    spark, planted_dir, library_ids
):
    token_counts = dict(
        corpus_pipeline.run(spark, planted_dir)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    expected = dict(enumerate(CLEAN_TEXTS)) | {202: OWN_PART, 204: INJECTED_DOCS[204]}
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in expected.items()
    }


def test_substring_dedup_updates_n_chars(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, planted_dir)
    assert deduped_df.dtypes == docs.dtypes
    assert all(row.n_chars == len(row.text) > 0 for row in deduped_df.collect())


@pytest.mark.parametrize(
    "rows",
    [[], with_edge_case_rows([*CLEAN_TEXTS[:3], "long " * 100_000])],
    ids=["empty", "odd"],
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_passthrough_columns(
    spark, planted_dir, name, stage, rows
):
    docs = create_documents_df(spark, rows)
    result_df = materialize(stage(spark, docs, planted_dir), name)
    assert result_df.isEmpty() == (not rows)
    if stage is not corpus_pipeline.pack_into_sequences:
        assert result_df.dtypes == docs.dtypes
        assert {
            value for row in result_df.drop("doc_id", "text").collect() for value in row
        } <= {"extra"}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["urls", "passages", "benchmark"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(query(spark, sample_dir), run_sql(statement, sample_dir))
