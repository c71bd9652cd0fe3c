"""Tests that each corpus pipeline stage removes exactly the expected documents."""

import pytest

import corpus_pipeline
from starblend.llm.queries import read_table
from starblend.sources.scratch import materialize
from tests.llm.corpus import (
    INSULTS,
    LEAKED_TEXT,
    insulting,
    make_edge_case_tables,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    tables = make_edge_case_tables()
    original = prose("original", 4_000)
    expected_drops = {
        "toxicity": [insulting(500, 300)],
        "language_id": [
            None,
            "",
            "123 456",
            "Это выдуманный текст.",
            "qwpoi zxcvb mjkl",
        ],
        "simhash_near_dedup": [original, original.upper(), f"{original} thing"],
        "benchmark_decontamination": [f"{prose('host', 500)} {LEAKED_TEXT}"],
    }
    texts = [
        original,
        *(text for stage_texts in expected_drops.values() for text in stage_texts),
    ]
    tables["documents"] = tables["documents"][:120] + [
        (1_000 + n, text) for n, text in enumerate(texts)
    ]
    expected_drops["toxicity"] += [
        text for doc_id, text, *_ in tables["documents"][:120] if doc_id % 4 == 0
    ]
    data_dir = write_corpus(tmp_path, tables)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs, data_dir)
        assert (
            filtered_df.dtypes == docs.dtypes
            and get_physical_plan(filtered_df).count("EvalPython") <= 1
        )
        retained_df = materialize(filtered_df, name)
        assert_same_rows(
            docs.exceptAll(retained_df).select("text"),
            [(text,) for text in expected_drops[name]],
        )
        docs = retained_df
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        encoded_df.select("doc_id", "lossless"), docs.selectExpr("doc_id", "true")
    )


@pytest.fixture
def apply_to_odd_rows(spark, odd_corpus_dir):
    docs = read_table(spark, odd_corpus_dir, "documents")
    return lambda stage: (
        collect_tuples(stage(spark, docs, odd_corpus_dir)),
        collect_tuples(docs),
    )


def test_toxicity_filter_drops_only_edge_case_rows_with_insults(apply_to_odd_rows):
    output_rows, input_rows = apply_to_odd_rows(corpus_pipeline.drop_toxic)
    assert_same_rows(
        output_rows, [row for row in input_rows if INSULTS[0] not in (row[1] or "")]
    )


def test_language_filter_keeps_duplicate_prose_and_drops_rows_without_letters(
    apply_to_odd_rows,
):
    output_rows, input_rows = apply_to_odd_rows(
        corpus_pipeline.drop_unidentified_languages
    )
    prose_rows = [row for row in input_rows if len((row[1] or "").split()) >= 30]
    assert_same_rows([row for row in output_rows if row in prose_rows], prose_rows)
    assert {row[1] for row in output_rows if row not in prose_rows} <= {"one"}


def test_deduplication_keeps_one_row_with_smallest_id(apply_to_odd_rows):
    output_rows, input_rows = apply_to_odd_rows(corpus_pipeline.drop_near_duplicates)
    rows_by_id_desc = sorted(
        input_rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    first_by_words = {
        tuple((text or "").encode().lower().split()): (doc_id, text)
        for doc_id, text, *_ in rows_by_id_desc
    }
    assert_same_rows([row[:2] for row in output_rows], list(first_by_words.values()))


def test_decontamination_drops_only_edge_case_rows_with_benchmark_items(
    apply_to_odd_rows,
):
    output_rows, input_rows = apply_to_odd_rows(corpus_pipeline.drop_benchmark_leaks)
    assert_same_rows(
        output_rows,
        [
            row
            for row in input_rows
            if LEAKED_TEXT not in (row[1] or "") and row[1] != "Two  WORDS"
        ],
    )


def test_edge_case_rows_are_encoded_losslessly(apply_to_odd_rows):
    output_rows, input_rows = apply_to_odd_rows(corpus_pipeline.encode_pieces)
    assert_same_rows(
        [(row[0], row[2] > 0, row[3]) for row in output_rows],
        [(row[0], bool(row[1]), True) for row in input_rows],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_tables(spark, empty_corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert not collect_tuples(
        stage(spark, read_table(spark, empty_corpus_dir, "documents"), empty_corpus_dir)
    )
