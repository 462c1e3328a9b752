"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from salesmart.llm.bpe import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, to_multiset, make_failing_df, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(9)
PASSAGE, QUESTION, ESSAY, OWN = (prose(RNG, count) for count in (60, 20, 5000, 70))


def add_document_metadata(rows):
    return [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows, labels = make_labelled_corpus(200)
    stage_cases = {
        1000: junk(RNG, 90),
        1001: f"{PASSAGE}\n{ESSAY}",
        1002: f"{OWN}\n{PASSAGE}",
        1003: PASSAGE,
        1004: f"{PASSAGE} {ESSAY}",
        1005: f"{prose(RNG, 80)} {QUESTION}",
    }
    rows += [
        *stage_cases.items(),
        (1002, stage_cases[1002]),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, add_document_metadata(rows)),
        "labels": ("doc_id bigint, quality int", labels),
        "benchmark": ("item_id bigint, text string", [(1, QUESTION), (None, None)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (schema, table_rows) in tables.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), table_rows),
            path / f"{name}.parquet",
        )
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    rows, labels = make_labelled_corpus(200)
    clean_rows = [row for row, (_, label) in zip(rows, labels, strict=True) if label]
    expected = [*clean_rows, (1001, f"{PASSAGE}\n{ESSAY}"), (1002, OWN)]
    actual = Tokenizer.load().decode(corpus_pipeline.run(spark, folder)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        add_document_metadata(expected)
    )
    assert all(row.decoded.decode() == row.text for row in actual)
    assert all(row.n_tokens == len(row.token_ids) for row in actual)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def keep_low_ids(spark, docs_df, data_dir):
        return docs_df.filter("doc_id < 10")

    def keep_even_ids(spark, docs_df, data_dir):
        return docs_df.filter("doc_id % 2 = 0")

    def inject_failure(spark, docs_df, data_dir):
        return make_failing_df(docs_df)

    argv = ["--tables", folder, "--root", str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("few", keep_low_ids), ("even", inject_failure)]
    )
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.main(argv, spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("few", inject_failure), ("even", keep_even_ids)]
    )
    corpus_pipeline.main(argv, spark)
    stage_counts = [line.split()[:2] for line in capsys.readouterr().out.splitlines()]
    assert stage_counts == [["few", "10"], ["even", "5"]]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("simhash_near_dedup", [None, 1, 3]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3]),
        ("bpe_encoding", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_input_columns(
    spark, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = add_document_metadata(
        [(None, OWN), (1, None), (2, ""), (3, ESSAY), (3, ESSAY)]
    )
    conflicting_cols = [
        "kept",
        "others",
        "n_lines",
        "n_words",
        "fingerprint",
        "contaminated",
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *conflicting_cols
    )
    rows_by_id = {row[0]: (*row, *conflicting_cols) for row in rows}
    assert to_multiset(stage(spark, docs_df, folder), *docs_df.columns) == to_multiset(
        rows_by_id[doc_id] for doc_id in kept
    )

    empty_df = stage(spark, make_df(spark, DOCUMENTS_SCHEMA), folder)
    assert empty_df.isEmpty() and empty_df.dtypes[:5] == docs_df.dtypes[:5]
