"""Per-stage and end-to-end tests for the corpus pipeline. The added rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardwatch.llm.corpus import CORPUS_TABLES, DOCUMENT_SCHEMA, read_corpus
from cardwatch.storage.scratch import stage
from tests.llm.corpus_support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    as_dicts,
    read_rows,
    table,
)
from tests.llm.test_jaccard import brute_force_similarity
from tests.llm.test_pii import plain_spans
from tests.support import arrow_table, to_multiset

STAGES = dict(corpus_pipeline.STAGES)


def test_stage_outputs_and_end_to_end_run(spark, small_tables):
    documents_df, outputs = read_corpus(spark, small_tables, "documents"), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(transform(spark, documents_df, small_tables))
        assert (
            dict(documents_df.dtypes) == DOCUMENT_SCHEMA
            and documents_df.where("n_chars <> length(text)").isEmpty()
        )
        outputs[name] = {row["doc_id"]: row["text"] for row in as_dicts(documents_df)}

    labels = read_rows(small_tables, "labels")
    assert sum(
        (row["doc_id"] in outputs["quality"]) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)
    assert outputs["language"] == outputs["quality"]
    assert (
        set(outputs["near_duplicates"])
        == {row[2] for row in brute_force_similarity(outputs["language"])}
        != set(outputs["language"])
    )
    pii_doc_ids = {
        doc_id
        for doc_id, text in outputs["near_duplicates"].items()
        if plain_spans(text)
    }
    assert pii_doc_ids == {
        doc_id
        for doc_id, _ in outputs["near_duplicates"].items()
        ^ outputs["personal_data"].items()
    }
    assert pii_doc_ids and not any(map(plain_spans, outputs["personal_data"].values()))
    packed = to_multiset(corpus_pipeline.run(spark, small_tables))
    assert packed == to_multiset(STAGES["packing"](spark, documents_df, small_tables))
    assert {piece[1] for piece in packed} == set(outputs["personal_data"])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", {*EDGE_CASE_DOCUMENTS, None}),
        ("language", {4, 5, None, -7}),
        ("near_duplicates", set(EDGE_CASE_DOCUMENTS)),
        ("personal_data", set(EDGE_CASE_DOCUMENTS)),
        ("packing", set(EDGE_CASE_DOCUMENTS)),
    ],
)
def test_edge_case_rows(spark, empty_tables, name, kept):
    rows = [
        (
            doc_id,
            text if doc_id else "the text",
            None if doc_id == 2 else "en",
            None,
            None,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = STAGES[name](
        spark,
        table(spark, DOCUMENT_SCHEMA, rows).selectExpr("*", "1 AS TEXT"),
        empty_tables,
    )
    assert name == "packing" or result_df.columns == list(DOCUMENT_SCHEMA)
    assert {row["doc_id"] for row in as_dicts(result_df)} == kept


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_tables, medium_tables, tmp_path, monkeypatch
):
    scratch_files = []

    def filter_by_length(spark, docs, sf_dir):
        filtered_df = stage(docs.where("n_chars > 500"))
        scratch_files.extend(
            Path(uri.removeprefix("file://")) for uri in filtered_df.inputFiles()
        )
        return filtered_df

    def select_ids(spark, docs, sf_dir):
        return docs.select("doc_id")

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_by_length), ("second", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.resume(spark, small_tables, str(tmp_path))
    assert scratch_files and not any(map(Path.exists, scratch_files))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", interrupt), ("second", select_ids)]
    )
    long_doc_ids = [
        (row["doc_id"],)
        for row in read_rows(small_tables, "documents")
        if row["n_chars"] > 500
    ]
    assert long_doc_ids and to_multiset(
        corpus_pipeline.resume(spark, small_tables, str(tmp_path))["second"]
    ) == to_multiset(long_doc_ids)
    with pytest.raises(ValueError, match="was computed from"):
        corpus_pipeline.resume(spark, medium_tables, str(tmp_path))


def test_empty_input(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()


@pytest.fixture
def empty_tables(tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            arrow_table(CORPUS_TABLES[name], []), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)
