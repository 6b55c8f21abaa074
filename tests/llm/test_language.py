"""Tests for language identification against held-out documents and a reference naive Bayes classifier."""

import math
import re
from collections import Counter
from statistics import mean

import pytest

from cardwatch.llm.corpus import IS_HELD_OUT, TEXT_SCHEMA, read_corpus
from cardwatch.llm.language import BUCKET_BITS, train_language_model, with_language
from cardwatch.llm.queries import predict_document_languages, identify_languages
from tests.llm.corpus_support import (
    EDGE_CASE_ROWS,
    as_dicts,
    read_rows,
    table,
    make_text_df,
)
from tests.support import to_multiset

LABELLED_TEXT_SCHEMA = TEXT_SCHEMA | {"lang": "string"}


def ngrams(text):
    normalised = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalised[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalised) - size + 1)
    ]


def test_held_out_accuracy_without_label_leakage(spark, medium_tables):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_tables, "documents")
    }
    predictions = as_dicts(predict_document_languages(spark, medium_tables))
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    relabel_expr = f"if({IS_HELD_OUT}, 'xx', lang) AS lang"
    rerun_df = identify_languages(
        read_corpus(spark, medium_tables, "documents").selectExpr(
            "doc_id", "text", relabel_expr
        )
    )
    assert to_multiset(rerun_df.select("doc_id", "lang_pred")) == to_multiset(
        (row["doc_id"], row["lang_pred"]) for row in predictions
    )


def test_scores_match_reference_naive_bayes(spark):
    examples = [
        (1, "The cat, the hat!", "en"),
        (2, "that 42 it", "en"),
        (3, "Der Bär hat Käse", "de"),
    ]
    counts = {
        label: Counter(n for _, t, lang in examples if lang == label for n in ngrams(t))
        for label in ("de", "en")
    }
    model = train_language_model(
        table(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*examples, (4, "unlabelled", None), (5, "123", "fr")],
        )
    )
    assert model.languages == ["de", "en"]
    for row in with_language(
        make_text_df(spark, enumerate(["hat", "BÄR?", "the-der", "zzz"])), model
    ).collect():
        scores = {}
        for label, prior in (("de", 1 / 3), ("en", 2 / 3)):
            total = counts[label].total() + 0.1 * 2**BUCKET_BITS
            scores[label] = prior * math.prod(
                (counts[label][ngram] + 0.1) / total for ngram in ngrams(row.text)
            ) ** (1 / 3)
        assert row.lang_pred == max(scores, key=scores.get)
        coverage = mean(ngram in counts[row.lang_pred] for ngram in ngrams(row.text))
        assert row.lang_score == pytest.approx(
            coverage * max(scores.values()) / sum(scores.values()), abs=1e-4
        )


def test_edge_case_rows_and_ties(spark):
    model = train_language_model(
        table(
            spark,
            LABELLED_TEXT_SCHEMA,
            [(1, "same", "b"), (2, "same", "a"), (3, None, "c")],
        )
    )
    rows = [*EDGE_CASE_ROWS, (7, "12 + 3 🦔"), (8, "Same"), (9, "совсем другое письмо")]
    documents_df = make_text_df(spark, rows).selectExpr(
        "*", "1 AS lang_pred", "'extra' AS lang_score"
    )
    predictions_df = with_language(documents_df, model)
    assert predictions_df.columns == documents_df.columns
    expected = [
        (doc_id, "und" if doc_id in (1, 2, 3, 7) else "a") for doc_id, _ in rows
    ]
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        expected
    )
    scores = dict(predictions_df.select("doc_id", "lang_score").collect())
    assert [scores[doc_id] for doc_id in (1, 2, 3, 7, 8)] == [
        0,
        0,
        0,
        0,
        0.5,
    ] and 0 < scores[9] < 0.1


def test_long_text_is_not_truncated(spark):
    model = train_language_model(
        table(spark, LABELLED_TEXT_SCHEMA, [(1, "aaa", "first"), (2, "zzz", "second")])
    )
    assert (
        with_language(
            make_text_df(spark, [(1, "aaa " * 200_000 + "zzz " * 200_001)]), model
        )
        .first()
        .lang_pred
        == "second"
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(table(spark, LABELLED_TEXT_SCHEMA, []))
    assert with_language(make_text_df(spark, []), model).isEmpty()
    assert with_language(make_text_df(spark, [(1, "text")]), model).first()[-2:] == (
        "und",
        0,
    )
