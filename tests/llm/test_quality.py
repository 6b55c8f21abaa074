"""Tests for the factorisation machine and the quality classifier."""

from itertools import combinations

import numpy as np
import pytest

from cardwatch.llm.arrays import CsrMatrix, lengths_to_offsets
from cardwatch.llm.corpus import IS_HELD_OUT, read_corpus
from cardwatch.llm.factorisation import FactorisationMachine
from cardwatch.llm.quality import train_quality_model, with_quality
from cardwatch.llm.queries import score_quality, quality_scores
from tests.llm.corpus_support import (
    EDGE_CASE_ROWS,
    as_dicts,
    generate_prose,
    read_rows,
    table,
    make_text_df,
)
from tests.support import to_multiset

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return CsrMatrix(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        columns,
        matrix[rows, columns],
    )


@pytest.fixture
def small_machine():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6, 5)) * rng.integers(0, 2, (6, 5))
    return FactorisationMachine(rng.normal(size=5), rng.normal(size=(3, 5))), features


def test_linear_time_score_matches_pairwise_sum(small_machine):
    model, features = small_machine
    interactions = model.factors.T @ model.factors
    pairwise_sum = sum(
        interactions[i, j] * features[:, i] * features[:, j]
        for i, j in combinations(range(5), 2)
    )
    assert np.allclose(
        model.margins(to_sparse_rows(features))[0],
        features @ model.weights + pairwise_sum,
    )


def test_gradient_matches_finite_differences(small_machine):
    (model, features), labels = small_machine, np.array([0, 1, 1, 0, 1, 0])

    def compute_log_loss(parameters):
        scores = FactorisationMachine(parameters[0], parameters[1:]).probabilities(
            to_sparse_rows(features)
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    base_params = np.vstack(model)
    steps = 1e-6 * np.eye(20).reshape(20, 4, 5)
    numerical_gradient = [
        (compute_log_loss(base_params + step) - compute_log_loss(base_params - step))
        / 2e-6
        for step in steps
    ]
    assert np.allclose(
        model.gradient(to_sparse_rows(features), labels).ravel(),
        numerical_gradient,
        atol=1e-6,
    )


def test_feature_interactions_learn_xor():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    model = FactorisationMachine.fit(
        features, np.array([0, 1, 1, 0]), width=4, rank=2, seed=1
    )
    assert model.probabilities(features).round().tolist() == [0, 1, 1, 0]


def test_held_out_accuracy_without_label_or_metadata_leakage(spark, medium_tables):
    scores = as_dicts(quality_scores(spark, medium_tables))
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_tables, "labels")
    }
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    documents_df = (
        read_corpus(spark, medium_tables, "documents")
        .drop("lang", "source")
        .repartition(5)
    )
    flip_label_expr = f"if({IS_HELD_OUT}, 1 - quality, quality) AS quality"
    rerun_df = score_quality(
        documents_df,
        read_corpus(spark, medium_tables, "labels").selectExpr(
            "doc_id", flip_label_expr
        ),
    )
    assert to_multiset(rerun_df.select("doc_id", "quality_score")) == to_multiset(
        (row["doc_id"], row["score"]) for row in scores
    )


def test_learns_metadata_features_and_scores_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *((i, generate_prose(i // 2, 40)) for i in range(10, 90))]
    labels = [(i, i % 2) for i in range(10, 70)]
    labels += [(1, None), (None, 1), (4, 0), (4, 1), (5, 7), (999, 1)]
    documents_df = make_text_df(spark, rows).selectExpr(
        "*", "doc_id % 2 AS site", "'extra' AS quality_score"
    )
    model = train_quality_model(
        documents_df, table(spark, LABEL_SCHEMA, labels), ["site"], max_examples=50
    )
    scored_df = with_quality(documents_df, model)
    assert scored_df.columns == documents_df.columns
    scores = scored_df.select("doc_id", "quality_score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == doc_id % 2 for doc_id, score in scores if (doc_id or 0) >= 70
    )
    assert (
        dict(scores)[1]
        == with_quality(documents_df.fillna({"text": ""}), model)
        .where("doc_id = 1")
        .first()[-1]
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(make_text_df(spark, []), table(spark, LABEL_SCHEMA, []))
    assert with_quality(make_text_df(spark, []), model).isEmpty()
    assert (
        with_quality(make_text_df(spark, [(1, None)]), model).first().quality_score
        == 0.5
    )
