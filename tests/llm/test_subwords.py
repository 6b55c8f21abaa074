"""Tests for subword sampling against exhaustive lattice enumeration and the SentencePiece decoder."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.lattice import Vocabulary
from cardwatch.llm.queries import SUBWORD_MODEL, get_sampled_segmentations
from cardwatch.llm.subwords import sample_segmentations, with_decoded_text
from cardwatch.llm.tokens import tokenizer_path
from tests.llm.corpus_support import (
    EDGE_CASE_ROWS,
    as_dicts,
    generate_prose,
    read_rows,
    make_text_df,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(SUBWORD_MODEL)


def enumerate_segmentations(model_path, text, alpha):
    vocabulary = Vocabulary.load(model_path)
    piece_to_id = {
        vocabulary.surfaces[piece_id].decode(): piece_id
        for piece_id in vocabulary.ordinary
    }

    def segment(suffix):
        heads = (
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_to_id
        )
        return (
            [
                (piece_to_id[head], *tail)
                for head in heads
                for tail in segment(suffix[len(head) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * vocabulary.scores[list(ids)].sum())
        for ids in segment(f" {text}")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sample_corpus_segmentations_are_distinct_and_round_trip(
    spark, small_tables, model
):
    documents = {
        row["doc_id"]: row["text"] for row in read_rows(small_tables, "documents")
    }
    decoder = SentencePieceProcessor(model_file=model)
    samples_by_doc = defaultdict(list)
    for row in as_dicts(get_sampled_segmentations(spark, small_tables)):
        text = documents[row["doc_id"]]
        assert (
            decoder.decode(row["ids"]) == text
            and row["log_prob"] <= 0
            and row["log_inclusion"] <= 0
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        samples_by_doc[row["doc_id"]].append(tuple(row["ids"]))
    assert set(samples_by_doc) == set(documents) and all(
        len(set(samples)) == len(samples) > 1 for samples in samples_by_doc.values()
    )


def test_excess_sample_count_returns_each_segmentation_once(spark, model):
    expected = enumerate_segmentations(model, "the 42 cat", 0.5)
    samples_df = sample_segmentations(
        make_text_df(spark, [(1, "the 42 cat")]),
        model,
        samples=len(expected) + 5,
        alpha=0.5,
    )
    probs_df = samples_df.selectExpr("ids", "exp(log_prob)", "log_inclusion")
    assert to_multiset(probs_df) == to_multiset(
        (ids, prob, 0) for ids, prob in expected.items()
    )


def test_samples_without_replacement_with_unbiased_weights(spark, model):
    probs = enumerate_segmentations(model, "to be", 0.2)
    trials = 20_000
    rows = as_dicts(
        sample_segmentations(
            spark.range(trials).selectExpr("id AS doc_id", "'to be' AS text"), model, 2
        )
    )
    counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    weights = Counter()
    for row in rows:
        weights[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / trials
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        assert counts[1, ids] / trials == pytest.approx(prob, abs=0.012)
        assert counts[2, ids] / trials == pytest.approx(second_prob, abs=0.012)
        assert weights[ids] == pytest.approx(prob, abs=0.012)


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    rows = [(doc_id, generate_prose(doc_id // 2, 60)) for doc_id in range(20)]
    samples = to_multiset(
        sample_segmentations(make_text_df(spark, rows, partitions=1), model)
    )
    assert samples == to_multiset(
        sample_segmentations(make_text_df(spark, rows[::-1], partitions=7), model)
    )
    assert len({row[2] for row in samples}) == len(samples)
    assert not samples & to_multiset(
        sample_segmentations(make_text_df(spark, rows), model, seed=2)
    )


def test_edge_case_texts_round_trip(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "  ▁mark <s> \x00\r\n  "),
        (8, "a" * 5000),
        (9, "1" * 5000 + " the"),
    ]
    decoded_df = with_decoded_text(
        sample_segmentations(make_text_df(spark, rows), model, samples=3), model
    )
    actual = to_multiset(decoded_df.select("doc_id", "text"))
    assert set(actual) == {(doc_id, text or "") for doc_id, text in rows}
    assert (
        actual[1, ""],
        actual[2, ""],
        actual[EDGE_CASE_ROWS[3]],
        actual[EDGE_CASE_ROWS[-1]],
    ) == (1, 1, 6, 3)
    assert with_decoded_text(
        sample_segmentations(make_text_df(spark, []), model), model
    ).isEmpty()


def test_decodes_edge_case_token_ids(spark, model):
    ids = SentencePieceProcessor(model_file=model).encode("Hello 🦔")
    cases = [
        (None, None),
        ([], ""),
        ([1, *ids, 2, None, -5, 10**6], "Hello 🦔"),
        (ids[:-1], "Hello \ufffd"),
    ]
    df = spark.createDataFrame(
        [(input_ids, "extra") for input_ids, _ in cases], "ids array<int>, text string"
    )
    assert to_multiset(with_decoded_text(df, model)) == to_multiset(cases)
