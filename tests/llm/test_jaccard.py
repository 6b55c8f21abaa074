"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import jaccard, packets
from cardwatch.llm.arrays import lengths_to_offsets
from cardwatch.llm.jaccard import near_duplicates
from cardwatch.llm.queries import near_duplicate_groups
from cardwatch.llm.set_skipping import (
    OverlapCounter,
    TokenSets,
    SkipIndex,
    find_similar_sets,
)
from cardwatch.portable_sql import build_relation_query
from tests.llm.corpus_support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_text_df,
)
from tests.support import assert_matches, to_multiset


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_similarity(documents, width=5, percent=80):
    shingles = {}
    for doc_id, text in documents.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b], percent)
    ]
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return to_multiset(
        (
            key,
            len(shingles[key]),
            min(components[key]),
            sum(key in edge for edge in edges),
        )
        for key in shingles
    )


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicate texts, including one large cluster and a widely shared passage."""
    rng, documents = Random(seed), []
    passage = [f"p{i}" for i in range(40)]
    for size in [120, 30, *[4] * 15]:
        cluster = [
            [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 150))]
            + passage * (size != 4)
        ]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(500)}"
            ] * rng.randrange(3)
            cluster.append(words or ["x"])
        documents += cluster
    documents += [[f"own{i}"] * (i % 12) + passage for i in range(60)]
    rng.shuffle(documents)
    return {
        1000 * i - 50_000: rng.choice([" ", "\n", " \t"]).join(words)
        for i, words in enumerate(documents)
    }


def make_token_sets(sets):
    tokens = np.array([token for members in sets for token in sorted(members)])
    sizes = np.array([len(members) for members in sets])
    return TokenSets(tokens, lengths_to_offsets(sizes), sizes)


def test_sample_corpus_matches_reference_sql(spark, medium_tables):
    assert_matches(
        near_duplicate_groups(spark, medium_tables),
        medium_tables,
        build_relation_query("near_duplicate_groups"),
    )


def test_transitive_duplicates_and_shared_passages(spark):
    documents = generate_near_duplicates(1)
    assert to_multiset(
        near_duplicates(make_text_df(spark, documents.items()))
    ) == brute_force_similarity(documents)


def test_large_groups_are_split_without_dropping_or_duplicating_pairs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "BUCKET_SHINGLES", 500)
    monkeypatch.setattr(packets, "DIRECT_BUCKETS", 10)
    documents = generate_near_duplicates(2)
    result_df = near_duplicates(
        make_text_df(spark, documents.items()), width=3, percent=60, block_sets=16
    )
    assert to_multiset(result_df) == brute_force_similarity(documents, 3, 60)


def test_edge_case_rows_and_similarity_at_threshold(spark):
    extra_documents = {
        10: "a b c d e f g h",
        11: "A b c d e f g h i",
        12: "ONE two",
        13: "one\x0btwo",
        14: "one\xa0two",
        15: "GRÜßE, 世界 🦔",
        16: f"{LONG_TEXT} more",
    }
    result_df = near_duplicates(
        make_text_df(spark, [*EDGE_CASE_ROWS, *extra_documents.items()])
    )
    assert to_multiset(result_df) == brute_force_similarity(
        EDGE_CASE_DOCUMENTS | extra_documents
    )
    assert {(11, 5, 10, 1), (13, 1, 12, 1), (14, 1, 14, 0), (2, 0, 2, 0)} <= set(
        to_multiset(result_df)
    )


def test_empty_input(spark):
    assert near_duplicates(make_text_df(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_each_pair_is_found_once_across_token_partitions(sets, percent):
    full_mask = np.ones(len(sets), bool)
    actual = [
        tuple(sorted((probe, match)))
        for partition_tokens in (np.arange(0, 12, 2), np.arange(1, 12, 2))
        for probe, matches in find_similar_sets(
            make_token_sets(sets), full_mask, full_mask, partition_tokens, percent
        )
        for match in matches
    ]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], percent)
    ]


def test_skip_index_applies_positional_filter():
    sets = [{2, *range(10, 19)}, {1, 2, *range(10, 18)}, {0, 1, 2, *range(10, 17)}]
    set_ids, tokens = SkipIndex(make_token_sets(sets), np.ones(3, bool), 80).probe(
        np.array([2, *range(30, 39)]), 10
    )
    assert (set_ids.tolist(), tokens.tolist()) == ([0, 1], [2, 2])


def test_overlaps_are_derived_from_a_similar_set():
    sets = [set(range(50)) - {i} | {100 + i} for i in range(20)]
    token_sets = make_token_sets(sets)
    counter = OverlapCounter(token_sets, np.ones(20, bool))
    for i, members in enumerate(sets):
        assert counter.overlaps(token_sets.of(i), np.arange(20)).tolist() == [
            len(members & other) for other in sets
        ]
    assert counter.derived == 19 * 20


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        near_duplicates(make_text_df(spark, []), percent=0)
