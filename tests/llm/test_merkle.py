"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import re

from pyspark.sql.functions import col

from cardwatch.llm.merkle import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprint,
)
from tests.llm.corpus_support import (
    EDGE_CASE_ROWS,
    generate_prose,
    read_rows,
    make_text_df,
)
from tests.support import to_multiset, get_executed_plan


def expected_root_hash(text):
    def hash_node(level, parts):
        return hashlib.sha256(":".join([level, *parts]).encode()).hexdigest()

    sections = [[]]
    for line in filter(None, re.split(r"(?<=\n)", text or "")):
        sentences = re.findall(r"[^.!?]*[.!?]+\s*|[^.!?]+", line, re.ASCII)
        sections[-1].append(
            hash_node(
                "paragraph",
                [hash_node("sentence", [sentence]) for sentence in sentences],
            )
        )
        if len(line) == 1 or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "document", [hash_node("section", section) for section in sections if section]
    )


def make_versions_df(spark, pairs):
    df = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id int, old string, new string",
    )
    return df.withColumns(
        {side: build_merkle_tree(col(side)) for side in ("old", "new")}
    )


def test_root_hashes_match_reference_for_sample_and_edge_case_texts(
    spark, small_tables
):
    rows = [*EDGE_CASE_ROWS, (8, "a\n\n\nb?! c\r\n")]
    rows += [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    documents_df = make_text_df(spark, rows).selectExpr(
        "*", "1 AS tree", "2 AS fingerprint"
    )
    result_df = with_fingerprint(documents_df).select(
        "doc_id", "fingerprint", "tree.length"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, expected_root_hash(text), len(text or "")) for doc_id, text in rows
    )
    assert not re.search("EvalPython|MapInArrow", get_executed_plan(result_df))
    assert with_fingerprint(make_text_df(spark, [])).isEmpty()


def test_any_edit_changes_root_hash(spark):
    variants = [
        "a. b",
        "a.b",
        "a.  b",
        "a.\nb",
        "a.\n\nb",
        "a. b\n",
        "A. b",
        "b. a",
        "",
        "\n",
    ]
    assert with_fingerprint(make_text_df(spark, enumerate(variants))).select(
        "fingerprint"
    ).distinct().count() == len(variants)


def test_similarity_weights_shared_sentences_by_length(spark):
    cases = {
        ("", None): 1,
        ("Same.", "Same."): 1,
        ("One.", ""): 0,
        ("Keep me. ab", "Keep me. xyz"): 9 / 14,
    }
    scores_df = make_versions_df(spark, cases).select(
        "doc_id", tree_similarity(col("old"), col("new"))
    )
    assert to_multiset(scores_df) == to_multiset(enumerate(cases.values()))


def test_locate_edits_returns_changed_sentences(spark):
    prefix, suffix = (
        "".join(f"{generate_prose(seed + line, 30)} №{line}.\n" for line in range(60))
        for seed in (0, 100)
    )
    pairs = [
        (
            f"{prefix}🦔 stays. Old words. Stays too.\n{suffix}",
            f"{prefix}🦔 stays. New! Stays too.\n{suffix}Added",
        ),
        (prefix, prefix),
        ("Twice. ", "Twice. Twice. "),
        ("Gone.", None),
    ]
    edits = locate_edits(make_versions_df(spark, pairs)).collect()
    actual = [
        (doc_id, side, pairs[doc_id][side == "new"][start:end])
        for doc_id, side, start, end in edits
    ]
    expected = [
        (0, "old", "Old words. "),
        (0, "new", "New! "),
        (0, "new", "Added"),
        (2, "new", "Twice. "),
    ]
    assert to_multiset(actual) == to_multiset([*expected, (3, "old", "Gone.")])
