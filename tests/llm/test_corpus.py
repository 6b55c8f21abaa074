"""Tests for edge-case input handling and the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from cardwatch.llm.arrays import CsrMatrix, iter_chunks, row_sums
from cardwatch.llm.corpus import TEXT_SCHEMA, deduplicate_by_id, conform_to_schema
from cardwatch.llm.expressions import prefix_sums
from cardwatch.llm.packets import pack, unpack
from tests.llm.corpus_support import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, make_text_df
from tests.support import to_multiset


def test_deduplicate_by_id_keeps_one_row_per_id(spark, at_any_size):
    assert to_multiset(
        deduplicate_by_id(make_text_df(spark, EDGE_CASE_ROWS), TEXT_SCHEMA)
    ) == to_multiset(EDGE_CASE_DOCUMENTS.items())


def test_conform_to_schema_selects_first_matching_column(spark):
    df = spark.sql(
        "SELECT 'other case' AS TEXT, 7 AS doc_id, 'first' AS text, 'second' AS text, 1 AS `a.b`"
    )
    assert to_multiset(conform_to_schema(df, TEXT_SCHEMA)) == to_multiset(
        [(7, "first")]
    )
    with pytest.raises(ValueError, match="doc_id"):
        conform_to_schema(df.drop("doc_id"), TEXT_SCHEMA)


def test_prefix_sums(spark):
    df = spark.range(18).select(prefix_sums(expr("array_repeat(2, int(id))")))
    assert to_multiset(df) == to_multiset(
        ([*range(2, 2 * size + 1, 2)],) for size in range(18)
    )


def test_iter_chunks_does_not_split_texts():
    batch = pa.array(["skipped", "abc", None, "x" * 50, "", "d", "e"])[1:]
    chunks = list(iter_chunks(batch, 4))
    assert len(chunks) > 1
    assert [text for _, chunk in chunks for text in chunk.to_pylist()] == [
        "abc",
        "",
        "x" * 50,
        "",
        "d",
        "e",
    ]


def test_sparse_operations_match_dense_results():
    counts = CsrMatrix.count(np.array([3, 1, 1, 1]), np.array([0, 2, 3, 2]), 5, 2)
    assert counts.dot(np.array([1, 10, 100, 1000])).tolist() == [0, 1200, 0, 1, 0]
    assert row_sums(np.empty(0), np.zeros(3, int)).tolist() == [0, 0]


def test_pack_round_trips_int64_values_per_bucket():
    first, second = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 1000))
    packets = pa.table(pack(first % 300, first, second))
    for row, bucket in enumerate(packets["bucket"].to_pylist()):
        in_bucket = first % 300 == bucket
        assert np.array_equal(
            unpack(packets[row : row + 1], 2), [first[in_bucket], second[in_bucket]]
        )
