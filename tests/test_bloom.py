"""Tests for the Bloom filter semi-join and for the repeated join, which partitions its input only once."""

import pytest

from cardwatch.operators.bloom import apply_bloom_filter, bloom_semi_join
from cardwatch.operators.skew import repeated_join
from cardwatch.storage.scratch import stage
from tests.support import to_multiset, measured


@pytest.mark.parametrize("blocks_per_pass", [1000, 7])
def test_bloom_filter_has_no_false_negatives_for_any_pass_count(
    spark, at_any_size, blocks_per_pass
):
    df = spark.range(30_000).selectExpr("nullif(string(id % 20000), '5') AS name", "id")
    batch_df = spark.range(400).selectExpr(
        "nullif(string(id * 70 % 21000), '0') AS name"
    )
    expected = to_multiset(df.join(batch_df, "name", "left_semi"))
    assert (
        to_multiset(bloom_semi_join(df, batch_df, "name"))
        == expected
        <= to_multiset(apply_bloom_filter(df, batch_df, blocks_per_pass))
    )
    assert bloom_semi_join(df, batch_df.limit(0), "name").isEmpty()


def test_bloom_filter_has_few_false_positives(spark, as_if_large):
    df = spark.range(100_000).selectExpr(
        "string(id % 1000) AS name", "id DIV 1000 AS hour"
    )
    assert 1000 <= apply_bloom_filter(df, df.where("hour = 7")).count() < 1100


def test_repeated_join_shuffles_input_only_once(spark, as_if_large):
    df = stage(spark.range(9000).selectExpr("if(id % 3 = 0, 0, id % 50) AS name", "id"))
    lookup_df = stage(spark.range(40).selectExpr("id AS name", "-id AS value"))
    with repeated_join(df, "name", salt_by=["id"]) as join:
        first_result = to_multiset(join(lookup_df))
        with measured(spark) as metrics:
            assert to_multiset(join(lookup_df)) == first_result
    assert (
        first_result == to_multiset(df.join(lookup_df, "name"))
        and metrics["shuffled_records"] < 500
    )
