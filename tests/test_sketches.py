"""Test sketch estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cardwatch.sketches import activity, queries, screen
from tests.support import to_multiset, sql_rows

EXACT_CARDS_SQL = """
    SELECT terminal_city, business_date, count(*), list(DISTINCT card_num)
    FROM linked_operations WHERE terminal_city IS NOT NULL GROUP BY ALL ORDER BY business_date"""


@pytest.fixture(params=["medium_tables", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_card_estimates_are_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in to_multiset(queries.get_active_cards(spark, data_dir))
    }
    cumulative_cards = {}
    exact_rows = sql_rows(data_dir, EXACT_CARDS_SQL)
    assert len(estimates) == len(exact_rows) > 0
    for city, business_date, n_operations, cards in exact_rows:
        cumulative_cards.setdefault(city, set()).update(cards)
        actual_count, *card_estimates = estimates[city, business_date]
        assert actual_count == n_operations
        assert card_estimates == pytest.approx(
            [len(cards), len(cumulative_cards[city])], rel=0.05, abs=1
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in to_multiset(queries.get_amount_quantiles(spark, data_dir))
    }
    groups = sql_rows(
        data_dir,
        "SELECT oper_type, oper_result, list_sort(list(amount)) FROM operations GROUP BY ALL",
    )
    assert len(estimates) == len(groups)
    for oper_type, oper_result, amounts in groups:
        count, *quantiles = estimates[oper_type, oper_result]
        assert count == len(amounts)
        for amount, rank in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) / count - 0.001
                <= rank
                <= bisect_right(amounts, amount) / count + 0.001
            )


def test_frequent_terminals_match_exact_counts_within_error_bounds(spark, data_dir):
    reject_counts_sql = "SELECT terminal, count(*) FROM operations WHERE oper_result = 'REJECT' AND terminal NOT NULL GROUP BY 1"
    assert_frequent_terminals(
        queries.get_frequent_reject_terminals(spark, data_dir),
        dict(sql_rows(data_dir, reject_counts_sql)),
    )


def assert_frequent_terminals(result_df, exact_counts):
    total = sum(exact_counts.values())
    result_rows = result_df.collect()
    assert {row.terminal for row in result_rows} >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    assert {row.total_rejects for row in result_rows} == {total}
    for terminal, estimate, _ in result_rows:
        assert (
            exact_counts[terminal] >= 0.001 * total
            and abs(estimate - exact_counts[terminal]) <= 0.001 * total
        )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count = 600_000
    operations_df = spark.range(row_count, numPartitions=6).selectExpr(
        "string(if(id % 3 = 0, floor(sqrt(pmod(hash(id), 40000))), id)) AS terminal",
        "string(id) AS card_num",
        "CAST(id AS decimal(18,2)) AS amount",
        "'PAYMENT' AS oper_type",
        "'REJECT' AS oper_result",
        "'Омск' AS terminal_city",
        "date_add(DATE'2021-03-01', int(id % 2)) AS business_date",
    )
    exact_counts = {
        terminal: n
        for (terminal,), n in to_multiset(operations_df.select("terminal")).items()
    }
    assert_frequent_terminals(
        activity.find_frequent_reject_terminals(operations_df), exact_counts
    )
    ranks = [
        float(amount) / row_count
        for amount in activity.estimate_amount_quantiles(operations_df).first()[3:]
    ]
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.001)
    cumulative_counts = sorted(
        row.cards_so_far
        for row in activity.estimate_active_cards(
            activity.build_card_sketches(operations_df)
        ).collect()
    )
    assert cumulative_counts == pytest.approx([row_count / 2, row_count], rel=0.05)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, warehouse, at_any_size
):
    passports_df = spark.range(60_000).selectExpr(
        "id", "format_string('00 %06d', id) AS passport"
    )
    filter_table = screen.get_bloom_filter_table(warehouse, "listed")
    screen.write_bloom_filter(
        filter_table, passports_df.where("id < 10000"), "passport"
    )
    candidates_df = screen.probe_bloom_filter(passports_df, "passport", filter_table)
    assert candidates_df.where("id < 10000").count() == 10_000
    assert candidates_df.where("id >= 10000").count() < 100
    assert filter_table.read().count() <= 5000


def test_blacklist_candidates_include_all_currently_blacklisted_clients(
    spark, medium_tables
):
    blacklisted_clients_sql = """
        SELECT client_id, passport_num
        FROM client_history AS clients JOIN blacklist_history USING (passport_num, effective_to)
        WHERE effective_to > '2999' AND clients.deleted_flg = 0"""
    expected = to_multiset(sql_rows(medium_tables, blacklisted_clients_sql))
    actual = to_multiset(queries.get_blacklist_candidates(spark, medium_tables))
    assert expected and expected <= actual and len(actual) <= len(expected) + 3
