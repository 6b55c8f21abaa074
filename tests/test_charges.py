"""Tests for duplicate charges, unbacked refunds and the daily cash limit. Handwritten rows are synthetic."""

from decimal import Decimal

import pytest

from cardwatch import schemas
from cardwatch.analytics import queries
from cardwatch.analytics.charges import (
    cash_limit_breaches,
    duplicate_charges,
    unbacked_refunds,
)
from cardwatch.portable_sql import build_relation_query
from tests.support import assert_matches, make_timestamp, to_multiset, frame


def make_operation(txn_id, operation_type, amount, seconds, **overrides):
    timestamp = make_timestamp(1, seconds)
    defaults = {
        "card_num": "1",
        "terminal": "T",
        "client_id": "C",
        "oper_result": "SUCCESS",
        "oper_type": operation_type,
    }
    txn_fields = {
        "transaction_id": txn_id,
        "transaction_date": timestamp,
        "business_date": timestamp.date(),
    }
    return defaults | txn_fields | {"amount": Decimal(amount)} | overrides


@pytest.mark.parametrize(
    "name", ["duplicate_charges", "unbacked_refunds", "cash_limit_breaches"]
)
def test_matches_reference_sql_on_sample_tables(
    spark, medium_tables, name, at_any_size
):
    assert_matches(
        getattr(queries, name)(spark, medium_tables),
        medium_tables,
        build_relation_query(name),
    )


def test_duplicate_requires_identical_charge_on_same_day(spark, at_any_size):
    rows = [
        *(make_operation(txn_id, "PAYMENT", 5, 0) for txn_id in ("10", "9", "11")),
        make_operation("that evening", "PAYMENT", 5, 86399),
        make_operation("next day", "PAYMENT", 5, 86400),
        make_operation("other amount", "PAYMENT", "5.01", 1),
        make_operation("other terminal", "PAYMENT", 5, 1, terminal="U"),
        make_operation("other card", "PAYMENT", 5, 1, card_num="2"),
        make_operation("rejected", "PAYMENT", 5, 1, oper_result="REJECT"),
        make_operation("cash", "WITHDRAW", 5, 1),
        make_operation("cash again", "WITHDRAW", 5, 2),
        *(make_operation(txn_id, "PAYMENT", 5, 1, terminal=None) for txn_id in "ab"),
    ]
    result_df = duplicate_charges(frame(spark, schemas.MART_SCHEMA, rows)).select(
        "transaction_id", "previous_transaction_id"
    )
    assert to_multiset(result_df) == to_multiset(
        [("11", "10"), ("9", "11"), ("that evening", "9"), ("cash again", "cash")]
    )


def test_refund_is_backed_only_by_earlier_payments_at_same_terminal(spark, at_any_size):
    rows = [
        make_operation("paid", "PAYMENT", 100, 0),
        make_operation("paid elsewhere", "PAYMENT", 900, 0, terminal="U"),
        make_operation("rejected", "PAYMENT", 900, 0, oper_result="REJECT"),
        make_operation("part", "REFUND", -60, 1),
        make_operation("the rest", "REFUND", 40, 2),
        make_operation("too much", "REFUND", -30, 3),
        make_operation("paid later", "PAYMENT", 50, 4),
        make_operation("partly backed", "REFUND", -25, 5),
        make_operation("once more", "REFUND", -1, 6),
    ]
    result_df = unbacked_refunds(frame(spark, schemas.MART_SCHEMA, rows)).select(
        "transaction_id", "paid", "refunded", "unbacked"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("too much", 100, 130, 30),
            ("partly backed", 150, 155, 5),
            ("once more", 150, 156, 1),
        ]
    )


def test_cash_limit_applies_across_client_cards_and_resets_daily(spark, at_any_size):
    rows = [
        make_operation("first", "WITHDRAW", 60, 0),
        make_operation("at the limit", "WITHDRAW", 40, 1, card_num="2"),
        make_operation("rejected", "WITHDRAW", 70, 2, oper_result="REJECT"),
        make_operation("negative", "WITHDRAW", -70, 2),
        make_operation("beyond", "WITHDRAW", "0.01", 3, card_num="3"),
        make_operation("further", "WITHDRAW", 500, 4),
        make_operation("next day", "WITHDRAW", 100, 86400),
        make_operation("at once", "WITHDRAW", 101, 0, client_id="D"),
    ]
    result_df = cash_limit_breaches(
        frame(spark, schemas.MART_SCHEMA, rows), Decimal(100)
    )
    expected = [("beyond", 3, Decimal("100.01")), ("at once", 1, 101)]
    assert to_multiset(
        result_df.select("transaction_id", "n_withdrawals", "withdrawn")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "report", [duplicate_charges, unbacked_refunds, cash_limit_breaches]
)
def test_empty_input_returns_no_rows(spark, report):
    assert report(frame(spark, schemas.MART_SCHEMA, [])).isEmpty()
