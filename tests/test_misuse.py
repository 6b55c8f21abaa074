"""Tests for suspected account takeovers and pass-through withdrawals. Handwritten clients and operations are synthetic."""

import pytest

from cardwatch import schemas
from cardwatch.analytics import queries
from cardwatch.analytics.misuse import pass_through_withdrawals, suspected_takeovers
from cardwatch.portable_sql import build_relation_query
from tests.support import assert_matches, make_timestamp, to_multiset, day, frame
from tests.test_charges import make_operation

SECONDS_PER_DAY = 86400
CLIENT_VERSION_SCHEMA = schemas.CLIENT_SCHEMA | schemas.VERSION_SCHEMA


@pytest.mark.parametrize("name", ["suspected_takeovers", "pass_through_withdrawals"])
def test_matches_reference_sql_on_sample_tables(spark, medium_tables, name):
    assert_matches(
        getattr(queries, name)(spark, medium_tables),
        medium_tables,
        build_relation_query(name),
    )


def test_takeover_requires_spending_spike_soon_after_credential_change(spark):
    changed_column_by_client = {
        "robbed": "phone",
        "at the limit": "phone",
        "late": "phone",
        "new": "phone",
        "married": "last_name",
    }
    versions = [
        {"client_id": client_id, "effective_from": make_timestamp(1), "deleted_flg": 0}
        for client_id in changed_column_by_client
    ]
    versions += [
        version
        | {
            "effective_from": make_timestamp(2),
            changed_column_by_client[version["client_id"]]: "other",
        }
        for version in versions
    ]
    daily_amounts = {
        "robbed": [10, 30, 1, 500],
        "at the limit": [10, 30],
        "late": [10, 0, 0, 500],
        "new": [0, 500],
        "married": [10, 500],
    }
    rows = [
        make_operation(
            f"{client_id} {day_offset}",
            "PAYMENT",
            amount,
            day_offset * SECONDS_PER_DAY,
            client_id=client_id,
        )
        for client_id, amounts in daily_amounts.items()
        for day_offset, amount in enumerate(amounts)
    ]
    result_df = suspected_takeovers(
        frame(spark, schemas.MART_SCHEMA, rows),
        frame(spark, CLIENT_VERSION_SCHEMA, versions),
    )
    assert to_multiset(result_df) == to_multiset(
        [("robbed", day(2), ["phone"], 2, 31, 10)]
    )


def test_pass_through_requires_withdrawing_most_of_recent_deposit_without_exceeding_it(
    spark, at_any_size
):
    rows = [
        *(make_operation(card, "DEPOSIT", 100, 0, card_num=card) for card in "123"),
        make_operation("too little", "WITHDRAW", 79, 1),
        make_operation("rejected", "WITHDRAW", 10, 2, oper_result="REJECT"),
        make_operation("most", "WITHDRAW", 1, 3),
        make_operation("all", "WITHDRAW", 20, 4),
        make_operation("own money", "WITHDRAW", "0.01", 5),
        make_operation("just in time", "WITHDRAW", 90, SECONDS_PER_DAY, card_num="2"),
        make_operation("too late", "WITHDRAW", 90, SECONDS_PER_DAY + 1, card_num="3"),
    ]
    result_df = pass_through_withdrawals(
        frame(spark, schemas.MART_SCHEMA, rows)
    ).select("transaction_id", "withdrawn")
    assert to_multiset(result_df) == to_multiset(
        [("most", 80), ("all", 100), ("just in time", 90)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, schemas.MART_SCHEMA, [])
    assert pass_through_withdrawals(empty_df).isEmpty()
    assert suspected_takeovers(
        empty_df, frame(spark, CLIENT_VERSION_SCHEMA, [])
    ).isEmpty()
