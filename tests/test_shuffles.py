"""Test shuffle record counts with broadcast joins disabled. All data is synthetic."""

from unittest.mock import patch

import pytest

from cardwatch import schemas
from cardwatch.facts.corrections import merge_corrections, read_corrected
from cardwatch.facts.load import read_batch_changes, merge_deliveries
from cardwatch.learning import queries as learning
from cardwatch.operators.skew import SLICE_ROWS_SETTING
from cardwatch.plans.ad_hoc import BankDataset, stage_histories
from cardwatch.portable_sql import build_relation_query
from cardwatch.rules.corrected import DEFAULT_RULES
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage
from cardwatch.streaming import alerts
from tests.support import (
    assert_matches,
    make_timestamp,
    to_multiset,
    day,
    frame,
    measured,
    settings,
    write_tables,
)

ROW_COUNT = 20_000


def make_delivery(
    transaction_id, seconds, amount, card, result="SUCCESS", terminal="Омск"
):
    timestamp = make_timestamp(1, seconds)
    return (
        f"{transaction_id:06}",
        str(timestamp),
        str(amount),
        str(card),
        "PAYMENT",
        result,
        terminal,
        "f",
        timestamp.date(),
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write two days of data: card 0 has 10% of the rows, and card 100 triggers the amount-probe and city-change rules."""
    rows = [
        make_delivery(n, 8 * n, n + 1, n % 100 if n % 10 else 0)
        for n in range(ROW_COUNT - 4)
    ]
    rows += [
        make_delivery(ROW_COUNT + n, 5000 + n, 9 - n, 100, "REJECT") for n in range(3)
    ]
    rows.append(make_delivery(ROW_COUNT + 3, 5003, 5, 100, terminal="Тула"))
    snapshot_fields = {"snapshot_date": day(1)}
    rows_by_table = {
        "card_transactions": rows,
        "terminal_snapshots": [
            snapshot_fields | {"terminal_id": city, "terminal_city": city}
            for city in ("Омск", "Тула")
        ],
        "card_snapshots": [
            snapshot_fields | {"card_num": str(card), "account": "A"}
            for card in range(101)
        ],
        "account_snapshots": [snapshot_fields | {"account": "A", "client": "C"}],
        "client_snapshots": [
            snapshot_fields | {"client_id": "C", "last_name": "L", "passport_num": "P"}
        ],
    }
    return write_tables(tmp_path_factory.mktemp("two_days"), rows_by_table)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_SETTING: "500"}
    ):
        yield


def test_alert_refresh_shuffles_new_days_once_and_few_records_for_late_row(
    spark, tables, warehouse
):
    probe_alerts = alerts.build_amount_probe_alerts()
    late_df = frame(
        spark,
        schemas.DELIVERY_SCHEMA,
        [make_delivery(2 * ROW_COUNT, 5002, 6, 100, "REJECT")],
    )
    batches = {
        "new": (read_input(spark, tables, "card_transactions"), 1.3, 9),
        "late": (late_df, 0.01, 8),
    }
    for batch_id, (batch_df, max_shuffle_ratio, first_amount) in batches.items():
        merge_deliveries(warehouse, batch_df, batch_id, whole_files=False)
        with measured(spark) as metrics:
            probe_alerts.refresh(warehouse, read_batch_changes(warehouse, batch_id))
        assert to_multiset(
            probe_alerts.read(warehouse).select("amount", "first_amount")
        ) == to_multiset([(5, first_amount)])
        assert metrics["shuffled_records"] < max_shuffle_ratio * ROW_COUNT


def test_hot_card_does_not_cause_reshuffle_of_other_cards(spark, tables):
    dataset = BankDataset.load(spark, tables)
    with measured(spark) as metrics:
        hits_df = stage(DEFAULT_RULES.hits(dataset.operations, dataset.histories))
    assert_matches(
        hits_df.selectExpr(*schemas.HIT_SCHEMA, "business_date AS report_dt"),
        tables,
        build_relation_query("report_hits"),
    )
    assert metrics["shuffled_records"] < 2.6 * ROW_COUNT


def test_batch_spanning_few_days_is_shuffled_once(spark, tables, warehouse):
    merge_deliveries(
        warehouse,
        frame(spark, schemas.DELIVERY_SCHEMA, [make_delivery(7, -60, 1, 7)]),
        "earlier",
    )
    with measured(spark) as metrics:
        merge_deliveries(
            warehouse, read_input(spark, tables, "card_transactions"), "new"
        )
    assert warehouse.fact.read().count() == ROW_COUNT
    assert to_multiset(
        warehouse.surplus_deliveries.read().select("transaction_id", "amount")
    ) == to_multiset([("000007", 8)])
    assert metrics["shuffled_records"] < 1.2 * ROW_COUNT


def test_windows_without_reject_burst_are_not_shuffled(spark):
    schema = {
        "terminal": "string",
        "transaction_date": "timestamp_ntz",
        "oper_result": "string",
        "amount": "int",
    }
    rows = [(str(n), make_timestamp(1), "SUCCESS", 1) for n in range(ROW_COUNT)] + [
        ("7", make_timestamp(1), "REJECT", 2)
    ] * 3
    burst_alerts = alerts.build_reject_burst_alerts()
    with measured(spark) as metrics:
        bursts = to_multiset(
            burst_alerts.compute(frame(spark, schema, rows)).select(
                *burst_alerts.columns
            )
        )
    assert bursts == to_multiset(
        ("7", make_timestamp(1, window_start), 4, 3, 6)
        for window_start in (-2400, -1200, 0)
    )
    assert metrics["shuffled_records"] < 0.01 * ROW_COUNT


def test_snapshots_are_cleaned_and_replayed_in_one_shuffle(spark, tmp_path):
    cards = [
        {"card_num": str(n), "account": "A", "snapshot_date": day(1 + n % 2)}
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, {"card_snapshots": cards})
    with measured(spark) as metrics:
        history_df = stage_histories(spark, data_dir, ["cards"])["cards"]
    assert to_multiset(history_df.groupBy("deleted_flg").count()) == to_multiset(
        [(0, 2000), (1, 1000)]
    )
    assert metrics["shuffled_records"] < 1.2 * len(cards)


def test_on_time_rows_merge_into_corrected_fact_in_one_shuffle(
    spark, tables, warehouse
):
    first_day_df = read_input(spark, tables, "card_transactions").where(
        f"file_date = '{day(1)}'"
    )
    with measured(spark) as metrics:
        merge_corrections(warehouse, first_day_df)
    assert read_corrected(warehouse).count() == first_day_df.count()
    assert metrics["shuffled_records"] < 1.2 * first_day_df.count()


def test_rules_sample_operations_once_by_card_and_once_by_terminal(spark, tables):
    dataset = BankDataset.load(spark, tables)
    dataframe_cls = type(dataset.operations)
    with patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        DEFAULT_RULES.hits(dataset.operations, dataset.histories)
    sampled_columns = [call.args[0].columns for call in sample_spy.call_args_list]
    assert (
        sampled_columns.count(["card_num"]) == sampled_columns.count(["terminal"]) == 1
    )


def test_amount_probe_alerts_shuffle_only_operations_near_multiple_rejects(
    spark, tables, warehouse
):
    probe_rows = [
        make_delivery(
            2 * ROW_COUNT + 10 * card + n,
            start + n * step,
            9 - n,
            card,
            "REJECT" if n < 3 else "SUCCESS",
        )
        for card, start, step in [
            (201, 1199, 400),
            (202, 1200, 400),
            (203, 1197, 1),
            (204, 1000, 401),
            (205, 900, 90),
        ]
        for n in range(4)
    ]
    extra_df = frame(
        spark,
        schemas.DELIVERY_SCHEMA,
        [*probe_rows, make_delivery(3 * ROW_COUNT, 1100, 50, 205)],
    )
    merge_deliveries(
        warehouse, read_input(spark, tables, "card_transactions").union(extra_df), "all"
    )
    with measured(spark) as metrics:
        actual = to_multiset(
            alerts.build_amount_probe_alerts()
            .compute(warehouse.fact.read())
            .select("card_num", "first_amount")
        )
    assert actual == to_multiset((card, 9) for card in ("100", "201", "202", "203"))
    assert metrics["shuffled_records"] < 0.02 * ROW_COUNT


def test_joining_review_labels_does_not_reshuffle_operations(spark, tmp_path):
    rows_by_table = {
        "card_transactions": [
            make_delivery(n, 8 * n, n + 1, n % 100) for n in range(ROW_COUNT)
        ],
        "terminal_snapshots": [
            {"snapshot_date": day(1), "terminal_id": "Омск", "terminal_city": "Омск"}
        ],
        "case_reviews": [(n, f"{n:06}", make_timestamp(3), n % 2) for n in range(20)],
    }
    with measured(spark) as metrics:
        scores_df = stage(
            learning.fraud_scores(spark, write_tables(tmp_path, rows_by_table))
        )
    assert to_multiset(scores_df.groupBy("data_split").count()) == to_multiset(
        [("train", 20), ("unlabelled", ROW_COUNT - 20)]
    )
    assert metrics["shuffled_records"] < 3.4 * ROW_COUNT
