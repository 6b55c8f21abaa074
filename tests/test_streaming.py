"""Test streaming jobs against their batch counterparts. All data is synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardwatch import schemas
from cardwatch.history.specs import CORRECTED_SPECS
from cardwatch.history.store import HistoryStore
from cardwatch.plans.ad_hoc import BankDataset
from cardwatch.portable_sql import build_relation_query
from cardwatch.storage.scratch import scratch_path
from cardwatch.storage.table import Table
from cardwatch.streaming import alerts
from cardwatch.streaming.batches import read_input_stream
from cardwatch.streaming.loads import (
    start_transaction_stream,
)
from tests.messy_bank import generate_messy_tables
from tests.support import (
    OPEN_END,
    arrow_table,
    assert_matches,
    make_timestamp,
    to_multiset,
    day,
    frame,
    check_and_drop_id,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_and_read_arrivals(spark, landing, table_name, rows):
    file_name = f"{len(list(landing.iterdir()))}.parquet"
    pq.write_table(
        arrow_table(schemas.INPUT_TABLES[table_name], rows), landing / f".{file_name}"
    )
    (landing / f".{file_name}").rename(landing / file_name)
    return read_input_stream(spark, str(landing), table_name)


def run_stream_until_publish(monkeypatch, table_name, start_stream):
    """Run a stream and inject a failure just before it publishes the named table."""
    original_publish = Table.publish

    def fail_before_publish(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise InterruptedError
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, "publish", fail_before_publish)
        start_stream().awaitTermination()


def test_alerts_are_independent_of_batch_boundaries_and_restarts(
    spark, messy, warehouse, landing, monkeypatch
):
    dataset = BankDataset.load(spark, messy)
    histories = dataset.histories
    alert_tables = [
        alerts.build_status_alerts(histories),
        alerts.build_city_change_alerts(histories["terminals"]),
        alerts.build_amount_probe_alerts(),
        alerts.build_reject_burst_alerts(),
    ]
    report = alerts.current_report(histories)
    rows = sorted(generate_messy_tables()["card_transactions"], key=lambda row: row[-1])
    for batch_index, batch in enumerate([rows[:70], rows[70:330], rows[330:]]):
        stream_df = write_and_read_arrivals(spark, landing, "card_transactions", batch)
        if batch_index == 1:
            run_stream_until_publish(
                monkeypatch,
                "alerts/hits",
                lambda: start_transaction_stream(stream_df, warehouse, [report]),
            )
        start_transaction_stream(
            stream_df, warehouse, [*alert_tables, report]
        ).awaitTermination()

    assert (
        not warehouse.surplus_deliveries.read().where("reason = 'displaced'").isEmpty()
    )
    assert_matches(warehouse.fact.read(), messy, build_relation_query("operations"))
    assert_matches(
        warehouse.invalid_deliveries.read(),
        messy,
        build_relation_query("invalid_deliveries"),
    )
    assert_matches(
        check_and_drop_id(report.read(warehouse)),
        messy,
        build_relation_query("report_hits"),
    )
    for table in alert_tables:
        expected = to_multiset(
            table.compute(dataset.operations).selectExpr(*table.columns)
        )
        assert expected and to_multiset(table.read(warehouse)) == expected


def test_late_operations_trigger_then_retract_probe_alert_across_midnight(
    spark, warehouse, landing
):
    probe_alerts = alerts.build_amount_probe_alerts()

    def process_batch(*operations):
        rows = [
            (
                str(n),
                str(make_timestamp(2, seconds)),
                str(n),
                "1",
                "",
                result,
                "",
                "f",
                day(3),
            )
            for n, seconds, result in operations
        ]
        stream_df = write_and_read_arrivals(spark, landing, "card_transactions", rows)
        start_transaction_stream(
            stream_df, warehouse, [probe_alerts]
        ).awaitTermination()
        return to_multiset(
            probe_alerts.read(warehouse).select("amount", "first_amount")
        )

    assert not process_batch((9, -60, "REJECT"), (7, -20, "REJECT"), (6, 30, "SUCCESS"))
    assert process_batch((8, -40, "REJECT")) == to_multiset([(6, 9)])
    assert process_batch() == to_multiset([(6, 9)])
    assert not process_batch((1, -10, "TIMEOUT"))


def test_reject_bursts_use_one_hour_windows_sliding_every_twenty_minutes(
    spark, warehouse, landing
):
    burst_alerts = alerts.build_reject_burst_alerts()
    for batch in (
        [(0, "REJECT"), (1200, "REJECT"), (1199, "SUCCESS"), (3600, "REJECT")],
        [(3599, "REJECT")],
    ):
        rows = [
            (
                str(seconds),
                str(make_timestamp(2, seconds)),
                str(seconds),
                "1",
                "",
                result,
                "T",
                "f",
                day(2),
            )
            for seconds, result in batch
        ]
        stream_df = write_and_read_arrivals(spark, landing, "card_transactions", rows)
        start_transaction_stream(
            stream_df, warehouse, [burst_alerts]
        ).awaitTermination()
    assert to_multiset(burst_alerts.read(warehouse)) == to_multiset(
        [
            ("T", make_timestamp(2), 4, 3, 4799),
            ("T", make_timestamp(2, 1200), 3, 3, 8399),
        ]
    )


def test_late_operation_triggers_city_change_alerts_within_following_hour(
    spark, warehouse, landing
):
    terminal_versions = [
        (city, "POS", city, None, make_timestamp(1), OPEN_END, 0)
        for city in ("Омск", "Тула")
    ]
    city_change_alerts = alerts.build_city_change_alerts(
        frame(
            spark, schemas.TERMINAL_SCHEMA | schemas.VERSION_SCHEMA, terminal_versions
        )
    )
    for batch, expected_ids in (
        ([(n, "Омск") for n in (-601, 3000, 3001)], []),
        ([(-600, "Тула")], ["-600", "3000"]),
    ):
        rows = [
            (
                str(seconds),
                str(make_timestamp(2, seconds)),
                "1",
                "1",
                "",
                "SUCCESS",
                city,
                "f",
                day(3),
            )
            for seconds, city in batch
        ]
        stream_df = write_and_read_arrivals(spark, landing, "card_transactions", rows)
        start_transaction_stream(
            stream_df, warehouse, [city_change_alerts]
        ).awaitTermination()
        assert (
            sorted(
                row.transaction_id
                for row in city_change_alerts.read(warehouse).collect()
            )
            == expected_ids
        )


def test_running_stream_picks_up_new_cards_and_cleans_up_scratch_files(
    spark, warehouse, landing
):
    def load_snapshot(entity, day_number, row):
        spec = CORRECTED_SPECS[entity]
        snapshot_df = frame(
            spark,
            spec.columns | schemas.SNAPSHOT_DATE_SCHEMA,
            [row | {"snapshot_date": day(day_number)}],
        )
        HistoryStore(warehouse, spec).load(snapshot_df)

    load_snapshot("terminals", 1, {"terminal_id": "T"})
    load_snapshot("clients", 1, {"client_id": "C"})
    load_snapshot(
        "accounts", 1, {"account": "A", "client": "C", "valid_to": make_timestamp(0)}
    )
    report = alerts.current_report(warehouse)
    scratch_dir = Path(scratch_path(spark, "probe")).parent
    query = start_transaction_stream(
        write_and_read_arrivals(spark, landing, "card_transactions", []),
        warehouse,
        [report],
        "1 second",
    )
    try:
        query.processAllAvailable()
        for day_number in (1, 2):
            load_snapshot(
                "cards", day_number, {"card_num": str(day_number), "account": "A"}
            )
            paths_before_batch = set(scratch_dir.iterdir())
            row = (
                str(day_number),
                str(make_timestamp(day_number)),
                "1",
                str(day_number),
                "",
                "SUCCESS",
                "T",
                "f",
                day(day_number),
            )
            write_and_read_arrivals(spark, landing, "card_transactions", [row])
            query.processAllAvailable()
            assert set(scratch_dir.iterdir()) == paths_before_batch
    finally:
        query.stop()
    assert to_multiset(report.read(warehouse).select("transaction_id")) == to_multiset(
        [("1",), ("2",)]
    )
