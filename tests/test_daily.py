"""Tests for the daily job and the CLI. All rows are synthetic."""

import json
import shutil

import pytest
from cardwatch.cli import main
from cardwatch.history.specs import CARDS
from cardwatch.history.store import HistoryStore, read_histories
from cardwatch.portable_sql import build_relation_query, with_relations
from cardwatch.storage.table import Table
from tests.messy_bank import generate_messy_tables
from tests.support import (
    assert_matches,
    make_timestamp,
    to_multiset,
    day,
    frame,
    check_and_drop_id,
    write_tables,
)

FIRST_TWO_DAYS_SQL = with_relations(
    f"SELECT * FROM daily_hits WHERE report_dt <= '{day(2)}'"
)


def collect_warehouse_contents(warehouse):
    tables = [
        warehouse.fact,
        warehouse.invalid_deliveries,
        warehouse.surplus_deliveries,
    ]
    tables += [
        warehouse.daily_report,
        warehouse.loaded_files,
        HistoryStore(warehouse, CARDS).set_aside,
    ]
    return [to_multiset(table.read()) for table in tables] + [
        to_multiset(df) for df in read_histories(warehouse).values()
    ]


def test_cli_runs_individual_steps(messy, warehouse, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", warehouse.folder])

    run_cli("load-transactions", "--day", str(day(1)), "--tables", messy)
    run_cli("load-history", "cards", "--day", str(day(1)), "--tables", messy)
    run_cli("backfill", "--tables", messy)
    run_cli("rebuild-mart")
    run_cli("rebuild-mart", "--days", str(day(2)))
    run_cli("rebuild-report", "--days", str(day(3)))
    third_day_sql = with_relations(
        f"SELECT * FROM report_hits WHERE report_dt = '{day(3)}'"
    )
    assert_matches(
        check_and_drop_id(warehouse.current_report.read()), messy, third_day_sql
    )
    run_cli("rebuild-report")
    assert_matches(
        check_and_drop_id(warehouse.current_report.read()),
        messy,
        build_relation_query("report_hits"),
    )

    run_cli("withdraw-snapshot", "cards", "--day", str(day(2)), "--tables", messy)
    assert HistoryStore(warehouse, CARDS).loaded_days() == [day(1), day(3), day(4)]
    run_cli("status")
    assert "transactions" in capsys.readouterr().out


def test_cli_runs_transaction_stream(messy, warehouse, tmp_path):
    snapshots_dir = write_tables(
        tmp_path / "inputs", generate_messy_tables() | {"card_transactions": []}
    )
    main(["backfill", "--tables", snapshots_dir, "--warehouse", warehouse.folder])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{messy}/card_transactions.parquet", landing_dir)
    main(["watch-transactions", str(landing_dir), "--warehouse", warehouse.folder])
    assert_matches(
        check_and_drop_id(warehouse.current_report.read()),
        messy,
        build_relation_query("report_hits"),
    )
