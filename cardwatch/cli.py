"""The command line. Each step of the daily job can also run alone."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from cardwatch.history.specs import CORRECTED_SPECS
from cardwatch.history.store import HistoryStore
from cardwatch.plans import daily, rebuild
from cardwatch.plans.recovery import compute_row_counts
from cardwatch.rules.corrected import DEFAULT_RULES
from cardwatch.rules.literal import LiteralRules
from cardwatch.session import build_session
from cardwatch.sources.database import Database
from cardwatch.sources.inputs import BankInputs, Inputs, TableInputs
from cardwatch.sources.tables import read_input
from cardwatch.storage.warehouse import Warehouse
from cardwatch.streaming import alerts
from cardwatch.streaming.batches import read_input_stream
from cardwatch.streaming.loads import (
    start_drop_folder_stream,
    start_transaction_stream,
    start_warehouse_stream,
)

Options = argparse.Namespace


def run_daily(warehouse: Warehouse, options: Options) -> None:
    """Run the whole daily job for one date."""
    daily.run_day(
        warehouse.spark,
        options.day,
        _build_inputs(options),
        warehouse.folder,
        options.rules,
    )


def load_missed_day(warehouse: Warehouse, options: Options) -> None:
    """Load a date whose inputs turned up late, and publish its report and all later ones anew."""
    daily.load_missed_day(
        warehouse.spark,
        options.day,
        _build_inputs(options),
        warehouse.folder,
        options.rules,
    )


def load_transactions(warehouse: Warehouse, options: Options) -> None:
    """Load one date's transactions into the fact."""
    daily.load_transactions(warehouse, _build_inputs(options), options.day)


def load_history(warehouse: Warehouse, options: Options) -> None:
    """Merge one date's snapshot into an entity's history."""
    spec = options.rules.history_specs[options.entity]
    daily.load_history(
        warehouse, _build_inputs(options), options.day, spec, options.again
    )


def withdraw_snapshot(warehouse: Warehouse, options: Options) -> None:
    """Take back a faulty snapshot and replay the later ones."""
    spec = options.rules.history_specs[options.entity]
    HistoryStore(warehouse, spec).withdraw(
        options.day, read_input(warehouse.spark, options.tables, spec.source)
    )


def backfill(warehouse: Warehouse, options: Options) -> None:
    """Load all dates of the input tables in one pass."""
    rebuild.backfill(warehouse, options.tables)


def rebuild_mart(warehouse: Warehouse, options: Options) -> None:
    """Store the mart from the fact and the histories."""
    rebuild.rebuild_mart(warehouse, options.days)


def rebuild_report(warehouse: Warehouse, options: Options) -> None:
    """Publish the current report from the stored mart and blacklist."""
    rebuild.rebuild_report(warehouse, options.days)


def watch_drops(warehouse: Warehouse, options: Options) -> None:
    """Load each file of a drop folder, as it arrives, into the fact or the terminal or blacklist history."""
    start_warehouse_stream(
        options.folder, warehouse, every=options.every, zone=options.zone
    ).awaitTermination()


def stage_drops(warehouse: Warehouse, options: Options) -> None:
    """Only stage and archive each file of a drop folder, exactly once."""
    start_drop_folder_stream(
        options.folder, warehouse, every=options.every
    ).awaitTermination()


def watch_transactions(warehouse: Warehouse, options: Options) -> None:
    """Keep the fact and the current report up to date as Parquet files of raw rows arrive."""
    arrivals = read_input_stream(warehouse.spark, options.folder, "card_transactions")
    followers = [alerts.current_report(warehouse), alerts.build_reject_burst_alerts()]
    start_transaction_stream(
        arrivals, warehouse, followers, options.every
    ).awaitTermination()


def status(warehouse: Warehouse, options: Options) -> None:
    """Show the row counts of the latest loads."""
    compute_row_counts(warehouse).orderBy(
        "load_date", "table_name", ascending=[False, True]
    ).show(options.rows)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.command(Warehouse(build_session(), options.warehouse), options)


def _build_inputs(options: Options) -> Inputs:
    if options.tables:
        return TableInputs(options.tables)
    if not options.database:
        return BankInputs(options.drop_folder)
    source = json.loads(options.database.read_text())
    return BankInputs(options.drop_folder, Database(source.pop("jdbc")), **source)


def _build_parser() -> argparse.ArgumentParser:
    def option(*flags: str, **settings) -> argparse.ArgumentParser:
        group = argparse.ArgumentParser(add_help=False)
        group.add_argument(*flags, **settings)
        return group

    warehouse = option("--warehouse", required=True, help="the warehouse folder")
    day = option(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="the run date, as yyyy-mm-dd",
    )
    days = option(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="business days; all if left out",
    )
    entity = option("entity", choices=list(CORRECTED_SPECS))
    rules = option(
        "--literal",
        dest="rules",
        action="store_const",
        const=LiteralRules(),
        help="use the literal rules",
    )
    rules.set_defaults(rules=DEFAULT_RULES)
    again = option(
        "--again",
        action="store_true",
        help="put a corrected snapshot in for a loaded or withdrawn one",
    )
    tables = option("--tables", required=True, help="a folder of Parquet input tables")
    stream = option("folder", help="the folder to watch")
    stream.add_argument(
        "--every",
        help="keep running, with a batch every '1 minute' or so; else stop when caught up",
    )
    inputs = option(
        "--database", type=Path, help="JSON file with the source database's settings"
    )
    location = inputs.add_mutually_exclusive_group(required=True)
    location.add_argument("--tables", help="a folder of Parquet input tables")
    location.add_argument("--drop-folder", help="a folder of extracts and workbooks")

    parser = argparse.ArgumentParser(
        "cardwatch", description="Daily warehouse loading and card-fraud reporting."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Warehouse, Options], None], *parents: argparse.ArgumentParser
    ) -> None:
        name = command.__name__.replace("_", "-")
        commands.add_parser(
            name, parents=[warehouse, *parents], help=command.__doc__
        ).set_defaults(command=command)

    add(run_daily, day, inputs, rules)
    add(load_missed_day, day, inputs, rules)
    add(load_transactions, day, inputs)
    add(load_history, entity, day, inputs, rules, again)
    add(withdraw_snapshot, entity, day, tables, rules)
    add(backfill, tables)
    add(rebuild_mart, days)
    add(rebuild_report, days)
    add(
        watch_drops,
        stream,
        option(
            "--zone", default="UTC", help="the time zone in which a file's day is taken"
        ),
    )
    add(stage_drops, stream)
    add(watch_transactions, stream)
    add(status, option("--rows", type=int, default=70, help="how many rows to show"))
    return parser
