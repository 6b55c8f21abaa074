"""Transaction loads and queries, each run against a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas
from cardwatch.facts.cleaning import invalid_deliveries
from cardwatch.facts.corrections import merge_corrections, read_corrected
from cardwatch.facts.load import merge_deliveries
from cardwatch.facts.primary_key import (
    append_clean_files,
    latest_day_table,
    reload_latest_day,
)
from cardwatch.facts.sequences import (
    ATTEMPT_COLUMNS,
    build_card_timelines,
    build_numbered_ledger,
    with_previous_operations,
    with_recent_activity,
)
from cardwatch.operators.calendar import iter_by_day
from cardwatch.plans.ad_hoc import read_operations
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage
from cardwatch.storage.warehouse import Warehouse


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the typed, deduplicated fact table."""
    warehouse = Warehouse.temporary(spark)
    merge_deliveries(
        warehouse, read_input(spark, data_dir, "card_transactions"), batch="all"
    )
    return warehouse.fact.read()


def load_transactions_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the untyped single-day fact table for each day and return the union of its snapshots."""
    warehouse = Warehouse.temporary(spark)
    snapshots = [latest_day_table(warehouse).read()]
    for day, deliveries in iter_by_day(
        read_input(spark, data_dir, "card_transactions"), "file_date"
    ):
        snapshots.append(reload_latest_day(warehouse, deliveries, batch=str(day)))
    return reduce(DataFrame.unionByName, snapshots)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows as received, with a rejection reason, so they can be returned to the sender."""
    table = Warehouse.temporary(spark).invalid_deliveries
    table.append(
        invalid_deliveries(read_input(spark, data_dir, "card_transactions")),
        batch="all",
    )
    return table.read()


def guard_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files whose IDs are present and unique, and return the key violations in the other files."""
    return append_clean_files(
        Warehouse.temporary(spark),
        read_input(spark, data_dir, "card_transactions"),
        "all",
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries day by day and return the latest version of each transaction."""
    warehouse = Warehouse.temporary(spark)
    merge_corrections(warehouse, read_input(spark, data_dir, "card_transactions"))
    return read_corrected(warehouse)


def previous_three_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation with the amounts and results of the previous three on the same card."""
    return with_previous_operations(
        build_card_timelines(
            stage(read_operations(spark, data_dir).selectExpr(*ATTEMPT_COLUMNS))
        )
    )


def recent_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation with rolling aggregates of the card's other operations in the preceding hour."""
    return with_recent_activity(
        stage(read_operations(spark, data_dir).selectExpr(*ATTEMPT_COLUMNS))
    )


def export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all operations in chronological order with consecutive sequence numbers."""
    ledger = build_numbered_ledger(
        stage(read_operations(spark, data_dir).selectExpr(*schemas.TRANSACTION_SCHEMA))
    )
    table = Warehouse.temporary(spark).table(
        "export/ledger", {"seq_no": "bigint"} | schemas.TRANSACTION_SCHEMA
    )
    table.overwrite(ledger)
    return table.read()
