"""A fact table with upsert semantics: a re-sent transaction replaces the stored version."""

from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.facts.cleaning import BUSINESS_DATE, VALUE_ORDER, classify_deliveries
from cardwatch.facts.load import locate_transactions
from cardwatch.operators.bloom import bloom_semi_join
from cardwatch.operators.calendar import iter_by_day, on_days_predicate
from cardwatch.operators.duplicates import (
    repartition_unless_skewed,
    get_min_per_key,
    restore_copies,
)
from cardwatch.session import run_concurrently
from cardwatch.storage.scratch import stage
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse


def corrected_fact_table(warehouse: Warehouse) -> Table:
    """Return the corrected fact table. Each row stores its delivery dates, which makes merging a day idempotent."""
    schema = schemas.TRANSACTION_SCHEMA | {
        "business_date": "date",
        "file_dates": "array<date>",
    }
    return warehouse.table(
        "fact/corrected_transactions",
        schema,
        "business_date",
        {"business_date": BUSINESS_DATE},
    )


def merge_corrections(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert deliveries one complete day at a time and quarantine invalid rows."""
    for day, daily_deliveries in iter_by_day(deliveries, "file_date"):
        valid_rows, invalid_rows = _split_valid_invalid(daily_deliveries)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.invalid_deliveries.append, invalid_rows, str(day)),
            partial(_upsert_day, corrected_fact_table(warehouse), valid_rows, day),
        )


def read_corrected(warehouse: Warehouse) -> DataFrame:
    """Read the corrected operations with their first and last delivery dates and their delivery date count."""
    array_funcs = {
        "first_file_date": "array_min",
        "last_file_date": "array_max",
        "n_deliveries": "1L * size",
    }
    summary_exprs = [
        f"{func}(file_dates) AS {name}" for name, func in array_funcs.items()
    ]
    return (
        corrected_fact_table(warehouse)
        .read()
        .selectExpr(*schemas.TRANSACTION_SCHEMA, "business_date", *summary_exprs)
    )


def _split_valid_invalid(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a day's rows in one pass into the first valid row per transaction by `VALUE_ORDER` and all invalid rows."""
    agg_exprs = {"file_dates": "array(max(file_date))", "n_rows": "count(*)"}
    key_cols = ["transaction_id", "rejected"]
    # Rows without an id are grouped by their full content, but the timestamp alone is enough to detect skew.
    proxy_keys = deliveries.selectExpr(
        "transaction_id", "if(transaction_id <> '', NULL, transaction_date) AS rejected"
    )
    deduplicated = stage(
        get_min_per_key(
            repartition_unless_skewed(
                classify_deliveries(deliveries), key_cols, proxy_keys
            ),
            key_cols,
            VALUE_ORDER,
            **agg_exprs,
        )
    )
    invalid_rows = restore_copies(
        deduplicated.where("rejected IS NOT NULL").select("rejected.*", "n_rows")
    )
    return (
        deduplicated.where("rejected IS NULL").drop("rejected", "n_rows"),
        invalid_rows,
    )


def _upsert_day(table: Table, incoming: DataFrame, day: date) -> None:
    """Upsert one day's transactions, rewriting only the table parts that contain a re-sent transaction.

    New rows dated `day` are written without repartitioning. Only corrected rows and new rows with other dates
    are rebalanced by business date first.
    """
    affected_parts, matched_ids = locate_transactions(
        table, set(table.parts()), incoming
    )
    existing = table.scan(affected_parts).drop("business_date")
    matched_existing = stage(bloom_semi_join(existing, matched_ids, "transaction_id"))

    versions = bloom_semi_join(incoming, matched_ids, "transaction_id").unionByName(
        matched_existing
    )
    updates = _get_latest_records(
        versions.selectExpr(
            *schemas.TRANSACTION_SCHEMA, "explode(file_dates) AS file_date"
        )
    )
    inserts = incoming.join(matched_ids, "transaction_id", "left_anti")
    is_same_day = on_days_predicate(BUSINESS_DATE, [day])
    to_rebalance = inserts.where(f"NOT {is_same_day}").unionByName(updates)
    rebalanced = to_rebalance.selectExpr("*", f"{BUSINESS_DATE} AS business_date").hint(
        "rebalance", "business_date"
    )
    unchanged = existing.join(matched_ids, "transaction_id", "left_anti")
    write_tasks = (
        partial(table.write, df)
        for df in (unchanged, inserts.where(is_same_day), rebalanced)
    )
    table.publish(
        chain.from_iterable(run_concurrently(table.spark, *write_tasks)),
        replacing=lambda part: part in affected_parts,
    )


def _get_latest_records(deliveries: DataFrame) -> DataFrame:
    """Return the latest record for each transaction by delivery date, with all of its `file_dates`."""
    with_sort_key = deliveries.selectExpr("*", "-unix_date(file_date) AS age")
    file_dates_expr = "sort_array(collect_set(file_date))"
    return get_min_per_key(
        with_sort_key,
        ["transaction_id"],
        ["age", *VALUE_ORDER],
        file_dates=file_dates_expr,
    ).drop("age")
