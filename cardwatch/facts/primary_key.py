"""Loads that enforce the primary key by rejecting entire files. All source fields remain strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.functions.text import empty_as_null
from cardwatch.operators.skew import skew_join
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse

KEY_VIOLATION_SCHEMA = {
    "file_name": "string",
    "transaction_id": "string",
    "problem": "string",
    "n_rows": "bigint",
}


def key_violations_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine/key_offences", KEY_VIOLATION_SCHEMA)


def guarded_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "staging/guarded_transactions", schemas.DELIVERY_SCHEMA, "file_date"
    )


def refused_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quarantine/refused_files", {"file_name": "string", "file_date": "date"}
    )


def latest_day_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "fact/latest_day", schemas.EXTRACT_SCHEMA | {"file_date": "date"}
    )


def find_key_violations(deliveries: DataFrame) -> DataFrame:
    """Return the duplicate ('repeated') and null or empty ('missing') transaction IDs in each file."""
    ids = deliveries.selectExpr(
        "file_name", f"{empty_as_null('transaction_id')} AS transaction_id"
    )
    violations = (
        ids.groupBy("file_name", "transaction_id")
        .count()
        .where("count > 1 OR transaction_id IS NULL")
    )
    problem_expr = "if(transaction_id IS NULL, 'missing', 'repeated') AS problem"
    return violations.selectExpr(
        "file_name", "transaction_id", problem_expr, "count AS n_rows"
    )


def append_clean_files(
    warehouse: Warehouse, deliveries: DataFrame, batch: str
) -> DataFrame:
    """Append only the files with no primary key violations. Log and return the violations."""
    quarantine = key_violations_table(warehouse)
    quarantine.append(find_key_violations(deliveries), batch)
    violations = quarantine.read_batch(batch)
    guarded_table(warehouse).append(_exclude_files(deliveries, violations), batch)
    return violations


def reload_latest_day(
    warehouse: Warehouse, deliveries: DataFrame, batch: str
) -> DataFrame:
    """Overwrite the single-day fact table with a day's deliveries (the literal load) and return its contents.

    A file is rejected and logged in the quarantine table if any of its rows has a missing ID or shares
    its ID with another row from that day.
    """
    normalized = deliveries.withColumns(
        {name: expr(empty_as_null(name)) for name in schemas.EXTRACT_SCHEMA}
    )
    duplicate_ids = normalized.groupBy("transaction_id").count().where("count > 1")
    with_counts = skew_join(
        normalized,
        duplicate_ids,
        ["transaction_id"],
        "left",
        salt_by=list(schemas.DELIVERY_SCHEMA),
    )
    violations = with_counts.where("transaction_id IS NULL OR count IS NOT NULL")
    quarantine = refused_files_table(warehouse)
    fact = latest_day_table(warehouse)
    quarantine.append(violations.select("file_name", "file_date").distinct(), batch)
    fact.overwrite(_exclude_files(normalized, quarantine.read_batch(batch)))
    return fact.read()


def _exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    file_names = files.select("file_name").distinct()
    return skew_join(
        df, file_names, ["file_name"], "left_anti", salt_by=list(schemas.EXTRACT_SCHEMA)
    )
