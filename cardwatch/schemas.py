"""Explicit schemas for all input and warehouse tables. Schemas are never inferred from data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

EXTRACT_SCHEMA = dict.fromkeys(
    [
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ],
    "string",
)
DELIVERY_SCHEMA = EXTRACT_SCHEMA | {"file_name": "string", "file_date": "date"}
TRANSACTION_SCHEMA = EXTRACT_SCHEMA | {
    "transaction_date": "timestamp_ntz",
    "amount": "decimal(18,2)",
}
OPERATION_SCHEMA = TRANSACTION_SCHEMA | {
    "amount_text": "string",
    "business_date": "date",
    "file_date": "date",
}

CLIENT_SCHEMA = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}
ACCOUNT_SCHEMA = {"account": "string", "valid_to": "timestamp_ntz", "client": "string"}
CARD_SCHEMA = {"card_num": "string", "account": "string"}
TERMINAL_SCHEMA = dict.fromkeys(
    ["terminal_id", "terminal_type", "terminal_city", "terminal_address"], "string"
)
BLACKLIST_ENTRY_SCHEMA = {"entry_dt": "date", "passport_num": "string"}

SOURCE_TIMESTAMPS_SCHEMA = {"create_dt": "timestamp_ntz", "update_dt": "timestamp_ntz"}
SNAPSHOT_DATE_SCHEMA = {"snapshot_date": "date"}
VERSION_SCHEMA = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "deleted_flg": "int",
}

ENRICHED_TRANSACTION_SCHEMA = (
    TRANSACTION_SCHEMA
    | {"terminal_city": "string"}
    | ACCOUNT_SCHEMA
    | dict.fromkeys(
        ["client_id", "last_name", "first_name", "patronymic", "passport_num", "phone"],
        "string",
    )
)
MART_SCHEMA = (
    ENRICHED_TRANSACTION_SCHEMA | {"passport_valid_to": "date"} | OPERATION_SCHEMA
)

HIT_SCHEMA = {
    "transaction_id": "string",
    "event_dt": "timestamp_ntz",
    "fio": "string",
    "phone": "string",
    "passport_num": "string",
    "event_type": "string",
}
REPORT_SCHEMA = {"id": "bigint"} | HIT_SCHEMA | {"report_dt": "date"}

INPUT_TABLES = {
    "card_transactions": DELIVERY_SCHEMA,
    "client_snapshots": CLIENT_SCHEMA | SOURCE_TIMESTAMPS_SCHEMA | SNAPSHOT_DATE_SCHEMA,
    "account_snapshots": ACCOUNT_SCHEMA
    | SOURCE_TIMESTAMPS_SCHEMA
    | SNAPSHOT_DATE_SCHEMA,
    "card_snapshots": CARD_SCHEMA | SOURCE_TIMESTAMPS_SCHEMA | SNAPSHOT_DATE_SCHEMA,
    "terminal_snapshots": TERMINAL_SCHEMA | SNAPSHOT_DATE_SCHEMA,
    "blacklist_snapshots": BLACKLIST_ENTRY_SCHEMA | SNAPSHOT_DATE_SCHEMA,
    "stored_client_hist": CLIENT_SCHEMA | VERSION_SCHEMA,
    "stored_card_hist": CARD_SCHEMA | VERSION_SCHEMA,
    "case_reviews": {
        "case_id": "bigint",
        "transaction_id": "string",
        "reviewed_at": "timestamp_ntz",
        "is_fraud": "int",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")
