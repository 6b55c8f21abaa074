"""Validation, type casting and deduplication of transaction rows.

A delivery is one raw row of an extract. An operation is the valid delivery kept for a transaction
after deduplication: the earliest by file date, with ties broken by column values.
"""

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.functions.text import (
    normalize_card_number,
    empty_as_null,
    is_amount,
    normalize_decimal_separator,
)
from cardwatch.functions.times import parse_time
from cardwatch.operators.duplicates import get_min_per_key

VALUE_ORDER = (
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
DELIVERY_ORDER = ("file_date", *VALUE_ORDER, "amount_text")
BUSINESS_DATE = "CAST(transaction_date AS date)"

REJECTION_REASON = f"""CASE
    WHEN {empty_as_null("transaction_id")} IS NULL THEN 'missing_id'
    WHEN {parse_time("transaction_date")} IS NULL THEN 'bad_date'
    WHEN ({is_amount("amount")}) IS NOT TRUE THEN 'bad_amount'
    WHEN {normalize_card_number("card_num")} IS NULL THEN 'missing_card'
END"""

CAST_EXPRESSIONS = {
    "transaction_date": "try_cast(transaction_date AS timestamp_ntz)",
    "amount": f"try_cast({normalize_decimal_separator('amount')} AS decimal(18,2))",
    "card_num": normalize_card_number("card_num"),
    **{name: empty_as_null(name) for name in ("oper_type", "oper_result", "terminal")},
    "amount_text": normalize_decimal_separator("amount"),
    "file_date": "file_date",
    "file_name": "file_name",
}


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the first matching rejection `reason`."""
    return deliveries.selectExpr("*", f"{REJECTION_REASON} AS reason").where(
        "reason IS NOT NULL"
    )


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the valid rows with types cast, spaces removed from card numbers and empty strings set to null."""
    cast_exprs = (f"{sql} AS {name}" for name, sql in CAST_EXPRESSIONS.items())
    return deliveries.where(f"{REJECTION_REASON} IS NULL").selectExpr(
        "transaction_id", *cast_exprs
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate all rows in one pass, returning the columns of `clean_deliveries` plus a `rejected` struct.

    For an invalid row, `rejected` holds the raw values and the rejection reason. Its typed columns are null, so it
    sorts after every valid delivery of the same transaction.
    """
    validated = deliveries.selectExpr(
        *schemas.DELIVERY_SCHEMA, f"{REJECTION_REASON} AS reason"
    )
    cast_exprs = (
        f"if(reason IS NULL, {sql}, NULL) AS {name}"
        for name, sql in CAST_EXPRESSIONS.items()
    )
    return validated.selectExpr(
        "transaction_id", *cast_exprs, "if(reason IS NULL, NULL, struct(*)) AS rejected"
    )


def deduplicate_deliveries(valid_rows: DataFrame) -> DataFrame:
    """Keep the earliest valid delivery of each transaction and add its `business_date`."""
    deduplicated = get_min_per_key(valid_rows, ["transaction_id"], DELIVERY_ORDER)
    return deduplicated.selectExpr("*", f"{BUSINESS_DATE} AS business_date").selectExpr(
        *schemas.OPERATION_SCHEMA
    )
