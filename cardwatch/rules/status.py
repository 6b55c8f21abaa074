"""Rules that flag successful operations based on client or account status.

Each `mark_` function adds one boolean column to the mart.
"""

from datetime import date

from pyspark.sql import DataFrame

from cardwatch.facts.sequences import IS_SUCCESS
from cardwatch.functions.text import full_name
from cardwatch.functions.times import day_literal, midnight


def mark_blacklisted(mart: DataFrame) -> DataFrame:
    """Replace `barred` with `blacklist`: the passport was blacklisted at the time, possibly retroactively."""
    is_blacklisted = "exists(barred, period -> transaction_date >= period.since AND transaction_date <= period.until)"
    return mart.selectExpr(
        "*", f"{IS_SUCCESS} AND barred IS NOT NULL AND {is_blacklisted} AS blacklist"
    ).drop("barred")


def mark_expired_account(mart: DataFrame) -> DataFrame:
    """Add `expired_account`: the business date is after the contract's expiry date."""
    return mart.selectExpr(
        "*", f"{_succeeded_after('CAST(valid_to AS date)')} AS expired_account"
    )


def mark_expired_passport(mart: DataFrame) -> DataFrame:
    """Add `expired_passport`: the business date is after the passport's expiry date."""
    return mart.selectExpr(
        "*", f"{_succeeded_after('passport_valid_to')} AS expired_passport"
    )


def find_cards_to_block(holders: DataFrame, as_of_date: date) -> DataFrame:
    """Return cards where a success at the start of `as_of_date` would trigger a status rule, with the `reasons`."""
    as_of_ts = midnight(as_of_date)
    simulated_operations = holders.where(
        f"{as_of_ts} BETWEEN effective_from AND effective_to"
    ).selectExpr(
        "*",
        f"{as_of_ts} AS transaction_date",
        f"{day_literal(as_of_date)} AS business_date",
        "'SUCCESS' AS oper_result",
    )
    flagged = mark_expired_passport(
        mark_expired_account(mark_blacklisted(simulated_operations))
    )
    reasons = ", ".join(
        f"if({rule}, '{rule}', NULL)"
        for rule in ("blacklist", "expired_account", "expired_passport")
    )
    contact_columns = (
        "card_num",
        "account",
        "client_id",
        f"{full_name()} AS fio",
        "phone",
    )
    return flagged.selectExpr(
        *contact_columns, f"array_compact(array({reasons})) AS reasons"
    ).where("size(reasons) > 0")


def _succeeded_after(expiry_date_expr: str) -> str:
    return f"{IS_SUCCESS} AND (business_date > {expiry_date_expr}) IS TRUE"
