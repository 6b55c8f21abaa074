"""Detection of duplicate charges, unbacked refunds and daily cash limit breaches.

Only successful operations are considered, ordered by timestamp and then by id as a string. There are no pairwise
self-joins, so the cost stays linear even for high-volume cards.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from cardwatch.facts.sequences import IS_SUCCESS, TIME_ORDER
from cardwatch.operators.timelines import Timelines
from cardwatch.storage.scratch import stage

DAILY_CASH_LIMIT = Decimal(20_000)
CHARGE_COLUMNS = (
    "transaction_id",
    "card_num",
    "terminal",
    "transaction_date",
    "amount",
)
TOTAL_TYPE = "decimal(28,2)"


def duplicate_charges(operations: DataFrame) -> DataFrame:
    """Find repeated payments and withdrawals with the same card, terminal, amount, type and business date.

    Unlike a re-sent delivery, a duplicate charge has its own id, so the card really was debited twice. Each row
    includes the previous charge's time and id, as the interval distinguishes a terminal fault from a second visit.
    Operations with a null terminal or a non-positive amount are excluded.
    """
    charges = _filter_successful_terminal_operations(
        operations, "oper_type IN ('PAYMENT', 'WITHDRAW') AND amount > 0"
    )
    key_cols = ["card_num", "terminal", "amount", "oper_type", "business_date"]
    timelines = Timelines.of(
        charges.select(*key_cols, *TIME_ORDER), key_cols, TIME_ORDER
    )
    duplicates = timelines.with_lags("previous", TIME_ORDER, depth=1).rows.where(
        "previous_1 IS NOT NULL"
    )
    return duplicates.selectExpr(
        *CHARGE_COLUMNS,
        "oper_type",
        *(f"previous_1.{name} AS previous_{name}" for name in TIME_ORDER),
    )


def unbacked_refunds(operations: DataFrame) -> DataFrame:
    """Find refunds after which a card's cumulative refunds at a terminal exceed its cumulative payments there.

    `paid` and `refunded` are running totals up to and including the refund, and `unbacked` is the part of the refund
    not covered by payments. Refunds use their absolute amount. Payments before the first load are unknown, so expect
    more false positives while the warehouse has little history. Operations with a null terminal are excluded.
    """
    payment_expr = "if(oper_type = 'PAYMENT', amount, 0)"
    refund_expr = "if(oper_type = 'REFUND', abs(amount), 0)"
    transactions = _filter_successful_terminal_operations(
        operations, "oper_type IN ('PAYMENT', 'REFUND')"
    ).select(*CHARGE_COLUMNS, "oper_type")
    running_totals = Timelines.of(
        transactions, ["card_num", "terminal"], TIME_ORDER
    ).with_earlier_sums(paid=payment_expr, earlier=refund_expr)
    refunds = running_totals.rows.where("oper_type = 'REFUND'").selectExpr(
        *CHARGE_COLUMNS,
        f"CAST(paid AS {TOTAL_TYPE}) AS paid",
        f"CAST(earlier + abs(amount) AS {TOTAL_TYPE}) AS refunded",
        f"CAST(least(abs(amount), earlier + abs(amount) - paid) AS {TOTAL_TYPE}) AS unbacked",
    )
    return refunds.where("unbacked > 0")


def cash_limit_breaches(
    mart: DataFrame, limit: Decimal = DAILY_CASH_LIMIT
) -> DataFrame:
    """Find the withdrawal that first takes a client's daily total, across all their cards, above `limit`.

    A per-card limit would miss withdrawals split across several cards. `n_withdrawals` and `withdrawn` are the day's
    running totals up to and including that withdrawal. Non-positive amounts are excluded.
    """
    withdrawals = mart.where(f"{IS_SUCCESS} AND oper_type = 'WITHDRAW' AND amount > 0")
    key_cols = ["client_id", "business_date"]
    timelines = Timelines.of(
        stage(withdrawals.select(*key_cols, *CHARGE_COLUMNS)), key_cols, TIME_ORDER
    )
    running_totals = timelines.with_earlier_sums(earlier="amount", n_earlier="1L").rows
    breaches = running_totals.where(
        (running_totals.earlier <= limit)
        & (running_totals.earlier + running_totals.amount > limit)
    )
    total_exprs = [
        "n_earlier + 1 AS n_withdrawals",
        f"CAST(earlier + amount AS {TOTAL_TYPE}) AS withdrawn",
    ]
    return breaches.selectExpr(*key_cols, *CHARGE_COLUMNS, *total_exprs)


def _filter_successful_terminal_operations(
    operations: DataFrame, condition: str
) -> DataFrame:
    return operations.where(f"{IS_SUCCESS} AND terminal IS NOT NULL AND {condition}")
