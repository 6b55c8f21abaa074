"""Window calculations over card operations: lags, rolling aggregates and sequence numbers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwatch import schemas
from cardwatch.operators.bands import RollingAggregate, with_rolling_aggregates
from cardwatch.operators.duplicates import repartition_unless_skewed
from cardwatch.operators.ranges import with_sequence_number
from cardwatch.operators.skew import process_hot_keys_separately
from cardwatch.operators.timelines import Timelines

TIME_ORDER = ("transaction_date", "transaction_id")
ATTEMPT_COLUMNS = (
    "transaction_id",
    "card_num",
    "transaction_date",
    "amount",
    "oper_result",
)
IS_REJECT = "oper_result <=> 'REJECT'"
IS_SUCCESS = "oper_result <=> 'SUCCESS'"


def build_card_timelines(
    operations: DataFrame, like: DataFrame | None = None
) -> Timelines:
    """Build per-card timelines ordered by time, then by ID as a string. See `Timelines.of` for `like`."""
    return Timelines.of(operations, ["card_num"], TIME_ORDER, like)


def apply_to_card_timelines(
    operations: DataFrame, transform: Callable[[Timelines], DataFrame], like: DataFrame
) -> DataFrame:
    """Apply `transform` to the result of `build_card_timelines`, joining slice summaries only for hot keys.

    Other cards are shuffled before `transform` widens their rows. `like` is the stored source of `operations`.
    """

    def transform_cards(card_filter: str, like: DataFrame) -> DataFrame:
        return transform(
            build_card_timelines(
                repartition_unless_skewed(
                    operations.where(card_filter), ["card_num"], like
                ),
                like,
            )
        )

    return process_hot_keys_separately(like, ["card_num"], transform_cards)


def with_previous_operations(timelines: Timelines, depth: int = 3) -> DataFrame:
    """Add the amounts (lag_n) and results (oper_n) of the previous `depth` operations on the same card."""
    offsets = range(1, depth + 1)
    return timelines.with_lags(
        "previous", ["amount", "oper_result"], depth
    ).rows.selectExpr(
        *ATTEMPT_COLUMNS,
        *(f"previous_{n}.amount AS lag_{n}" for n in offsets),
        *(f"previous_{n}.oper_result AS oper_{n}" for n in offsets),
    )


def with_recent_activity(operations: DataFrame) -> DataFrame:
    """Add 60-minute and 20-minute rolling aggregates per card, excluding the current operation."""
    aggregates = {
        "n_60min": RollingAggregate("sum", "1L", 3600),
        "amount_60min": RollingAggregate("sum", "amount", 3600),
        "max_amount_60min": RollingAggregate("max", "amount", 3600),
        "n_rejects_20min": RollingAggregate("sum", f"if({IS_REJECT}, 1L, NULL)", 1200),
    }
    attempts = operations.selectExpr(*ATTEMPT_COLUMNS)
    activity = with_rolling_aggregates(
        attempts, "card_num", "transaction_date", aggregates
    ).drop("amount", "oper_result")
    return activity.withColumn(
        "amount_60min", activity.amount_60min.cast("decimal(28,2)")
    )


def build_numbered_ledger(operations: DataFrame) -> DataFrame:
    """Sort stored operations by time and add a consecutive `seq_no` from 1. Output partitions follow that order."""
    return with_sequence_number(
        operations.selectExpr(*schemas.TRANSACTION_SCHEMA), "seq_no", TIME_ORDER
    )
