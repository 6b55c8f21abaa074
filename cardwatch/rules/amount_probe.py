"""Amount probing: retrying with decreasing amounts until an operation succeeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.facts.sequences import ATTEMPT_COLUMNS, IS_REJECT, IS_SUCCESS
from cardwatch.functions.times import epoch_seconds, seconds_between
from cardwatch.operators.bloom import filter_likely_matches
from cardwatch.operators.timelines import FrameEnd, Timelines
from cardwatch.storage.scratch import stage


def mark_amount_probe(
    timelines: Timelines,
    num_rejects: int,
    within_seconds: int | None,
    amount_col: str = "amount",
) -> Timelines:
    """Add `amount_probe`: a success directly after `num_rejects` rejects, with `amount_col` strictly decreasing.

    The first reject must be at most `within_seconds` before the success; None disables the time limit.
    For a hit, `first_amount` is the amount of that first reject.
    """
    conditions = [IS_SUCCESS]
    later_amount = amount_col
    for lag in range(1, num_rejects + 1):
        conditions += [
            f"attempt_{lag}.{IS_REJECT}",
            f"attempt_{lag}.{amount_col} > {later_amount}",
        ]
        later_amount = f"attempt_{lag}.{amount_col}"
    if within_seconds is not None:
        span_seconds = seconds_between(
            f"attempt_{num_rejects}.transaction_date", "transaction_date"
        )
        conditions.append(f"{span_seconds} <= {within_seconds}")
    return (
        timelines.with_lags(
            "attempt", [amount_col, "oper_result", "transaction_date"], num_rejects
        )
        .with_columns(
            amount_probe=f"({' AND '.join(conditions)}) IS TRUE",
            first_amount=later_amount,
        )
        .drop(*(f"attempt_{lag}" for lag in range(1, num_rejects + 1)))
    )


def filter_attempts_near_rejects(
    operations: DataFrame, num_rejects: int, within_seconds: int
) -> DataFrame:
    """Prefilter stored operations to a staged subset in which `mark_amount_probe` finds exactly the same hits.

    Time is bucketed by `within_seconds`, so a chain spans at most two adjacent buckets. If a card has enough rejects
    in a pair of buckets, all its rows in both are kept, so filtering neither drops a chain nor creates a false one.
    """
    bucket_expr = f"floor({epoch_seconds('transaction_date')} / {max(1, within_seconds)}) AS _period"
    attempts = operations.selectExpr(*ATTEMPT_COLUMNS, bucket_expr)
    rejects_by_pair = attempts.where(IS_REJECT).selectExpr(
        "card_num", "explode(array(_period, _period + 1)) AS _second"
    )
    candidate_pairs = (
        rejects_by_pair.groupBy("card_num", "_second")
        .count()
        .where(f"count >= {num_rejects}")
    )
    candidate_buckets = stage(
        candidate_pairs.selectExpr(
            "card_num", "explode(array(_second - 1, _second)) AS _period"
        )
    )
    return stage(
        filter_likely_matches(attempts, candidate_buckets).select(*ATTEMPT_COLUMNS)
    )


def find_decreasing_chains(timelines: Timelines, min_rejects: int = 2) -> DataFrame:
    """Find successes that end a decreasing chain of at least `min_rejects` rejects, of any length or duration.

    An operation continues a chain if the previous one is a reject with a larger amount. Only those
    operations, a small fraction of the total, are shuffled again for aggregation.
    """
    with_chain_start = (
        timelines.with_lags("attempt", ["amount", "oper_result"], 1)
        .with_columns(
            continues=f"(attempt_1.{IS_REJECT} AND attempt_1.amount > amount) IS TRUE"
        )
        .with_columns(operation="struct(transaction_date, transaction_id, amount)")
        .with_running_max(
            FrameEnd.CURRENT_ROW, opening="if(continues, NULL, operation)"
        )
    )
    chains = (
        with_chain_start.rows.where("continues")
        .groupBy("card_num", "opening")
        .agg(
            expr("count(*) AS n_rejects"),
            expr(f"max(if({IS_SUCCESS}, operation, NULL)) AS success"),
        )
    )
    return chains.where(
        f"success IS NOT NULL AND n_rejects >= {min_rejects}"
    ).selectExpr(
        "success.transaction_id",
        "card_num",
        "success.amount",
        "n_rejects",
        "opening.transaction_id AS first_transaction_id",
        "opening.amount AS first_amount",
        f"{seconds_between('opening.transaction_date', 'success.transaction_date')} AS span_seconds",
    )
