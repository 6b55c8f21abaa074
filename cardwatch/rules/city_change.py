"""Detect cards used in two cities within a short time window.

A self-join of a card's operations would be quadratic. It is enough to track city changes between consecutive
operations: the card was last in another city at the operation just before its latest city change.
Operations with a null city are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import seconds_between
from cardwatch.operators.timelines import FrameEnd, Timelines

CITY_OBSERVATION_SQL = "if(terminal_city IS NULL, NULL, struct(transaction_date, transaction_id, terminal_city))"
CITY_CHANGED_SQL = "terminal_city <> last_seen.terminal_city"


def with_seconds_since_other_city(
    timelines: Timelines, frame_end: FrameEnd = FrameEnd.SAME_TIME
) -> Timelines:
    """Add `seconds_since_other_city`: 0 if the card was used elsewhere in the same second, null if it never was."""
    elapsed_seconds = seconds_between("left_at", "transaction_date")
    return (
        timelines.with_running_max(
            FrameEnd.PREVIOUS_ROW, last_seen=CITY_OBSERVATION_SQL
        )
        .with_running_max(
            frame_end,
            left_at=f"if({CITY_CHANGED_SQL}, last_seen.transaction_date, NULL)",
        )
        .with_columns(
            seconds_since_other_city=f"if(terminal_city IS NULL, NULL, {elapsed_seconds})"
        )
        .drop("last_seen", "left_at")
    )


def mark_city_change(timelines: Timelines, within_seconds: int) -> Timelines:
    """Add `city_change`: the card was used in another city at most `within_seconds` earlier."""
    with_elapsed = with_seconds_since_other_city(timelines)
    is_hit = f"(seconds_since_other_city <= {within_seconds}) IS TRUE"
    return with_elapsed.with_columns(city_change=is_hit).drop(
        "seconds_since_other_city"
    )


def build_evidence(timelines: Timelines, within_seconds: int) -> DataFrame:
    """Pair each hit with the card's latest operation in another city, at or before the hit's timestamp."""
    other_operation = "if(latest.terminal_city <> terminal_city, latest, before_move)"
    elapsed_seconds = seconds_between("other.transaction_date", "transaction_date")
    with_evidence = (
        timelines.with_running_max(
            FrameEnd.PREVIOUS_ROW, last_seen=CITY_OBSERVATION_SQL
        )
        .with_running_max(
            FrameEnd.SAME_TIME,
            latest=CITY_OBSERVATION_SQL,
            before_move=f"if({CITY_CHANGED_SQL}, last_seen, NULL)",
        )
        .with_columns(other=other_operation)
    )
    return with_evidence.rows.where(
        f"terminal_city IS NOT NULL AND {elapsed_seconds} <= {within_seconds}"
    ).selectExpr(
        "transaction_id",
        "card_num",
        "transaction_date AS event_dt",
        "terminal_city",
        "other.transaction_id AS other_transaction_id",
        "other.terminal_city AS other_city",
        f"{elapsed_seconds} / 60 AS minutes_between",
    )


def backtest(timelines: Timelines, limits_minutes: Sequence[int]) -> DataFrame:
    """Count the hits and flagged cards per time limit and business date, evaluating all limits in one pass."""
    with_elapsed = with_seconds_since_other_city(timelines).rows
    hit_counts = (
        f"count_if(seconds_since_other_city <= {60 * limit})"
        for limit in limits_minutes
    )
    limit_structs = ", ".join(
        f"struct({limit} AS limit_minutes, {n} AS n_hits)"
        for limit, n in zip(limits_minutes, hit_counts)
    )
    card_counts = with_elapsed.groupBy("business_date", "card_num").agg(
        expr("count(*) AS n_operations"), expr(f"array({limit_structs}) AS limits")
    )
    return (
        card_counts.selectExpr("business_date", "n_operations", "inline(limits)")
        .groupBy("limit_minutes", "business_date")
        .agg(
            expr("sum(n_operations) AS n_operations"),
            expr("sum(n_hits) AS n_hits"),
            expr("count_if(n_hits > 0) AS n_cards"),
        )
    )
