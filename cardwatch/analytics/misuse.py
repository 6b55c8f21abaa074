"""Detection of account takeovers and money mule activity.

Only successful operations with a positive amount are considered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cardwatch.analytics.charges import CHARGE_COLUMNS, TOTAL_TYPE
from cardwatch.facts.sequences import IS_SUCCESS
from cardwatch.functions.times import SECONDS_PER_HOUR
from cardwatch.history.changes import find_attribute_changes
from cardwatch.history.specs import CLIENTS
from cardwatch.operators.bands import RollingAggregate, with_rolling_aggregates
from cardwatch.storage.scratch import stage

CREDENTIAL_COLUMNS = ("passport_num", "phone")


def suspected_takeovers(
    mart: DataFrame,
    client_history: DataFrame,
    window_days: int = 2,
    spike_factor: int = 3,
) -> DataFrame:
    """Find changes to a client's phone or passport that are followed by a spending spike.

    In a takeover, the attacker redirects confirmations before draining the account. `spent` sums the payments and
    withdrawals on all the client's cards over `window_days` days, starting on the change date. It is a spike if it
    exceeds `spike_factor` times `busiest_day_before`. Clients with no prior spending have no baseline and are excluded.

    Operations are pre-aggregated, which limits their side of the join to one row per client and day.
    """
    daily_spend = _filter_successful_by_type(mart, "PAYMENT", "WITHDRAW").groupBy(
        "client_id", "business_date"
    )
    daily_spend = daily_spend.agg(count("*").alias("n"), F.sum("amount").alias("total"))
    changes = find_attribute_changes(client_history, CLIENTS).where(
        col("attribute").isin(*CREDENTIAL_COLUMNS)
    )
    changes = changes.groupBy("client_id", "changed_on").agg(
        expr("sort_array(collect_list(attribute)) AS changed")
    )
    window_filter = f"FILTER (WHERE datediff(business_date, changed_on) BETWEEN 0 AND {window_days - 1})"
    agg_exprs = [
        f"sum(n) {window_filter} AS n_operations",
        f"CAST(sum(total) {window_filter} AS {TOTAL_TYPE}) AS spent",
        "max(total) FILTER (WHERE business_date < changed_on) AS busiest_day_before",
    ]
    spend_per_change = (
        changes.join(daily_spend, "client_id")
        .groupBy(*changes.columns)
        .agg(*map(expr, agg_exprs))
    )
    return spend_per_change.where(f"spent > {spike_factor} * busiest_day_before")


def pass_through_withdrawals(
    operations: DataFrame,
    window_seconds: int = 24 * SECONDS_PER_HOUR,
    min_percent: int = 80,
) -> DataFrame:
    """Find withdrawals at which a card has cashed out most of its recent deposits, without exceeding them.

    `deposited` and `withdrawn` are the card's rolling totals from `window_seconds` before the withdrawal through the
    second it occurred. A withdrawal is flagged if `withdrawn` is between `min_percent` and 100 percent of `deposited`,
    which is typical of a money mule keeping a commission.
    """
    cash_operations = stage(
        _filter_successful_by_type(operations, "DEPOSIT", "WITHDRAW").select(
            *CHARGE_COLUMNS, "oper_type"
        )
    )
    rolling_aggs = {
        "deposited": RollingAggregate(
            "sum", "if(oper_type = 'DEPOSIT', amount, NULL)", window_seconds
        ),
        "others": RollingAggregate(
            "sum", "if(oper_type = 'WITHDRAW', amount, NULL)", window_seconds
        ),
    }
    withdrawals = with_rolling_aggregates(
        cash_operations, "card_num", "transaction_date", rolling_aggs
    ).where("oper_type = 'WITHDRAW'")
    total_exprs = [
        f"CAST(deposited AS {TOTAL_TYPE}) AS deposited",
        f"CAST(others + amount AS {TOTAL_TYPE}) AS withdrawn",
    ]
    is_pass_through = (
        f"100 * withdrawn BETWEEN {min_percent} * deposited AND 100 * deposited"
    )
    return withdrawals.selectExpr(*CHARGE_COLUMNS, *total_exprs).where(is_pass_through)


def _filter_successful_by_type(operations: DataFrame, *oper_types: str) -> DataFrame:
    return operations.where(f"{IS_SUCCESS} AND amount > 0").where(
        col("oper_type").isin(*oper_types)
    )
