"""Aggregations of flagged operations for fraud investigators.

Each function takes the mart with the rule flag columns: one row per operation, however many rules it triggers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.facts.sequences import IS_SUCCESS
from cardwatch.functions.text import full_name
from cardwatch.functions.times import epoch_seconds, seconds_between
from cardwatch.rules.report import ANY_RULE, LABELS, explode_hits


def summarize_daily_hits(flagged: DataFrame) -> DataFrame:
    """Roll up rule hits by day, rule and city (`detail_level` 3), with subtotals and a grand total (level 0).

    Totals across rules use only each operation's first hit, to avoid double-counting operations and amounts.
    """
    hits = explode_hits(flagged).withColumnRenamed("business_date", "report_dt")
    group_cols = ["report_dt", "event_type", "terminal_city"]
    is_per_rule = "grouping(event_type) = 0"
    agg_exprs = {
        "n_hits": "count(*)",
        "n_operations": f"if({is_per_rule}, count(*), count_if(hit_no = 0))",
        "n_cards": "count(DISTINCT card_num)",
        "n_clients": "count(DISTINCT client_id)",
        "flagged_amount": f"if({is_per_rule}, sum(amount), sum(if(hit_no = 0, amount, NULL)))",
    }
    detail_level = expr(f"{len(group_cols)} - bit_count(grouping_id()) AS detail_level")
    summary = hits.rollup(*group_cols).agg(
        detail_level, *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return summary.where("n_hits > 0").selectExpr(
        "detail_level", *group_cols, *agg_exprs
    )


def build_case_files(flagged: DataFrame) -> DataFrame:
    """Return one summary row per flagged client, with the name and phone from their latest flagged operation."""
    latest_contact = (
        f"max(struct(transaction_date, transaction_id, {full_name()} AS fio, phone))"
    )
    agg_exprs = {
        "fio": f"{latest_contact}.fio",
        "phone": f"{latest_contact}.phone",
        **{f"n_{rule}": f"count_if({rule})" for rule in LABELS},
        "n_cards": "count(DISTINCT card_num)",
        "flagged_amount": f"sum(if({IS_SUCCESS}, amount, 0))",
        "first_event_dt": "min(transaction_date)",
        "last_event_dt": "max(transaction_date)",
        "cities": "sort_array(collect_set(terminal_city))",
    }
    by_client = flagged.where(ANY_RULE).groupBy("client_id")
    return by_client.agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))


def sessionize_incidents(flagged: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessionize each card's flagged operations into incidents, splitting on gaps longer than `gap_seconds`.

    A time bucket of that length cannot contain such a gap, so operations are pre-aggregated per bucket.
    The gap detection window then processes one row per card and bucket, even for high-volume cards.
    """
    rule_bitmask = " + ".join(
        f"{1 << bit} * int({rule})" for bit, rule in enumerate(LABELS)
    )
    buckets = (
        flagged.where(ANY_RULE)
        .groupBy(
            "card_num",
            expr(
                f"floor({epoch_seconds('transaction_date')} / {gap_seconds}) AS block"
            ),
        )
        .agg(
            expr("min(transaction_date) AS first_at"),
            expr("max(transaction_date) AS last_at"),
            expr("count(*) AS n_operations"),
            expr(f"bit_or({rule_bitmask}) AS rules"),
            expr("sum(amount) AS amount"),
        )
    )
    card_window = "OVER (PARTITION BY card_num ORDER BY block)"
    gap_expr = seconds_between(f"lag(last_at) {card_window}", "first_at")
    return (
        buckets.selectExpr(
            "*", f"if({gap_expr} <= {gap_seconds}, NULL, first_at) AS starts"
        )
        .selectExpr("*", f"max(starts) {card_window} AS started_at")
        .groupBy("card_num", "started_at")
        .agg(
            expr("max(last_at) AS ended_at"),
            expr("sum(n_operations) AS n_operations"),
            expr("bigint(bit_count(bit_or(rules))) AS n_rules"),
            expr("CAST(sum(amount) AS decimal(28,2)) AS total_amount"),
        )
    )


def rank_riskiest_terminals(flagged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's top terminals by flagged operation count, breaking ties by fewest total operations."""
    terminal_counts = (
        flagged.where("terminal_city IS NOT NULL")
        .groupBy("terminal_city", "terminal")
        .agg(
            expr("count(*) AS n_operations"), expr(f"count_if({ANY_RULE}) AS n_flagged")
        )
    )
    # Spark applies the rank limit within each task before the shuffle, so large cities do not cause skew.
    rank = "row_number() OVER (PARTITION BY terminal_city ORDER BY n_flagged DESC, n_operations, terminal)"
    return (
        terminal_counts.where("n_flagged > 0")
        .selectExpr(
            "terminal_city",
            "terminal",
            f"{rank} AS city_rank",
            "n_operations",
            "n_flagged",
        )
        .where(f"city_rank <= {top_n}")
        .selectExpr("*", "n_flagged / n_operations AS flagged_share")
    )
