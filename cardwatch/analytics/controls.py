"""Reconciliation and data quality checks for load completeness and report coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.facts.cleaning import REJECTION_REASON, VALUE_ORDER
from cardwatch.facts.sequences import IS_SUCCESS
from cardwatch.mart.point_in_time import DIMENSION_JOINS, Histories, build_mart
from cardwatch.operators.duplicates import get_min_per_key
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage


def reconcile_deliveries(deliveries: DataFrame, operations: DataFrame) -> DataFrame:
    """Reconcile received and loaded rows per delivery date. `operations` must have an `in_mart` flag."""
    received_counts = deliveries.groupBy("file_date").agg(
        expr("count(*) AS n_received"), expr(f"count({REJECTION_REASON}) AS n_invalid")
    )
    agg_exprs = {
        "n_loaded": "count(*)",
        "n_late": "count_if(business_date < file_date)",
        "n_in_mart": "count_if(in_mart)",
        "amount_loaded": "sum(amount)",
        "amount_in_mart": "sum(if(in_mart, amount, NULL))",
    }
    loaded_totals = operations.groupBy("file_date").agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return received_counts.join(loaded_totals, "file_date", "left").selectExpr(
        *received_counts.columns,
        "n_received - n_invalid - nvl(n_loaded, 0) AS n_surplus",
        *(f"nvl({name}, 0) AS {name}" for name in agg_exprs),
    )


def find_conflicting_deliveries(
    duplicates: DataFrame, operations: DataFrame
) -> DataFrame:
    """Count duplicate deliveries that differ from the loaded operation, by transaction, file and differing columns."""
    loaded = operations.selectExpr(
        "transaction_id", f"struct(file_date, {', '.join(VALUE_ORDER)}) AS loaded"
    )
    joined = skew_join(
        duplicates, loaded, ["transaction_id"], salt_by=duplicates.columns
    )
    diff_sql = ", ".join(
        f"if({name} <=> loaded.{name}, NULL, '{name}')" for name in VALUE_ORDER
    )
    compared = joined.selectExpr(
        "*",
        "loaded.file_date AS loaded_on",
        f"array_compact(array({diff_sql})) AS differing",
    )
    grouped = compared.where("size(differing) > 0").groupBy(
        "transaction_id", "loaded_on", "file_date", "file_name", "differing"
    )
    return grouped.agg(expr("sum(n_rows) AS n_rows"))


def find_restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Find hits present only in the `current` report ('added') or only in the `published` daily report ('withdrawn').

    Both inputs must include each operation's `file_date`.
    """
    hits = _compare_key_presence(
        published, current, ["transaction_id", "event_type", "event_dt", "file_date"]
    )
    restatement_expr = "if(in_second, 'added', 'withdrawn') AS restatement"
    return hits.where("in_first <> in_second").selectExpr(
        "transaction_id", "event_type", restatement_expr, "event_dt", "file_date"
    )


def compare_rule_sets(corrected: DataFrame, literal: DataFrame) -> DataFrame:
    """Count the distinct alerts (rule, time, passport) raised by both rule sets or by only one, per rule and day."""
    alerts = _compare_key_presence(
        corrected, literal, ["event_type", "event_dt", "passport_num"]
    )
    return alerts.groupBy(
        "event_type", expr("CAST(event_dt AS date) AS event_day")
    ).agg(
        expr("count_if(in_first AND in_second) AS n_both"),
        expr("count_if(NOT in_second) AS n_corrected_only"),
        expr("count_if(NOT in_first) AS n_literal_only"),
    )


def find_late_blacklist_notices(
    operations: DataFrame, histories: Histories
) -> DataFrame:
    """Find passports first seen on the blacklist after their entry date, with the exposure during the delay."""
    first_versions = get_min_per_key(
        histories["blacklist"], ["passport_num"], ["effective_from", "entry_dt"]
    )
    notices = first_versions.selectExpr(
        "passport_num", "entry_dt", "CAST(effective_from AS date) AS noticed_on"
    )
    late_notices = stage(
        notices.selectExpr("*", "datediff(noticed_on, entry_dt) AS delay_days").where(
            "delay_days > 0"
        )
    )
    is_during_delay = "business_date >= entry_dt AND business_date < noticed_on"
    affected_clients = skew_join(
        histories["clients"],
        late_notices,
        ["passport_num"],
        "left_semi",
        salt_by=["client_id"],
    )
    filtered_histories = {entity: histories[entity] for entity in DIMENSION_JOINS} | {
        "clients": stage(affected_clients)
    }
    mart = stage(build_mart(operations.where(IS_SUCCESS), filtered_histories))
    exposed_operations = skew_join(
        mart,
        late_notices,
        ["passport_num"],
        salt_by=["transaction_id"],
        where=is_during_delay,
    )
    agg_exprs = {
        "n_operations": "count(*)",
        "n_clients": "count(DISTINCT client_id)",
        "exposed_amount": "sum(amount)",
    }
    exposure = exposed_operations.groupBy("passport_num").agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return late_notices.join(exposure, "passport_num", "left").selectExpr(
        *late_notices.columns, *(f"nvl({name}, 0) AS {name}" for name in agg_exprs)
    )


def _compare_key_presence(
    first: DataFrame, second: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys from either input with `in_first` and `in_second` flags. Matching is null-safe."""
    combined = first.selectExpr(*keys, "1 AS side").unionByName(
        second.selectExpr(*keys, "2 AS side")
    )
    return combined.groupBy(*keys).agg(
        expr("min(side) = 1 AS in_first"), expr("max(side) = 2 AS in_second")
    )
