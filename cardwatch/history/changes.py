"""Change analysis on SCD type 2 history tables.

A history built from snapshots has at most one row per key and day, so per-key window partitions are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.history.snapshots import normalize
from cardwatch.history.specs import HistorySpec
from cardwatch.operators.duplicates import get_min_per_key
from cardwatch.operators.intervals import join_overlapping


def find_attribute_changes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per attribute that differs from the key's previous version, skipping tombstones."""
    previous_expr = f"lag(struct({', '.join(spec.attributes)})) OVER (PARTITION BY {spec.key} ORDER BY effective_from)"
    change_structs = ", ".join(
        f"struct('{name}' AS attribute, string(previous.{name}) AS old_value, string({name}) AS new_value)"
        for name in spec.attributes
    )
    return (
        history.where("deleted_flg = 0")
        .selectExpr("*", f"{previous_expr} AS previous")
        .where("previous IS NOT NULL")
        .selectExpr(
            spec.key,
            "CAST(effective_from AS date) AS changed_on",
            f"inline(array({change_structs}))",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def find_unseen_keys(
    raw: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the earliest snapshot record for each key that has no open or closed version in the history."""
    snapshots = normalize(raw, spec, "snapshot_date AS first_snapshot_date").where(
        f"{spec.key} IS NOT NULL"
    )
    existing_keys = normalize(history, spec).selectExpr(spec.key, "true AS known")
    earliest_records = get_min_per_key(
        snapshots.unionByName(existing_keys, allowMissingColumns=True),
        [spec.key],
        ["first_snapshot_date", *spec.attributes],
        n_stored="count(known)",
    )
    return earliest_records.where("n_stored = 0").selectExpr(
        *spec.columns, "first_snapshot_date"
    )


def build_ownership_periods(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the maximal contiguous periods (`owned_from`, `owned_to`) in which a card belonged to one client."""
    owners = accounts.where("deleted_flg = 0 AND client IS NOT NULL").drop(
        "valid_to", "deleted_flg"
    )
    intervals = join_overlapping(
        cards.where("deleted_flg = 0"), owners, "account", child_id="card_num"
    )
    window = "OVER (PARTITION BY card_num, client ORDER BY effective_from)"
    is_contiguous = f"lag(effective_to) {window} + INTERVAL 1 SECOND = effective_from"
    return (
        intervals.selectExpr(
            "*", f"if({is_contiguous}, NULL, effective_from) AS starts"
        )
        .selectExpr("*", f"max(starts) {window} AS owned_from")
        .groupBy("card_num", "client", "owned_from")
        .agg(expr("max(effective_to) AS owned_to"))
    )
