"""Data quality checks to run on raw snapshots before merging them into a history table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.ordering import nulls_last_sort_key
from cardwatch.functions.times import day_array
from cardwatch.history.snapshots import clean_snapshots, normalize
from cardwatch.history.specs import HistorySpec
from cardwatch.operators.calendar import collect_distinct_days
from cardwatch.operators.skew import skew_join


def key_check(raw: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count rows with null keys, and duplicate, conflicting, added and removed keys, per snapshot."""
    record_expr = f"struct({', '.join(spec.attributes)})"
    key_stats = _aggregate_snapshot_keys(
        raw,
        spec,
        n_rows="count(*)",
        conflicts=f"min({record_expr}) <> max({record_expr})",
    )
    has_key = f"{spec.key} IS NOT NULL"
    totals = key_stats.groupBy("entity", "snapshot_date").agg(
        expr("sum(n_rows) AS n_rows"),
        expr(f"sum(if({has_key}, 0, n_rows)) AS n_keyless"),
        expr(f"count({spec.key}) AS n_keys"),
        expr(f"count_if({has_key} AND n_rows > 1) AS n_repeated"),
        expr(f"count_if({has_key} AND conflicts) AS n_conflicting"),
        expr(f"count_if({has_key} AND previous IS NULL) AS n_appeared"),
    )
    previous_key_count = (
        "lag(n_keys, 1, 0) OVER (PARTITION BY entity ORDER BY snapshot_date)"
    )
    return totals.selectExpr(
        "*", f"{previous_key_count} + n_appeared - n_keys AS n_vanished"
    )


def stamp_check(raw: DataFrame, spec: HistorySpec) -> DataFrame:
    """Measure how reliably `update_dt` reflects attribute changes between consecutive snapshots."""
    key_stats = _aggregate_snapshot_keys(
        raw,
        spec,
        record=f"min({nulls_last_sort_key(spec.attributes)})",
        stamp="max(update_dt)",
    )
    record_changed = "record <> previous.record"
    timestamp_changed = "stamp IS DISTINCT FROM previous.stamp"
    return (
        key_stats.where("snapshot_no > 1")
        .groupBy("entity", "snapshot_date")
        .agg(
            expr("count(previous) AS n_compared"),
            expr(f"count_if({record_changed}) AS n_changed"),
            expr(
                f"count_if({record_changed} AND NOT {timestamp_changed}) AS n_unstamped"
            ),
            expr(
                f"count_if(NOT {record_changed} AND {timestamp_changed}) AS n_stamp_only"
            ),
        )
    )


def orphans(
    raw: DataFrame,
    spec: HistorySpec,
    foreign_key: str,
    raw_parents: DataFrame,
    parent_spec: HistorySpec,
) -> DataFrame:
    """Find cleaned rows whose `foreign_key` has no match in the latest parent snapshot as of their date."""
    parent_days = day_array(collect_distinct_days(raw_parents, "snapshot_date"))

    def select_references(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{spec.entity}' AS entity",
            "snapshot_date",
            f"{spec.key} AS child_key",
            f"{foreign_key} AS parent_key",
            f"array_max(filter({parent_days}, day -> day <= snapshot_date)) AS parent_date",
        )

    parent_keys = raw_parents.selectExpr(
        f"{parent_spec.cleaned(parent_spec.key)} AS parent_key",
        "snapshot_date AS parent_date",
    )
    return skew_join(
        select_references(clean_snapshots(raw, spec)),
        parent_keys.distinct(),
        ["parent_key", "parent_date"],
        "left_anti",
        salt_by=["child_key"],
        like=select_references(normalize(raw, spec, "snapshot_date")),
    ).drop("parent_date")


def _aggregate_snapshot_keys(
    raw: DataFrame, spec: HistorySpec, **aggregates: str
) -> DataFrame:
    """Aggregate by key and snapshot, adding the key's values from the immediately preceding snapshot as `previous`."""
    days: Sequence[date] = collect_distinct_days(raw, "snapshot_date")
    normalized = raw.withColumns(
        {name: expr(spec.cleaned(name)) for name in spec.columns}
    )
    key_stats = normalized.groupBy(spec.key, "snapshot_date").agg(
        *(expr(sql).alias(name) for name, sql in aggregates.items())
    )
    window = f"OVER (PARTITION BY {spec.key} ORDER BY snapshot_no)"
    is_consecutive = (
        f"{spec.key} IS NOT NULL AND lag(snapshot_no) {window} = snapshot_no - 1"
    )
    return key_stats.selectExpr(
        "*", f"array_position({day_array(days)}, snapshot_date) AS snapshot_no"
    ).selectExpr(
        "*",
        f"'{spec.entity}' AS entity",
        f"if({is_consecutive}, lag(struct({', '.join(aggregates)})) {window}, NULL) AS previous",
    )
