"""Normalize full snapshots and deduplicate each to one row per key."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwatch.history.specs import HistorySpec
from cardwatch.operators.duplicates import (
    repartition_unless_skewed,
    get_min_per_key,
    mark_min_per_key,
)


class Snapshots(NamedTuple):
    """Raw rows with their `snapshot_date`. Snapshots for `partial_days` may omit keys that still exist."""

    rows: DataFrame
    partial_days: Collection[date] = ()


def normalize(df: DataFrame, spec: HistorySpec, *passthrough_cols: str) -> DataFrame:
    """Select the entity's columns, normalized for comparison, followed by `passthrough_cols`."""
    return df.selectExpr(
        *(f"{spec.cleaned(name)} AS {name}" for name in spec.columns), *passthrough_cols
    )


def clean_snapshots(raw_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate by key and snapshot date, keeping the first row sorted by attributes in schema order, nulls last."""
    valid_df = normalize(raw_df, spec, "snapshot_date").where(f"{spec.key} IS NOT NULL")
    return get_min_per_key(
        repartition_unless_skewed(valid_df, [spec.key]),
        [spec.key, "snapshot_date"],
        spec.attributes,
    )


def classify_snapshot_rows(raw_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return all rows, tagging those that `clean_snapshots` drops with a rejection `reason`.

    The reason is 'keyless' (null key) or 'surplus' (duplicate key). Each row represents `n_rows` copies.
    """
    flagged_df = mark_min_per_key(
        normalize(raw_df, spec, "snapshot_date"),
        [spec.key, "snapshot_date"],
        spec.attributes,
    )
    reason_sql = f"CASE WHEN {spec.key} IS NULL THEN 'keyless' WHEN NOT is_least THEN 'surplus' END AS reason"
    return flagged_df.selectExpr(*spec.columns, "snapshot_date", reason_sql, "n_rows")
