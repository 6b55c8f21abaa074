"""Merge full snapshots into an SCD type 2 history table.

A merge accepts any number of consecutive snapshots, so backfilling a month takes one pass instead
of thirty. Each key's snapshots are replayed in date order against its active version. A key has at most
one cleaned row per date, so the work per key is bounded by the number of dates.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.functions.ordering import any_differs, nulls_last_sort_key
from cardwatch.functions.times import (
    EPOCH,
    OPEN_END,
    day_array,
    day_literal,
    midnight,
    format_time,
)
from cardwatch.history.snapshots import clean_snapshots, normalize
from cardwatch.history.specs import HistorySpec
from cardwatch.operators.calendar import collect_distinct_days
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage_and_measure


def live_at(timestamp: str) -> str:
    """Build a SQL predicate for non-deleted versions valid at `timestamp`. Both bounds are inclusive."""
    return f"(deleted_flg = 0 AND {timestamp} BETWEEN effective_from AND effective_to)"


def with_text_period(history: DataFrame) -> DataFrame:
    """Format the validity period as strings for clients such as pandas, where `OPEN_END` is out of range."""
    return history.withColumns(
        {name: expr(format_time(name)) for name in ("effective_from", "effective_to")}
    )


def build_history(raw: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build a history from scratch using all raw snapshots."""
    return first_history(
        clean_snapshots(raw, spec), collect_distinct_days(raw, "snapshot_date"), spec
    )


def first_history(
    snapshots: DataFrame, days: Sequence[date], spec: HistorySpec
) -> DataFrame:
    """Run the initial load. Equivalent to `merge_snapshots` on an empty history, with no versions to close."""
    empty_history = schemas.create_empty_df(
        snapshots.sparkSession, spec.columns | schemas.VERSION_SCHEMA
    )
    if not days:
        return empty_history
    return _build_new_versions(
        empty_history,
        snapshots,
        _build_change_periods(empty_history, snapshots, days, spec),
        days,
        spec,
    )


def merge_snapshots(
    history: DataFrame, snapshots: DataFrame, days: Sequence[date], spec: HistorySpec
) -> DataFrame:
    """Merge the cleaned snapshots for `days` into the history, each effective from midnight on its date.

    `days` must be ascending and include every snapshot date, even those with no valid rows. Active versions
    are determined as of the first date, so merge day by day if existing versions start or end within the range.
    If nothing changes, `history` itself is returned.
    """
    if not days:
        return history
    # Few keys change, so once staged the changes can usually be broadcast in the join with the history.
    changes, n_changes = stage_and_measure(
        _build_change_periods(history, snapshots, days, spec), "count(*)"
    )
    if not n_changes:
        return history
    return _close_versions(history, changes, spec).unionByName(
        _build_new_versions(history, snapshots, changes, days, spec)
    )


def find_changes(
    history: DataFrame, snapshots: DataFrame, days: Sequence[date], spec: HistorySpec
) -> DataFrame:
    """Return one row per key and `snapshot_date` on which the key is 'new', 'changed' or 'deleted' (`change_type`).

    Attributes come from the snapshot, or from the active version for deletions. If an inconsistent history
    has several active versions for a key, the one with the latest start is used. Most keys appear unchanged
    in every snapshot and are not replayed.
    """
    record_expr = f"struct({', '.join(spec.attributes)})"
    sort_key = f"struct({EPOCH} - effective_from AS age, {nulls_last_sort_key(spec.attributes)} AS rank)"
    active_record_expr = f"if(rank IS NULL, NULL, struct({', '.join(f'rank.{name} AS {name}' for name in spec.attributes)})) AS live"
    existing = (
        normalize(history, spec, *schemas.VERSION_SCHEMA)
        .where(f"{spec.key} IS NOT NULL")
        .selectExpr(
            spec.key, f"if({live_at(midnight(days[0]))}, {sort_key}, NULL) AS live"
        )
    )
    incoming = snapshots.selectExpr(
        spec.key, f"struct(snapshot_date, {record_expr} AS record) AS listing"
    )
    # In the common single-day case, a simple aggregate is cheaper than collect_list.
    listings_expr = (
        "collect_list(listing)"
        if len(days) > 1
        else "if(count(listing) = 0, array(), array(max(listing)))"
    )
    key_states = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(spec.key)
        .agg(
            expr("min(live).rank AS rank"),
            expr("bool_or(listing IS NULL) AS known"),
            expr(f"{listings_expr} AS listings"),
        )
        .selectExpr(spec.key, active_record_expr, "known", "listings")
    )
    is_unchanged = f"""sort_array(listings.snapshot_date) <=> {day_array(days)}
        AND listings.record <=> array_repeat(live, {len(days)})"""
    changes = key_states.where(f"NOT ({is_unchanged})").selectExpr(
        spec.key, f"inline({_replay_sql(spec, days)})"
    )
    output_columns = (
        name if name == spec.key else f"record.{name}" for name in spec.columns
    )
    return changes.selectExpr(*output_columns, "snapshot_date", "change_type")


def roll_back_history(history: DataFrame, day: date, spec: HistorySpec) -> DataFrame:
    """Roll back merges from `day` onward: drop the versions they inserted and reopen those they closed."""
    is_closed_since = (
        f"effective_to >= {midnight(day)} - INTERVAL {spec.gap_seconds} SECONDS"
    )
    restored_end = expr(f"if({is_closed_since}, {OPEN_END}, effective_to)")
    return history.where(f"effective_from < {midnight(day)}").withColumn(
        "effective_to", restored_end
    )


def _replay_sql(spec: HistorySpec, days: Sequence[date]) -> str:
    """Build SQL that computes a key's array of changes from its `live` record, `known` flag and `listings`."""
    record_type = f"struct<{', '.join(f'{name}: {spec.columns[name]}' for name in spec.attributes)}>"
    tracked_columns = spec.attributes if spec.tracked is None else spec.tracked

    def build_next_state(change_type: str) -> str:
        change = f"struct(next.snapshot_date, '{change_type}' AS change_type, nvl(next.record, state.live) AS record)"
        return f"struct(next.record AS live, true AS known, concat(state.changes, array({change})) AS changes)"

    missing_records = f"""transform(
        array_except({day_array(day for day in days if day not in spec.partial_days)}, listings.snapshot_date),
        day -> struct(day AS snapshot_date, CAST(NULL AS {record_type}) AS record))"""
    empty_changes = f"CAST(array() AS array<struct<snapshot_date: date, change_type: string, record: {record_type}>>)"
    return f"""aggregate(
        sort_array(concat(listings, {missing_records})),
        struct(live, known, {empty_changes} AS changes),
        (state, next) -> CASE
            WHEN state.live IS NULL THEN
                if(next.record IS NOT NULL AND ({spec.keys_return} OR NOT state.known), {build_next_state("new")}, state)
            WHEN next.record IS NULL THEN {build_next_state("deleted")}
            WHEN {any_differs("state.live", "next.record", tracked_columns, spec.nulls_differ)} THEN {build_next_state("changed")}
            ELSE state
        END,
        state -> state.changes)"""


def _build_change_periods(
    history: DataFrame, snapshots: DataFrame, days: Sequence[date], spec: HistorySpec
) -> DataFrame:
    """Return the changes per key or group, each valid until the next change that closes a version.

    A group's only attribute is the date of the snapshot that supplied its members, so the members of
    a large group can be joined to its changes instead of being collected into an array.
    """
    if spec.group:
        history, snapshots = _with_supply_date(history, snapshots, spec)
        spec = replace(
            spec,
            columns={spec.group: "string", "supplied_on": "date"},
            key=spec.group,
            tracked=(),
        )
        snapshots = snapshots.selectExpr(*spec.columns, "snapshot_date").distinct()
    changes = find_changes(history, snapshots, days, spec)
    closes_version = "true" if spec.return_closes_tombstone else "change_type <> 'new'"
    later_changes_window = f"PARTITION BY {spec.key} ORDER BY snapshot_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    next_close_time = (
        f"min(closes_at) OVER ({later_changes_window})"
        if len(days) > 1
        else "CAST(NULL AS timestamp_ntz)"
    )
    return changes.selectExpr(
        "*",
        "CAST(snapshot_date AS timestamp_ntz) AS effective_from",
        f"if({closes_version}, CAST(snapshot_date AS timestamp_ntz), NULL) AS closes_at",
        "if(change_type = 'deleted', 1, 0) AS deleted_flg",
    ).selectExpr(
        "*",
        f"nvl({next_close_time} - INTERVAL {spec.gap_seconds} SECONDS, {OPEN_END}) AS effective_to",
    )


def _close_versions(
    history: DataFrame, changes: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Close the existing versions of each changed key just before its earliest `closes_at`."""
    join_key = spec.group or spec.key
    close_times = changes.groupBy(expr(f"{join_key} AS _key")).agg(
        expr("min(closes_at) AS closes_at")
    )
    keyed_history = history.selectExpr("*", f"{spec.cleaned(join_key)} AS _key")
    effective_to_expr = f"if(effective_to >= closes_at, closes_at - INTERVAL {spec.gap_seconds} SECONDS, effective_to)"
    joined = skew_join(
        keyed_history, close_times, ["_key"], "left", salt_by=history.columns
    )
    return joined.withColumn("effective_to", expr(effective_to_expr)).selectExpr(
        *history.columns
    )


def _build_new_versions(
    history: DataFrame,
    snapshots: DataFrame,
    changes: DataFrame,
    days: Sequence[date],
    spec: HistorySpec,
) -> DataFrame:
    """Build the versions and tombstones to insert for the given changes."""
    new_versions = changes if spec.tombstones else changes.where("deleted_flg = 0")
    if spec.group:
        existing, incoming = _with_supply_date(history, snapshots, spec)
        members = incoming.unionByName(
            existing.where(live_at(midnight(days[0]))), allowMissingColumns=True
        )
        members = members.selectExpr(*spec.columns, "supplied_on")
        new_versions = skew_join(
            members, new_versions, [spec.group, "supplied_on"], salt_by=[spec.key]
        )
    return new_versions.selectExpr(*history.columns)


def _with_supply_date(
    history: DataFrame, snapshots: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame]:
    return (
        history.selectExpr("*", f"{day_literal(date.min)} AS supplied_on"),
        snapshots.where(f"{spec.group} IS NOT NULL").selectExpr(
            "*", "snapshot_date AS supplied_on"
        ),
    )
