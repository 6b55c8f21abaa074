"""Temporal joins with SCD Type 2 rows, which are valid from `effective_from` to `effective_to`, both inclusive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import day_array, midnight
from cardwatch.operators.skew import skew_join

VALIDITY_COLUMNS = ("effective_from", "effective_to")


def valid_on_days_predicate(days: Iterable[date]) -> str:
    """Build a SQL predicate for versions that are valid at some point on any of the given days."""
    days = sorted(days)
    if not days:
        return "false"
    valid_on_any_day = f"exists({day_array(days)}, day -> day >= date(effective_from) AND day <= date(effective_to))"
    return f"effective_to >= {midnight(days[0])} AND {valid_on_any_day}"


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    how: str = "inner",
    *,
    event_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the versions of its key that are valid at `time_col`."""
    validity_condition = f"{time_col} BETWEEN effective_from AND effective_to"
    return skew_join(
        events,
        versions,
        [key],
        how,
        salt_by=[event_id],
        where=validity_condition,
        like=like,
    ).drop(*VALIDITY_COLUMNS)


def join_overlapping(
    children: DataFrame, parents: DataFrame, key: str, *, child_id: str
) -> DataFrame:
    """Join child versions to overlapping parent versions and intersect their validity intervals."""
    parents = parents.withColumnsRenamed(
        {"effective_from": "_parent_from", "effective_to": "_parent_to"}
    )
    overlap_condition = "effective_from <= _parent_to AND _parent_from <= effective_to"
    intersection_bounds = {
        "effective_from": expr("greatest(effective_from, _parent_from)"),
        "effective_to": expr("least(effective_to, _parent_to)"),
    }
    joined_df = skew_join(
        children, parents, [key], salt_by=[child_id], where=overlap_condition
    )
    return joined_df.withColumns(intersection_bounds).drop("_parent_from", "_parent_to")
