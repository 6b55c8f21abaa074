"""Deterministic deduplication by key, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwatch.functions.ordering import nulls_last_sort_key
from cardwatch.operators.skew import find_hot_keys

COPIES_PER_RUN = 100_000


def get_min_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **extra_aggregates: str,
) -> DataFrame:
    """Return the `order_by` columns of each key's minimum row (nulls last), plus `extra_aggregates` over all its rows.

    Uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    aggregates = {"_least": f"min({nulls_last_sort_key(order_by)})", **extra_aggregates}
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return aggregated_df.selectExpr(
        *keys, *(f"_least.{name} AS {name}" for name in order_by), *extra_aggregates
    )


def repartition_unless_skewed(
    rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by key so that an aggregation over mostly unique keys sorts once instead of twice.

    Skewed input is left as is for map-side aggregation. If given, `like` is sampled instead of `rows`.
    """
    return (
        rows
        if find_hot_keys(rows if like is None else like, keys)
        else rows.repartition(*keys)
    )


def mark_min_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add an `is_least` flag that is true for exactly one row per key: the one `get_min_per_key` selects.

    Columns outside `order_by` break ties. Identical rows of a hot key are collapsed, with their count
    in `n_rows`; otherwise `n_rows` is 1. If given, `like` is sampled for hot keys instead of `rows`.
    """
    columns = rows.columns
    order_by = [
        *order_by,
        *(name for name in columns if name not in {*keys, *order_by}),
    ]
    row_number_expr = f"""row_number() OVER (
        PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{name} NULLS LAST' for name in order_by)})"""
    select_exprs = ["*", f"{row_number_expr} = 1 AS is_least", "1L AS n_rows"]
    hot_keys = find_hot_keys(rows if like is None else like, keys)
    if not hot_keys:
        return rows.selectExpr(*select_exprs)
    non_hot_df = rows.where(f"NOT {hot_keys.contains()}").selectExpr(*select_exprs)
    return non_hot_df.unionByName(
        _mark_min_for_hot_keys(rows.where(hot_keys.contains()), keys, order_by)
    )


def restore_copies(
    marked_df: DataFrame, copies_per_run: int = COPIES_PER_RUN
) -> DataFrame:
    """Replicate each row `n_rows` times and drop that column. Large counts are split into batches across tasks."""
    columns = marked_df.drop("n_rows").columns
    batches_df = marked_df.selectExpr(
        "*", f"explode(sequence(0, n_rows - 1, {copies_per_run})) AS _first"
    )
    copies_expr = (
        f"explode(sequence(1, least(n_rows - _first, {copies_per_run}))) AS _copy"
    )
    return (
        batches_df.repartition(*columns, "_first")
        .selectExpr(*columns, copies_expr)
        .drop("_copy")
    )


def _mark_min_for_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag each hot key's minimum row. The broadcast is safe because `find_hot_keys` caps the number of keys."""
    key_expr = f"struct({', '.join(keys)})"
    sort_key = nulls_last_sort_key(order_by)
    distinct_df = rows.groupBy(*rows.columns).agg(expr("count(*) AS _copies"))
    min_df = distinct_df.groupBy(expr(f"{key_expr} AS _key")).agg(
        expr(f"min({sort_key}) AS _least")
    )
    split_expr = f"""inline(array(
        struct(true AS is_least, if({sort_key} = _least, 1L, 0L) AS n_rows),
        struct(false AS is_least, _copies - if({sort_key} = _least, 1L, 0L) AS n_rows)))"""
    joined_df = distinct_df.join(broadcast(min_df), expr(f"{key_expr} = _key"))
    return joined_df.selectExpr(*rows.columns, split_expr).where("n_rows > 0")
