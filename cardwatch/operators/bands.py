"""Per-key rolling aggregates over a trailing time window, excluding the current row, without a range self-join.

A range self-join is quadratic in a hot key's row count, as is Spark's sliding window frame.
Instead, time is split into blocks of the window length, so a row's window is a prefix of its own block plus
a suffix of the previous one. Each row is duplicated with its timestamp shifted forward by exactly one window length.
An ascending running aggregate over the originals and a descending one over the copies together cover the window.
"""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import epoch_seconds
from cardwatch.operators.skew import find_hot_keys, skew_join
from cardwatch.storage.scratch import stage


class RollingAggregate(NamedTuple):
    """An aggregate of `value` over rows 0 to `seconds` seconds earlier, excluding the current row.

    The sum of an empty window is 0.
    """

    function: Literal["sum", "max"]
    value: str
    seconds: int


def with_rolling_aggregates(
    df: DataFrame, key: str, time_col: str, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Add one column per rolling aggregate to a materialized DataFrame.

    `key` and `time_col` must not contain nulls, and each window length must evenly divide the longest.
    """
    max_length = max(agg.seconds for agg in aggs.values())
    if any(agg.seconds <= 0 or max_length % agg.seconds for agg in aggs.values()):
        raise ValueError("every band's length must be positive and divide the longest")
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return _sweep(df, key, time_col, aggs)
    non_skewed = _sweep(df.where(f"NOT {hot_keys.contains()}"), key, time_col, aggs)
    return non_skewed.unionByName(
        _sweep_by_second(df.where(hot_keys.contains()), key, time_col, aggs)
    )


def _sweep(
    df: DataFrame, key: str, time_col: str, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    window_lengths = sorted({agg.seconds for agg in aggs.values()}, reverse=True)
    has_value = " OR ".join(
        f"(_delay = {agg.seconds} AND {name} IS NOT NULL)" for name, agg in aggs.items()
    )
    exploded = (
        df.selectExpr(
            "*", f"explode(array(0, {', '.join(map(str, window_lengths))})) AS _delay"
        )
        .selectExpr(
            key,
            "_delay",
            f"{epoch_seconds(time_col)} + _delay AS _at",
            *(
                f"if(_delay = 0, {name}, NULL) AS {name}"
                for name in df.columns
                if name != key
            ),
            *(f"{agg.value} AS {name}" for name, agg in aggs.items()),
        )
        .where(f"_delay = 0 OR {has_value}")
        .selectExpr(
            "*",
            *(f"floor(_at / {length}) AS _block_{length}" for length in window_lengths),
        )
    )
    for length in window_lengths:
        # Shorter blocks nest within the longest, so all windows share a single shuffle.
        partition_by = ", ".join(
            dict.fromkeys([key, f"_block_{window_lengths[0]}", f"_block_{length}"])
        )
        window_aggs = {name: agg for name, agg in aggs.items() if agg.seconds == length}
        exploded = exploded.selectExpr(
            "*",
            *(f"if(_delay = 0, {name}, NULL) AS _own_{name}" for name in window_aggs),
        )
        exploded = exploded.withColumns(
            {
                name: expr(_rolling_aggregate_sql(name, agg, partition_by))
                for name, agg in window_aggs.items()
            }
        )
    return exploded.where("_delay = 0").selectExpr(*df.columns, *aggs)


def _rolling_aggregate_sql(name: str, agg: RollingAggregate, partition_by: str) -> str:
    value_col = f"_own_{name}"
    window_spec = f"PARTITION BY {partition_by} ORDER BY _at"
    current_block = f"{agg.function}({value_col}) OVER ({window_spec})"
    previous_block = f"{agg.function}(if(_delay = {agg.seconds}, {name}, NULL)) OVER ({window_spec} DESC)"
    if agg.function == "sum":
        return (
            f"nvl({current_block}, 0) - nvl({value_col}, 0) + nvl({previous_block}, 0)"
        )
    # Excluding the current row only affects the max if it has the largest value within its second.
    has_next_peer = f"lead(_at) OVER ({window_spec}, {value_col}) = _at"
    preceding_max = f"max({value_col}) OVER ({window_spec}, {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"greatest(if({has_next_peer}, {current_block}, {preceding_max}), {previous_block})"


def _sweep_by_second(
    df: DataFrame, key: str, time_col: str, aggs: Mapping[str, RollingAggregate]
) -> DataFrame:
    """Compute rolling aggregates for hot keys by pre-aggregating per second and joining the results back.

    Max aggregates also keep the second-largest value per timestamp so that the current row can be excluded.
    """
    agg_exprs = (
        expr(f"{agg.function}({agg.value}) AS _{name}") for name, agg in aggs.items()
    )
    per_second = df.groupBy(key, time_col).agg(expr("true AS _is_digest"), *agg_exprs)
    output_exprs = []
    for name, agg in aggs.items():
        if agg.function == "sum":
            output_exprs.append(
                f"{name} + nvl(_{name}, 0) - nvl({agg.value}, 0) AS {name}"
            )
            continue
        rank_sql = f"row_number() OVER (PARTITION BY {key}, {time_col} ORDER BY {agg.value} DESC) AS _place"
        second_largest = (
            df.selectExpr(key, time_col, f"{agg.value} AS _{name}", rank_sql)
            .where("_place = 2")
            .drop("_place")
        )
        per_second = per_second.unionByName(second_largest, allowMissingColumns=True)
        output_exprs.append(
            f"if({agg.value} = _{name}, {name}, greatest({name}, _{name})) AS {name}"
        )
    aggregated = _sweep(
        per_second,
        key,
        time_col,
        {name: agg._replace(value=f"_{name}") for name, agg in aggs.items()},
    )
    joined = skew_join(
        df, stage(aggregated.where("_is_digest")), [key, time_col], salt_by=df.columns
    )
    return joined.selectExpr(*df.columns, *output_exprs)
