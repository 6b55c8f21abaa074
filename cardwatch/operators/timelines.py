"""Skew-aware window functions over each key's ordered rows that split hot keys across tasks.

A non-hot key is a single window partition, as usual. A hot key is split into slices of consecutive rows.
Each slice evaluates the same window and gets the values it needs from other slices through a summary with
one row per slice. There are at most a few slices per shuffle partition, regardless of data size,
so the summary is broadcast and any number of window steps share one shuffle of the rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cardwatch.functions.times import EPOCH
from cardwatch.operators.ranges import sample_range_boundaries, with_range_number
from cardwatch.operators.skew import find_hot_keys
from cardwatch.storage.scratch import stage

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class FrameEnd(Enum):
    """Upper bound of a running aggregate's window frame. SAME_TIME includes later rows with the same timestamp."""

    PREVIOUS_ROW = PRECEDING_ROWS_FRAME
    CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
    SAME_TIME = "RANGE UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by `keys` and sorted ascending by `order`. Values are given as Spark SQL expressions."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Build timelines, staging the rows of any hot keys with slice numbers for use by the summaries.

        `df` should be materialized, or derived from materialized data by steps that allow predicate pushdown
        on the keys. That source data can be passed as `like` to be sampled instead of `df`.
        """
        sample_source = df if like is None else like
        hot_keys = find_hot_keys(sample_source, keys)
        if not hot_keys:
            return cls(df, keys, order_by, is_sliced=False)
        sort_key = f"struct({hot_keys.key_hash} AS key_hash, {', '.join(order_by)})"
        boundaries = sample_range_boundaries(
            sample_source.where(hot_keys.contains()),
            sort_key,
            hot_keys.rows_per_slice,
            sum(hot_keys.slices.values()),
        )
        sliced_df = stage(
            with_range_number(
                df.where(hot_keys.contains()), "_slice", sort_key, boundaries
            )
        )
        non_hot_df = df.where(f"NOT {hot_keys.contains()}").selectExpr(
            "*", "0 AS _slice", "false AS _busy"
        )
        return cls(
            non_hot_df.unionByName(sliced_df.selectExpr("*", "true AS _busy")),
            keys,
            order_by,
            is_sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, excluding the internal slice columns."""
        return self.frame.drop("_busy", "_slice")

    def with_columns(self, **values: str) -> Self:
        return replace(
            self,
            frame=self.frame.withColumns(
                {name: F.expr(sql) for name, sql in values.items()}
            ),
        )

    def where(self, condition: str) -> Self:
        return replace(self, frame=self.frame.where(condition))

    def drop(self, *columns: str) -> Self:
        return replace(self, frame=self.frame.drop(*columns))

    def with_lags(self, prefix: str, columns: Sequence[str], depth: int) -> Self:
        """Add `prefix`_1 to `prefix`_`depth`, each a struct of `columns` lagged by that many rows, or null."""
        value_expr = f"struct({', '.join(columns)})"
        window = self._window(self.order)
        lag_exprs = {
            f"{prefix}_{offset}": f"lag({value_expr}, {offset}) OVER ({window})"
            for offset in range(1, depth + 1)
        }
        if not self.is_sliced:
            return self.with_columns(**lag_exprs)
        merge_exprs = {
            lag_col: f"coalesce({lag_col}, get(_carried, {offset} - _place))"
            for offset, lag_col in enumerate(lag_exprs, 1)
        }
        timelines = self.with_columns(
            **lag_exprs, _place=f"row_number() OVER ({window})"
        )
        return timelines._combine(
            self._values_before_slices(value_expr, depth), merge_exprs
        ).drop("_place")

    def with_lead(self, output_col: str, input_col: str) -> Self:
        """Add the next row's value of `input_col`, or null if there is no next row."""
        row_expr = f"struct({', '.join(self.order)}, {input_col} AS _value)"
        timelines = self.with_columns(
            _next=f"lead({row_expr}) OVER ({self._window(self.order)})"
        )
        if self.is_sliced:
            summary_df = self._summary({"_carried": ("min", row_expr, "DESC")})
            timelines = timelines._combine(
                summary_df, {"_next": "coalesce(_next, _carried)"}
            )
        return timelines.with_columns(**{output_col: "_next._value"}).drop("_next")

    def with_earlier_sums(self, **values: str) -> Self:
        """Add the running sum of each expression over the key's preceding rows, or 0 if there are none."""
        window = f"{self._window(self.order)} {PRECEDING_ROWS_FRAME}"
        timelines = self.with_columns(
            **{
                name: f"nvl(sum({expr}) OVER ({window}), 0)"
                for name, expr in values.items()
            }
        )
        if not self.is_sliced:
            return timelines
        summary_df = self._summary(
            {f"_before_{name}": ("sum", expr, "ASC") for name, expr in values.items()}
        )
        return timelines._combine(
            summary_df, {name: f"{name} + nvl(_before_{name}, 0)" for name in values}
        )

    def with_running_max(self, frame_end: FrameEnd, **values: str) -> Self:
        """Add the running maximum of each expression from the key's first row to `frame_end`, ignoring nulls.

        SAME_TIME requires the first order column to be a timestamp.
        """
        time_col = self.order[0]
        window = self._window(
            [time_col] if frame_end is FrameEnd.SAME_TIME else self.order
        )
        timelines = self.with_columns(
            **{
                name: f"max({expr}) OVER ({window} {frame_end.value})"
                for name, expr in values.items()
            }
        )
        if not self.is_sliced:
            return timelines
        aggregates, merge_exprs = {}, {}
        for name, expr in values.items():
            aggregates[f"_before_{name}"] = ("max", expr, "ASC")
            candidates = [name, f"_before_{name}"]
            if frame_end is FrameEnd.SAME_TIME:
                aggregates[f"_after_{name}"] = (
                    "max",
                    f"struct({EPOCH} - {time_col} AS earliness, {expr} AS value)",
                    "DESC",
                )
                candidates.append(
                    f"if(_after_{name}.earliness = {EPOCH} - {time_col}, _after_{name}.value, NULL)"
                )
            merge_exprs[name] = f"greatest({', '.join(candidates)})"
        return timelines._combine(self._summary(aggregates), merge_exprs)

    def _window(self, order_by: Sequence[str]) -> str:
        # Partitioning by _busy lets Spark push a summary's filter on it below earlier windows.
        partition_cols = (
            [*self.keys, "_busy", "_slice"] if self.is_sliced else self.keys
        )
        return (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_by)}"
        )

    def _key_window(self, order_by: str) -> str:
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY {order_by}"

    def _summary(self, aggregates: Mapping[str, tuple[str, str, str]]) -> DataFrame:
        """Per slice, evaluate each (function, expr, direction) over the key's earlier (ASC) or later (DESC) slices."""
        slice_aggregates = [
            F.expr(f"{function}({expr}) AS {name}")
            for name, (function, expr, _) in aggregates.items()
        ]
        cross_slice_exprs = [
            f"{function}({name}) OVER ({self._key_window(f'_slice {direction}')} {PRECEDING_ROWS_FRAME}) AS {name}"
            for name, (function, _, direction) in aggregates.items()
        ]
        slices_df = (
            self.frame.where("_busy")
            .groupBy(*self.keys, "_slice")
            .agg(*slice_aggregates)
        )
        return slices_df.selectExpr(*self.keys, "_slice", *cross_slice_exprs)

    def _values_before_slices(self, value_expr: str, depth: int) -> DataFrame:
        """Return the values of the `depth` rows preceding each slice, most recent first."""
        reverse_row_number = f"row_number() OVER ({self._window([f'{name} DESC' for name in self.order])})"
        key_window = self._key_window("_slice, _from_end DESC")
        lag_exprs = ", ".join(
            f"lag(_value, {offset}) OVER ({key_window})" for offset in range(depth)
        )
        return (
            self.frame.where("_busy")
            .selectExpr(
                *self.keys,
                "_slice",
                f"{value_expr} AS _value",
                f"{reverse_row_number} AS _from_end",
            )
            .where(f"_from_end <= {depth}")
            .selectExpr("*", f"array({lag_exprs}) AS _recent")
            .where("_from_end = 1")
            .selectExpr(
                *self.keys,
                "_slice",
                f"lag(_recent) OVER ({self._key_window('_slice')}) AS _carried",
            )
        )

    def _combine(self, summary_df: DataFrame, values: Mapping[str, str]) -> Self:
        """Join each row to its slice's summary, evaluate `values`, and drop the summary columns."""
        key_aliases = {name: f"_summary_{name}" for name in [*self.keys, "_slice"]}
        summary_df = stage(summary_df.withColumnsRenamed(key_aliases))
        join_condition = F.expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
        )
        joined = replace(
            self, frame=self.frame.join(broadcast(summary_df), join_condition, "left")
        )
        return joined.with_columns(**values).drop(*summary_df.columns)
