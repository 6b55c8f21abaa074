"""Date and hour filters that limit processing to the data a batch of events can affect."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from cardwatch.functions.times import (
    SECONDS_PER_HOUR,
    day_literal,
    epoch_hour_to_date,
    epoch_hour,
    midnight,
)
from cardwatch.operators.bloom import apply_bloom_filter
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage_and_measure


def collect_distinct_days(df: DataFrame, date_expr: str) -> list[date]:
    """Collect the distinct dates in ascending order. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.selectExpr(date_expr).distinct().collect())


def expand_days_before(days: Sequence[date], lookback_seconds: int) -> list[date]:
    """Return the given days plus the days covered by their lookback window."""
    return expand_days_around(days, lookback_seconds, 0)


def expand_days_around(
    days: Sequence[date], lookback_seconds: int, lookahead_seconds: int
) -> list[date]:
    """Return the given days plus the days covered by their lookback and lookahead windows."""
    offsets = range(
        -math.ceil(lookback_seconds / (24 * SECONDS_PER_HOUR)),
        math.ceil(lookahead_seconds / (24 * SECONDS_PER_HOUR)) + 1,
    )
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def near_days_predicate(
    time_col: str, days: Sequence[date], lookback_seconds: int, lookahead_seconds: int
) -> str:
    """Build a SQL predicate for timestamps on the given days or within their lookback and lookahead windows.

    Consecutive days are merged into one range that can be pushed down to the scan. Negative durations narrow the range.
    """
    days_by_ordinal = {day.toordinal(): day for day in sorted(days)}
    start_days = (
        day
        for ordinal, day in days_by_ordinal.items()
        if ordinal - 1 not in days_by_ordinal
    )
    end_days = (
        day
        for ordinal, day in days_by_ordinal.items()
        if ordinal + 1 not in days_by_ordinal
    )
    ranges = (
        f"{time_col} >= {midnight(start_day)} - INTERVAL {lookback_seconds} SECONDS"
        f" AND {time_col} < {midnight(end_day)} + INTERVAL {24 * SECONDS_PER_HOUR + lookahead_seconds} SECONDS"
        for start_day, end_day in zip(start_days, end_days)
    )
    return f"({' OR '.join(ranges) or 'false'})"


def on_days_predicate(date_col: str, days: Sequence[date]) -> str:
    """Build a SQL predicate for the given days that Spark can use for partition pruning."""
    return f"{date_col} IN ({', '.join(map(day_literal, days))})" if days else "false"


def iter_by_day(df: DataFrame, date_col: str) -> Iterator[tuple[date, DataFrame]]:
    """Yield each distinct date with its rows, in ascending date order."""
    for day in collect_distinct_days(df, date_col):
        yield day, df.where(on_days_predicate(date_col, [day]))


@dataclass(frozen=True)
class Scope:
    """The (key, clock hour) cells to compute results for (`wanted`) and the input cells they depend on (`needed`)."""

    key: str
    cells: DataFrame
    wanted_days: list[date]
    needed_days: list[date]

    @classmethod
    def of_events(
        cls, events: DataFrame, key: str, time_col: str, lookback_seconds: int
    ) -> Self:
        """Build the scope of the events' own results, each of which depends on the preceding `lookback_seconds`."""
        return cls._build(
            events.selectExpr(key, f"{epoch_hour(time_col)} AS _hour"),
            key,
            lookback_seconds,
            0,
        )

    @classmethod
    def affected_by(
        cls,
        events: DataFrame,
        key: str,
        time_col: str,
        lookback_seconds: int,
        lookahead_seconds: int,
        except_on: Sequence[date] = (),
    ) -> Self:
        """Build the scope of all results the events can change, given each result's lookback and lookahead windows.

        The caller handles results on the `except_on` days, so events that affect only those days are skipped.
        """
        hours_expr = f"explode(sequence({epoch_hour(time_col, -lookahead_seconds)}, {epoch_hour(time_col, lookback_seconds)})) AS _hour"
        relevant_events = events.where(
            f"NOT {near_days_predicate(time_col, except_on, -lookahead_seconds, -lookback_seconds)}"
        )
        output_cells = relevant_events.selectExpr(key, hours_expr).where(
            f"NOT {on_days_predicate(epoch_hour_to_date('_hour'), except_on)}"
        )
        return cls._build(output_cells, key, lookback_seconds, lookahead_seconds)

    def needed(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the stored input rows that in-scope results depend on, prefiltering to avoid shuffling the rest."""
        candidates_df = apply_bloom_filter(
            df.selectExpr("*", f"{epoch_hour(time_col)} AS _hour"),
            self.cells.select(self.key, "_hour"),
        )
        return self._select(
            candidates_df.drop("_hour"), time_col, self.cells, "left_semi"
        )

    def wanted(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the result rows inside the scope."""
        return self._select(df, time_col, self.cells.where("_wanted"), "left_semi")

    def unwanted(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the result rows outside the scope."""
        return self._select(df, time_col, self.cells.where("_wanted"), "left_anti")

    @classmethod
    def _build(
        cls,
        output_cells: DataFrame,
        key: str,
        lookback_seconds: int,
        lookahead_seconds: int,
    ) -> Self:
        offsets_expr = f"explode(sequence({-math.ceil(lookback_seconds / SECONDS_PER_HOUR)}, {math.ceil(lookahead_seconds / SECONDS_PER_HOUR)})) AS _offset"
        cells = (
            output_cells.where(f"{key} IS NOT NULL")
            .selectExpr("*", offsets_expr)
            .selectExpr(key, "_hour + _offset AS _hour", "_offset = 0 AS _wanted")
            .groupBy(key, "_hour")
            .agg({"_wanted": "max"})
            .toDF(key, "_hour", "_wanted")
        )
        date_expr = f"greatest({day_literal(date.min)}, least({day_literal(date.max)}, {epoch_hour_to_date('_hour')}))"
        cells, day_flags = stage_and_measure(
            cells, f"collect_set(struct({date_expr} AS day, _wanted))"
        )
        return cls(
            key,
            cells,
            sorted({day for day, is_output in day_flags if is_output}),
            sorted({day for day, _ in day_flags}),
        )

    def _select(
        self, df: DataFrame, time_col: str, cells: DataFrame, how: str
    ) -> DataFrame:
        with_hour_df = df.selectExpr("*", f"{epoch_hour(time_col)} AS _hour")
        return skew_join(
            with_hour_df, cells, [self.key, "_hour"], how, salt_by=df.columns
        ).drop("_hour")
