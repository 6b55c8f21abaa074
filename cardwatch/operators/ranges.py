"""Dividing ordered rows into ranges of about equal size, and numbering rows across ranges.

Unlike `repartitionByRange`, the cut points are fixed once, so every branch of a plan and every
retried task agrees on which range a row belongs to.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from cardwatch.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    get_shuffle_partitions,
)


def sample_range_boundaries(
    rows: DataFrame, position: str, rows_per_range: float, ranges: int
) -> list[str]:
    """Ascending values of the struct `position`, as JSON, about `rows_per_range` rows apart.

    The sample grows with the number of ranges, not with the number of rows.
    """
    rate = min(1.0, SAMPLES_PER_SLICE / rows_per_range)
    step = max(1, round(rows_per_range * rate))
    sample = rows.selectExpr(f"{position} AS position").sample(rate, SAMPLE_SEED)
    ordered = (
        sample.orderBy("position")
        .limit(2 * step * ranges)
        .selectExpr("to_json(position)")
        .collect()
    )
    return [row[0] for row in ordered[step::step]]


def with_range_number(
    rows: DataFrame, name: str, position: str, cuts: Sequence[str]
) -> DataFrame:
    """Add the number of cuts at or below each row's position.

    This is a binary search with one projection per level, which keeps it in generated code.
    """
    rows = rows.selectExpr("*", f"{position} AS _position", f"0 AS {name}")
    level_type = ArrayType(rows.schema["_position"].dataType)
    for height in reversed(range(len(cuts).bit_length())):
        step = 1 << height
        level = from_json(lit(f"[{','.join(cuts[step - 1 :: 2 * step])}]"), level_type)
        goes_right = when(get(level, col(name)) <= col("_position"), 1).otherwise(0)
        rows = rows.withColumn(name, expr(f"2 * {name}") + goes_right)
    return rows.drop("_position")


def with_sequence_number(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Number stored rows from 1 without gaps, ascending by `order`, in one shuffle and no global window.

    Each range is numbered by its own task, starting from the count of all earlier ranges. The result's
    partitions are the ranges in order, so writing it gives sorted files.
    """
    position = f"struct({', '.join(f'{value} AS by_{index}' for index, value in enumerate(order))})"
    ranges = get_shuffle_partitions(rows.sparkSession)
    cuts = sample_range_boundaries(
        rows, position, max(1.0, rows.count() / ranges), ranges
    )
    ranged = with_range_number(rows, "_range", position, cuts)
    sizes = dict(ranged.groupBy("_range").count().collect())
    starts = accumulate((sizes.get(index, 0) for index in range(len(cuts))), initial=0)
    number = f"""
        array({', '.join(f'{start}L' for start in starts)})[_range]
        + row_number() OVER (PARTITION BY _range ORDER BY {', '.join(order)})"""
    return ranged.repartitionById(len(cuts) + 1, "_range").selectExpr(
        f"{number} AS {name}", *rows.columns
    )
