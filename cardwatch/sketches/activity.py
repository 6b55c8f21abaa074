"""Approximate card activity metrics. Each task builds bounded-size sketches, and only those are shuffled."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from cardwatch.facts.sequences import IS_REJECT
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse

# 2^14 registers: 16 kB per sketch, and a standard error below 1%.
HLL_PRECISION = 14
# Gives a rank error of about 0.0002.
KLL_SIZE = 20_000
# A frequent-items sketch tracking m items has a count error below this factor times total / m.
FREQUENT_ITEMS_ERROR = 4

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_card_sketches_table(warehouse: Warehouse) -> Table:
    columns = {
        "terminal_city": "string",
        "business_date": "date",
        "n_operations": "bigint",
        "cards": "binary",
    }
    return warehouse.table("sketch/active_cards", columns, "business_date")


def build_card_sketches(operations: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the cards used per city and day."""
    by_city_day = operations.where("terminal_city IS NOT NULL").groupBy(
        "terminal_city", "business_date"
    )
    return by_city_day.agg(
        expr("count(*) AS n_operations"),
        hll_sketch_agg("card_num", HLL_PRECISION).alias("cards"),
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct cards per city using only the daily sketches."""
    cumulative_sketch = (
        "hll_union_agg(cards) OVER (PARTITION BY terminal_city ORDER BY business_date)"
    )
    return sketches.selectExpr(
        "terminal_city",
        "business_date",
        "n_operations",
        "hll_sketch_estimate(cards) AS cards_that_day",
        f"hll_sketch_estimate({cumulative_sketch}) AS cards_so_far",
    )


def estimate_amount_quantiles(
    operations: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per operation type and result.

    The KLL sketches store integer cents rather than doubles, so each estimate is exactly an observed amount.
    """
    ranks = ", ".join(f"{rank}D" for rank in quantiles.values())
    sketch_expr = f"kll_sketch_agg_bigint(bigint(amount * 100), {KLL_SIZE})"
    aggregated = operations.groupBy("oper_type", "oper_result").agg(
        expr("count(*) AS n_operations"),
        expr(f"kll_sketch_get_quantile_bigint({sketch_expr}, array({ranks})) AS cents"),
    )
    quantile_exprs = (
        f"CAST(cents[{index}] * 0.01 AS decimal(18,2)) AS {name}"
        for index, name in enumerate(quantiles)
    )
    return aggregated.selectExpr(
        "oper_type", "oper_result", "n_operations", *quantile_exprs
    )


def find_frequent_reject_terminals(
    operations: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every terminal with at least `min_share` of all rejects, and none with less than half of that.

    The estimation error is below a quarter of `min_share`, so the threshold is set at three quarters of it.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (0.25 * min_share))
    top_k = operations.where(f"{IS_REJECT} AND terminal IS NOT NULL").selectExpr(
        f"approx_top_k(terminal, {math.ceil(2 / min_share)}, {max_items_tracked}) AS frequent",
        "count(*) AS total_rejects",
    )
    heavy_hitters = top_k.selectExpr("inline(frequent)", "total_rejects").where(
        f"count >= {threshold}D * total_rejects"
    )
    return heavy_hitters.selectExpr(
        "item AS terminal", "count AS estimated_rejects", "total_rejects"
    )
