"""A blocked Bloom filter stored as a table, for testing membership without storing the original values.

All bits for a value fall in a single 64-bit word, and each word is a row. Building the filter is therefore
an aggregation and probing it is a join, so it scales to any number of values.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.operators.skew import skew_join
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse

# These give a false positive rate of about 1 in 2,000.
VALUES_PER_WORD = 2
BITS_SET_PER_VALUE = 7


def get_bloom_filter_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"sketch/{name}", {"word": "bigint", "bits": "bigint"})


def write_bloom_filter(table: Table, df: DataFrame, column: str) -> None:
    """Overwrite the table with a Bloom filter of the column's non-null values. Only hashed bits are stored."""
    non_null_df = df.where(f"{column} IS NOT NULL")
    num_words = max(1, math.ceil(non_null_df.count() / VALUES_PER_WORD))
    bloom_df = non_null_df.groupBy(expr(_word_index_sql(column, num_words))).agg(
        expr(f"bit_or({_bit_mask_sql(column)}) AS bits")
    )
    table.overwrite(bloom_df, notes={"words": num_words})


def probe_bloom_filter(df: DataFrame, column: str, table: Table) -> DataFrame:
    """Return the rows whose value may be in the stored filter. There are no false negatives."""
    probe_df = df.where(f"{column} IS NOT NULL").selectExpr(
        "*", _word_index_sql(column, table.notes()["words"])
    )
    all_bits_set = f"bits & {_bit_mask_sql(column)} = {_bit_mask_sql(column)}"
    return skew_join(
        probe_df,
        table.read(),
        ["word"],
        "left_semi",
        salt_by=df.columns,
        where=all_bits_set,
    ).drop("word")


def _word_index_sql(column: str, num_words: int) -> str:
    return f"pmod(xxhash64({column}), {num_words}) AS word"


def _bit_mask_sql(column: str) -> str:
    """Build SQL for a 64-bit mask whose bit positions come from consecutive 6-bit slices of a second hash."""
    positions = (
        f"int(shiftright(xxhash64({column}, 1), {6 * index}) & 63)"
        for index in range(BITS_SET_PER_VALUE)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"
