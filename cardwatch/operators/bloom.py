"""Bloom filter operators for looking up a batch's keys in a much larger table without shuffling that table."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwatch.operators.skew import fits_broadcast
from cardwatch.storage.scratch import stage

# Each key sets one bit in every word of its block. These values give a false positive rate of about 1 in 5,000.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24

# About 100 MB, enough for 25 million keys.
BLOCKS_PER_PASS = 1 << 20


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, blocks_per_pass: int = BLOCKS_PER_PASS
) -> DataFrame:
    """Prefilter materialized `rows` on the columns of `keys`, keeping all matches and a few false positives.

    `rows` is never shuffled. The Bloom filter is broadcast at most `blocks_per_pass` blocks at a time, so a larger
    filter requires additional scans. If `keys` fits within the broadcast threshold, `rows` is returned unfiltered,
    since a broadcast join needs no shuffle anyway.
    """
    if fits_broadcast(keys):
        return rows
    key = ", ".join(keys.columns)
    num_blocks = max(1, math.ceil(keys.count() / KEYS_PER_BLOCK))
    bit_positions = (
        f"int(shiftright(_bits, {6 * word}) & 63)" for word in range(WORDS_PER_BLOCK)
    )
    bit_masks = {
        f"_word_{word}": f"shiftleft(1L, {position})"
        for word, position in enumerate(bit_positions)
    }
    agg_exprs = [expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()]
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
    )

    def with_hashes(df: DataFrame) -> DataFrame:
        # Any filter on `_block`, even the join's implicit null check, would recompute the key and its hash.
        hash_exprs = (
            f"coalesce(pmod(_hash, {num_blocks}), 0) AS _block",
            "xxhash64(_hash) AS _bits",
        )
        return df.selectExpr("*", f"xxhash64({key}) AS _hash").selectExpr(
            "*", *hash_exprs
        )

    def probe_block_range(first_block: int) -> DataFrame:
        in_range = (
            f"_block BETWEEN {first_block} AND {first_block + blocks_per_pass - 1}"
        )
        bloom = (
            with_hashes(keys)
            .where(in_range if num_blocks > blocks_per_pass else "true")
            .groupBy("_block")
            .agg(*agg_exprs)
        )
        joined = with_hashes(rows).join(broadcast(bloom), "_block")
        return stage(joined.where(all_bits_set).select(*rows.columns))

    return reduce(
        DataFrame.union, map(probe_block_range, range(0, num_blocks, blocks_per_pass))
    )


def filter_likely_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` by `keys` for callers that tolerate a few false positives and so need no follow-up join.

    Uses a broadcast semi join if `keys` is small enough, and `apply_bloom_filter` otherwise.
    """
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else apply_bloom_filter(rows, keys)
    )


def bloom_semi_join(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return exactly those materialized `rows` whose unique `key` appears in `batch`.

    Shuffle volume scales only with the batch size.
    """
    keys = batch.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    return apply_bloom_filter(rows, keys).join(keys.distinct(), key, "left_semi")
