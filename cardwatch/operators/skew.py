"""Hot key detection and salted joins for skewed data.

Hot keys are detected by sampling. The sample affects only how work is partitioned, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from cardwatch.session import run_concurrently

SLICE_ROWS_SETTING = "spark.cardwatch.minRowsPerSlice"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 11
BYTES_PER_ROW = 32


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for stored data and is pessimistic after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, identified by hash, with the number of slices each needs."""

    key_hash: str
    slices: Mapping[int, int]
    rows_per_slice: int

    def contains(self) -> str:
        """Build a SQL predicate that matches rows with a hot key."""
        return self._among(self.slices)

    def salt_count(self) -> str:
        """Build a SQL expression for each key's salt count: a power of two for hot keys, otherwise 1."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, num_slices in self.slices.items():
            hashes_by_salt_count[1 << (num_slices - 1).bit_length()].append(key_hash)
        when_clauses = " ".join(
            f"WHEN {self._among(hashes)} THEN {count}"
            for count, hashes in hashes_by_salt_count.items()
        )
        return f"CASE {when_clauses} ELSE 1 END"

    def _among(self, hashes) -> str:
        return f"{self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"


# Hot keys already detected by `process_hot_keys_separately`, indexed by its hot-key DataFrame and then by key columns.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys]] = (
    WeakKeyDictionary()
)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that would overload a task, or None. Costs one scan of the key columns.

    At most two keys per shuffle partition are returned. Any key beyond that cap has less than half
    the rows of an average partition, so it does not need splitting.
    """
    if cached := _hot_keys_cache.get(df, {}).get(tuple(keys)):
        return cached
    min_slice_rows = get_min_slice_rows(df.sparkSession)
    if estimate_size_bytes(df) <= min_slice_rows * BYTES_PER_ROW:
        return None
    max_slices = 2 * get_shuffle_partitions(df.sparkSession)
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / min_slice_rows)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS string)' for key in keys)})"
    counts_df = (
        df.selectExpr(*keys)
        .sample(sample_fraction, SAMPLE_SEED)
        .groupBy(expr(key_hash))
        .count()
    )
    top_counts = (
        counts_df.where(f"count > {min_slice_rows * sample_fraction}")
        .orderBy(desc("count"))
        .limit(max_slices)
        .collect()
    )
    estimated_counts = {key: count / sample_fraction for key, count in top_counts}
    rows_per_slice = max(
        min_slice_rows, math.ceil(sum(estimated_counts.values()) / max_slices)
    )
    slice_counts = {
        key: math.ceil(count / rows_per_slice)
        for key, count in estimated_counts.items()
        if count > rows_per_slice
    }
    return HotKeys(key_hash, slice_counts, rows_per_slice) if slice_counts else None


def process_hot_keys_separately(
    df: DataFrame, keys: Sequence[str], job: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Run `job` separately for non-hot and hot keys and union the results. It must process each key independently.

    Salts and slices differ between steps, so every step that splits a key reshuffles its rows. Processed separately,
    non-hot keys keep the partitioning of their first shuffle. `job` receives a key predicate and a DataFrame to sample
    instead of the materialized `df` (empty for non-hot keys). Steps that use the same keys do not need to resample.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return job("true", df.limit(0))
    hot_df = df.where(hot_keys.contains())
    _hot_keys_cache[hot_df] = {tuple(keys): hot_keys}
    sample_sources = {
        f"NOT {hot_keys.contains()}": df.limit(0),
        hot_keys.contains(): hot_df,
    }
    non_hot_result, hot_result = run_concurrently(
        df.sparkSession,
        *(partial(job, *job_args) for job_args in sample_sources.items()),
    )
    return non_hot_result.unionByName(hot_result)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    where: str = "true",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with few rows per key. Supports inner, left, left_semi and left_anti.

    A lookup within the broadcast threshold is broadcast. Otherwise both sides are shuffled: rows with
    hot keys are salted by a hash of `salt_by`, which is deterministic across task retries, and only those
    keys' lookup rows are replicated for each salt.

    `where` is an additional join condition. `like` is a cheap DataFrame with a similar key distribution,
    sampled instead of `df` when that is expensive to compute twice.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif hot_keys := find_hot_keys(df if like is None else like, keys):
        df = _add_salt(df, hot_keys.salt_count(), salt_by)
        lookup_df = _replicate_per_salt(lookup_df, hot_keys.salt_count())
        join_conditions.append("_salt = _lookup_salt")
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(" AND ".join([*join_conditions, f"({where})"])),
        how,
    )
    return joined_df.drop(*key_aliases.values(), "_salt", "_lookup_salt")


@contextmanager
def repeated_join(
    df: DataFrame, key: str, *, salt_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same materialized DataFrame to successive lookups, like an inner `skew_join`.

    The first time a lookup is too large to broadcast, `df` is sampled, salted, partitioned, sorted and
    persisted until the context exits. After that, only the lookups are shuffled.
    """

    @cache
    def partition_and_persist() -> tuple[DataFrame, str]:
        hot_keys = find_hot_keys(df, [key])
        salt_count_expr = hot_keys.salt_count() if hot_keys else "1"
        partitioned_df = _add_salt(df, salt_count_expr, salt_by).repartition(
            get_shuffle_partitions(df.sparkSession), key, "_salt"
        )
        persisted_df = partitioned_df.sortWithinPartitions(key, "_salt").persist()
        cleanup.callback(persisted_df.unpersist)
        return persisted_df, salt_count_expr

    def join(lookup_df: DataFrame) -> DataFrame:
        if fits_broadcast(lookup_df):
            return df.join(broadcast(lookup_df), key)
        persisted_df, salt_count_expr = partition_and_persist()
        replicated_df = _replicate_per_salt(
            lookup_df, salt_count_expr
        ).withColumnRenamed("_lookup_salt", "_salt")
        return persisted_df.join(replicated_df, [key, "_salt"]).drop("_salt")

    with ExitStack() as cleanup:
        yield join


def _add_salt(df: DataFrame, salt_count_expr: str, salt_by: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        f"CAST(pmod(xxhash64({', '.join(salt_by)}), {salt_count_expr}) AS int) AS _salt",
    )


def _replicate_per_salt(lookup_df: DataFrame, salt_count_expr: str) -> DataFrame:
    return lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _lookup_salt"
    )
