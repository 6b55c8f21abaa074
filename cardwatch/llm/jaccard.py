"""An exact n-gram Jaccard self-join that clusters near-duplicate documents without materialising pairs.

1. Documents with identical shingle sets form an equivalence class. Only the member with the lowest doc_id is joined.
2. Shingles are counted across the corpus and ordered from rare to common. Most documents have too many unique
   shingles to match any other document, and are pruned here.
3. A shingle's leader is the lowest doc_id that contains it, and each set is routed to the leaders of its prefix.
   Near-duplicates share the same few leaders, so a set is replicated a few times rather than once per shingle.
4. Each leader's sets are joined by `set_skipping`. Large groups are first split into blocks, with one task per block
   pair. Tasks return link counts and a spanning forest whose connected components are the clusters.

Shingles are compared by hashes of at least 48 bits. Counting links is quadratic in the number of distinct texts
that are all near-duplicates of one another, but that work is distributed across tasks of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from cardwatch.llm.arrays import (
    iter_chunks,
    find_sorted_indices,
    flatten,
    list_array,
    splitmix64,
    lengths_to_offsets,
    row_numbers,
    run_offsets,
    select_rows,
)
from cardwatch.llm.corpus import TEXT_SCHEMA, deduplicate_by_id
from cardwatch.llm.packets import PACKET_SCHEMA, Route, group_by_bucket, unpack
from cardwatch.llm.set_skipping import TokenSets, min_similar_size, find_similar_sets
from cardwatch.llm.shingles import build_shingle_sets
from cardwatch.operators.graph import connected_components
from cardwatch.operators.skew import get_shuffle_partitions, skew_join
from cardwatch.session import run_concurrently
from cardwatch.storage.scratch import stage, stage_and_measure

# These settings control how the work is partitioned and never affect the result.
BUCKET_SHINGLES = 1_500_000
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 1024
SMALL_GROUP_SIZE = 128
REPEATS_IN_CHUNK = 4
COMMON_SHINGLE_THRESHOLD = 64
MAX_COMMON_SHINGLES = 1 << 18

SHINGLE_MASK = (1 << 48) - 1

# A token encodes a shingle's global sort order: frequency class, then bucket, then index within the bucket.
CLASS_SHIFT = 56
BUCKET_SHIFT = 28
COMMON_CLASS = 127


def near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, n_links) for every document.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity greater than or equal
    to `percent`. `component_id` is the lowest doc_id in the connected component.

    Texts that are null or contain no words have no links, and long texts are not truncated. Null and duplicate ids
    are handled by `deduplicate_by_id`. Extra columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    spark = documents.sparkSession
    texts_df = deduplicate_by_id(documents, TEXT_SCHEMA)
    profiles_df, n_shingles = stage_and_measure(
        _build_shingle_profiles(texts_df, width), "nvl(sum(n_shingles), 0)"
    )
    classes_df, common_shingles = run_concurrently(
        spark,
        lambda: stage(_group_identical_sets(profiles_df)),
        lambda: _find_common_shingles(profiles_df),
    )
    n_partitions = get_shuffle_partitions(spark)
    route = Route.to(
        n_partitions * (1 + n_shingles // (n_partitions * BUCKET_SHINGLES))
    )
    sets_df = stage(
        _build_candidate_sets(
            _find_shared_tokens(texts_df, width, common_shingles, route),
            classes_df,
            percent,
            route,
        )
    )
    links_df = stage(_join_blocks(_assign_block_pairs(sets_df, block_sets), percent))

    components_df = connected_components(
        links_df.selectExpr("class_id AS src", "root AS dst")
    )
    degrees_df = links_df.groupBy(col("class_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_df = components_df.join(degrees_df, "node").withColumnRenamed(
        "node", "class_id"
    )
    clusters_df = classes_df.join(linked_df, "class_id", "left").selectExpr(
        "digest",
        "nvl(component, class_id) AS component_id",
        "copies - 1 + nvl(n_links, 0) AS n_links",
    )
    members_df = skew_join(
        profiles_df,
        stage(clusters_df.where("n_links > 0")),
        ["digest"],
        "left",
        salt_by=["doc_id"],
    )
    return members_df.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )


def _build_shingle_profiles(texts_df: DataFrame, width: int) -> DataFrame:
    """Compute the size and digest of each document's shingle set, plus partial counts of repeated shingles.

    A shingle found in at least REPEATS_IN_CHUNK documents of a chunk is reported on the first of those documents.
    """

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                shingles, offsets = build_shingle_sets(chunk, width)
                digests = [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ]
                order = np.argsort(shingles)
                runs = run_offsets(shingles[order])
                doc_counts = np.zeros(len(shingles), np.int64)
                is_repeated = np.diff(runs) >= REPEATS_IN_CHUNK
                indices, bounds = select_rows(runs, np.flatnonzero(is_repeated))
                doc_counts[np.minimum.reduceat(order[indices], bounds[:-1])] = np.diff(
                    bounds
                )
                first_indices = np.flatnonzero(doc_counts)
                repeated = pa.StructArray.from_arrays(
                    [shingles[first_indices], doc_counts[first_indices]],
                    ["shingle", "sightings"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "id_hash": _hash_ids(batch["doc_id"][rows].to_numpy()),
                        "n_shingles": np.diff(offsets),
                        "digest": pa.array(digests, pa.binary()),
                        "repeated": list_array(
                            repeated, np.searchsorted(first_indices, offsets)
                        ),
                    }
                )

    repeated_type = "array<struct<shingle bigint, sightings bigint>>"
    schema = f"doc_id bigint, id_hash bigint, n_shingles bigint, digest binary, repeated {repeated_type}"
    return texts_df.mapInArrow(build_profiles, schema)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (splitmix64(ids) >> 1).view(np.int64)


def _group_identical_sets(profiles_df: DataFrame) -> DataFrame:
    by_digest = profiles_df.where("n_shingles > 0").groupBy("digest", "n_shingles")
    agg_exprs = [
        "min(doc_id) AS class_id",
        "min_by(id_hash, doc_id) AS id_hash",
        "count(*) AS copies",
    ]
    return by_digest.agg(*map(expr, agg_exprs))


def _find_common_shingles(
    profiles_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingles frequent enough to cause skew, in ascending order, with their tokens and leaders.

    Each accounts for more than 1 / MAX_COMMON_SHINGLES of the counted occurrences, so fewer than
    MAX_COMMON_SHINGLES are returned.
    """
    shingle_counts = profiles_df.select("doc_id", inline("repeated")).groupBy("shingle")
    shingle_counts = shingle_counts.agg(
        F.sum("sightings").alias("n"), F.min("doc_id").alias("leader")
    ).where(f"n >= {COMMON_SHINGLE_THRESHOLD}")
    shingle_counts, total_count = stage_and_measure(shingle_counts, "nvl(sum(n), 0)")
    table = (
        shingle_counts.where(f"n > {total_count // MAX_COMMON_SHINGLES}")
        .toArrow()
        .sort_by("shingle")
    )
    tokens = COMMON_CLASS << CLASS_SHIFT | np.argsort(
        np.argsort(table["n"].to_numpy(), kind="stable")
    )
    return table["shingle"].to_numpy(), tokens, table["leader"].to_numpy()


def _find_shared_tokens(
    texts_df: DataFrame,
    width: int,
    common_shingles: tuple[np.ndarray, ...],
    route: Route,
) -> DataFrame:
    """Return packets of (doc_id, token, leader) for shingles found in multiple documents, bucketed by document.

    Occurrences are shuffled by shingle for counting. Common shingles need no counting, so they are distributed by
    doc_id to avoid skew. Each is encoded as a negative number: the bitwise complement of its `common_shingles` index.
    """
    common_broadcast = texts_df.sparkSession.sparkContext.broadcast(common_shingles)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                shingles, offsets = build_shingle_sets(chunk, width)
                doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), np.diff(offsets))
                common_indices = find_sorted_indices(
                    common_broadcast.value[0], shingles
                )
                partition_keys = _hash_ids(
                    np.where(common_indices < 0, shingles, doc_ids)
                )
                yield route.send(
                    partition_keys,
                    doc_ids,
                    np.where(
                        common_indices < 0, shingles & SHINGLE_MASK, ~common_indices
                    ),
                )

    def assign_tokens(key: tuple[pa.Scalar], packets: pa.Table) -> pa.Table:
        _, common_tokens, common_leaders = common_broadcast.value
        doc_ids, shingles = unpack(packets, 2)
        order = np.argsort(shingles)
        runs = run_offsets(shingles[order])
        distinct = shingles[order[runs[:-1]]]
        shared_runs = np.flatnonzero((np.diff(runs) > 1) | (distinct < 0))
        indices, bounds = select_rows(runs, shared_runs)
        doc_ids = doc_ids[order[indices]]
        counts = np.diff(bounds)
        common_indices = ~distinct[distinct < 0]
        tokens = (
            np.log2(counts).astype(np.int64) << CLASS_SHIFT
            | key[0].as_py() << BUCKET_SHIFT
        )
        tokens |= np.arange(len(shared_runs))
        leaders = np.minimum.reduceat(doc_ids, bounds[:-1])
        tokens[: len(common_indices)] = common_tokens[common_indices]
        leaders[: len(common_indices)] = common_leaders[common_indices]
        doc_order = np.argsort(doc_ids, kind="stable")
        doc_ids = doc_ids[doc_order]
        token_indices = row_numbers(bounds)[doc_order]
        return pa.table(
            route.send(
                _hash_ids(doc_ids),
                doc_ids,
                tokens[token_indices],
                leaders[token_indices],
            )
        )

    return route.deliver(
        texts_df.mapInArrow(partition_shingles, PACKET_SCHEMA), width=2
    ).applyInArrow(assign_tokens, PACKET_SCHEMA)


def _build_candidate_sets(
    shared_tokens_df: DataFrame, classes_df: DataFrame, percent: int, route: Route
) -> DataFrame:
    """Return the classes with enough shared tokens to match, with those tokens sorted and each prefix token's leader."""

    def build_sets(packets: pa.Table, classes: pa.Table) -> pa.Table:
        classes = classes.sort_by("class_id")
        doc_ids, tokens, leaders = unpack(packets, 3)
        class_indices = find_sorted_indices(classes["class_id"].to_numpy(), doc_ids)
        sizes = classes["n_shingles"].to_numpy()
        counts = np.bincount(class_indices[class_indices >= 0], minlength=len(sizes))
        is_candidate = counts >= min_similar_size(sizes, percent)
        indices = np.flatnonzero(np.append(is_candidate, False)[class_indices])
        indices = indices[np.lexsort((tokens[indices], class_indices[indices]))]
        sets = TokenSets(
            tokens[indices],
            lengths_to_offsets(counts[is_candidate]),
            sizes[is_candidate],
        )
        in_prefix = sets.in_prefix(percent)
        return (
            classes.filter(is_candidate)
            .select(["class_id", "n_shingles", "copies"])
            .append_column("tokens", list_array(sets.tokens, sets.offsets))
            .append_column(
                "leaders",
                list_array(
                    leaders[indices][in_prefix],
                    lengths_to_offsets(in_prefix)[sets.offsets],
                ),
            )
        )

    bucketed_df = classes_df.selectExpr(
        f"int(id_hash % {route.buckets}) AS bucket", "class_id", "n_shingles", "copies"
    )
    schema = "class_id bigint, n_shingles bigint, copies bigint, tokens array<bigint>, leaders array<bigint>"
    return (
        route.deliver(shared_tokens_df, width=3)
        .cogroup(group_by_bucket(bucketed_df))
        .applyInArrow(build_sets, schema)
    )


def _assign_block_pairs(sets_df: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set once per leader and per block in that leader's group. Most groups have a single block.

    A group is split until its blocks fit in a task, and further if that would use otherwise idle partitions.
    """
    n_partitions = get_shuffle_partitions(sets_df.sparkSession)
    blocks_for_size = f"count(*) / {block_sets}, sum(n_shingles) / {BLOCK_SHINGLES}"
    blocks_for_parallelism = (
        f"least(count(*) / {SMALL_GROUP_SIZE}, sqrt(2 * {n_partitions}))"
    )
    exploded_df = sets_df.selectExpr("*", "explode(array_distinct(leaders)) AS leader")
    block_counts_df = exploded_df.groupBy("leader").agg(
        expr(
            f"int(ceil(greatest({blocks_for_size}, {blocks_for_parallelism}))) AS blocks"
        )
    )
    return (
        skew_join(
            exploded_df,
            stage(block_counts_df.where("blocks > 1")),
            ["leader"],
            "left",
            salt_by=["class_id"],
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "int(pmod(xxhash64(class_id), blocks)) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *sets_df.columns,
            "leader",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .selectExpr(
            "*",
            f"int(pmod(hash(leader) + high * (high + 1L) DIV 2 + low, {n_partitions})) AS bucket",
        )
    )


def _join_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Run the similarity join on each block pair, returning (class_id, n_links, root) per pair and matched class.

    `n_links` counts the matching documents within the block pair, and `root` is the class's spanning tree root.
    """

    def join_block_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, leader, low, high = (scalar.as_py() for scalar in key)
        table = table.sort_by("class_id")
        ids, copies, block = (
            table[name].to_numpy() for name in ("class_id", "copies", "block")
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        if len(ids) > 1:
            sets = TokenSets(*flatten(table["tokens"]), table["n_shingles"].to_numpy())
            leader_tokens = sets.tokens[sets.in_prefix(percent)][
                flatten(table["leaders"])[0] == leader
            ]
            for probe, matches in find_similar_sets(
                sets, block == low, block == high, leader_tokens, percent
            ):
                link_counts[probe] += copies[matches].sum()
                link_counts[matches] += copies[probe]
                is_merged = np.zeros(len(ids), bool)
                is_merged[roots[matches]] = is_merged[roots[probe]] = True
                roots[is_merged[roots]] = is_merged.argmax()
        return pa.table(
            {"class_id": ids, "n_links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)

    block_pairs = group_by_bucket(blocks, "leader", "low", "high")
    return block_pairs.applyInArrow(
        join_block_pair, "class_id bigint, n_links bigint, root bigint"
    )
