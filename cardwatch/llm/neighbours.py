"""Approximate nearest neighbour search by inner product, using a distributed kd-tree over stable projections.

The top of the tree is fitted on a bounded sample and assigns every vector to a shard; each task builds the subtree
for its own shard. A query first searches its home shard. The resulting score threshold determines a radius in the
projected space, and only the other shards within that radius are then searched.

Pruning depends on the data: nearly all of the search is skipped when neighbours are much closer than other vectors,
and about half when the vectors have no structure.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cardwatch.llm.arrays import (
    flatten,
    list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    run_offsets,
)
from cardwatch.llm.corpus import deduplicate_by_id
from cardwatch.llm.kdtree import KdTree
from cardwatch.llm.projection_search import Shard, ProjectionSpace
from cardwatch.operators.skew import get_shuffle_partitions
from cardwatch.session import run_concurrently
from cardwatch.storage.scratch import stage

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
SQUARED_NORM = "aggregate(embedding, 0D, (total, x) -> total + x * x)"
QUERY_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    `confidence` is the minimum probability of finding each true neighbour, and so a lower bound on expected recall.
    There is about one shard per shuffle partition, subject to `min_shard_rows` and `max_shard_bytes`; fewer shards
    mean less query replication. `sample_rows` caps the sample used to fit the top of the tree.
    """

    projections: int = 16
    confidence: float = 0.95
    min_shard_rows: int = 8192
    max_shard_bytes: int = 32 << 20
    sample_rows: int = 100_000
    seed: int = 1


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k`, scored by exact inner product.

    Both inputs have (vec_id, embedding); other columns are ignored. A query never matches its own id, ties go to
    the smaller id, and all candidates are returned if there are at most `k`. Vectors that are null, empty, zero or
    have a null or non-finite component are dropped, and shorter vectors are zero-padded. Null and duplicate ids
    are handled by `deduplicate_by_id`. The result is empty if either input is empty.
    """
    spark = candidates.sparkSession
    queries, points = run_concurrently(
        spark, lambda: _clean_vectors(queries), lambda: _clean_vectors(candidates)
    )
    all_vectors = points.selectExpr(
        "embedding", f"{SQUARED_NORM} AS squared_norm"
    ).unionByName(queries, True)
    summary = all_vectors.selectExpr(
        "count(squared_norm)", "max(size(embedding))", "sqrt(max(squared_norm))"
    )
    num_points, dimension, max_norm = summary.first()
    if not num_points:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    space = ProjectionSpace.draw(
        dimension, max_norm, settings.projections, settings.confidence, settings.seed
    )
    layout = _Layout.fit(points, num_points, space, settings)

    points = stage(layout.to_own_shard(points))
    sharded_queries = layout.to_own_shard(queries, as_queries=True)
    home_matches = stage(
        _search_shards(
            points, sharded_queries.withColumn("floor", lit(-math.inf)), layout, k
        )
    )
    thresholds = (
        home_matches.groupBy("query_id")
        .agg(F.min("score"), count("*"))
        .toDF("vec_id", "floor", "n")
    )
    bounded_queries = sharded_queries.join(
        thresholds.where(f"n = {k}").drop("n"), "vec_id", "left"
    ).fillna({"floor": -math.inf})
    matches = home_matches.union(
        _search_shards(points, layout.to_other_shards(bounded_queries), layout, k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _Layout:
    """Maps vectors to shards. Oversized top-tree leaves, e.g. from duplicate vectors, are salted across shards."""

    space: ProjectionSpace
    top: KdTree
    first_shards: np.ndarray

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        num_points: int,
        space: ProjectionSpace,
        settings: SearchSettings,
    ) -> "_Layout":
        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            projected = space.project_points(_to_matrix(embeddings, space))
            return list_array(
                projected.ravel(), np.arange(len(projected) + 1) * settings.projections
            )

        id_hash = pmod(xxhash64("vec_id", lit(settings.seed)), lit(num_points))
        sample = points.where(id_hash < settings.sample_rows).select(
            "vec_id", project("embedding").alias("projected")
        )
        projected = flatten(
            sample.orderBy("vec_id").limit(settings.sample_rows).toArrow()["projected"]
        )[0]
        target_rows = max(
            settings.min_shard_rows,
            num_points // get_shuffle_partitions(points.sparkSession),
        )
        rows_per_shard = min(
            target_rows,
            math.ceil(settings.max_shard_bytes / space.directions[:, 0].nbytes),
        )
        depth = ((num_points - 1) // rows_per_shard).bit_length()
        top_tree = KdTree.build(projected.reshape(-1, settings.projections), depth)
        leaf_layout = cls(
            space, top_tree._replace(leaves=[]), np.arange(len(top_tree.leaves) + 1)
        )
        shards_per_leaf = np.ones(len(top_tree.leaves), np.int64)
        for leaf, size in (
            leaf_layout.to_own_shard(points).groupBy("shard").count().collect()
        ):
            shards_per_leaf[leaf] = math.ceil(size / rows_per_shard)
        return cls(space, leaf_layout.top, lengths_to_offsets(shards_per_leaf))

    def to_own_shard(self, vectors: DataFrame, as_queries: bool = False) -> DataFrame:
        project = (
            self.space.project_queries if as_queries else self.space.project_points
        )

        @arrow_udf("int")
        def assign_shard(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            leaves = self.top.leaf_of(project(_to_matrix(embeddings, self.space)))
            salts = (
                splitmix64(ids.to_numpy()).view(np.int64)
                % np.diff(self.first_shards)[leaves]
            )
            return pa.array(self.first_shards[leaves] + salts, pa.int32())

        return vectors.withColumn("shard", assign_shard("vec_id", "embedding"))

    def to_other_shards(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every shard within the stopping radius for its `floor`, except its home shard."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _to_matrix(batch["embedding"], self.space)
                home_shards = batch["shard"].to_numpy()
                radii = self.space.stopping_radii(vectors, batch["floor"].to_numpy())
                for leaf, query_indices in self.top.leaves_within(
                    self.space.project_queries(vectors), radii
                ):
                    for shard in range(*self.first_shards[leaf : leaf + 2]):
                        routed = batch.drop_columns("shard").take(
                            query_indices[home_shards[query_indices] != shard]
                        )
                        yield routed.append_column(
                            "shard", pa.array(np.full(len(routed), shard, np.int32))
                        )

        queries = queries.select("vec_id", "embedding", "floor", "shard")
        return queries.mapInArrow(
            route_queries,
            "vec_id bigint, embedding array<double>, floor double, shard int",
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(vectors, VECTOR_SCHEMA).where(
        f"nullif({SQUARED_NORM}, 0) < double('inf')"
    )


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, space: ProjectionSpace
) -> np.ndarray:
    values, offsets = flatten(embeddings)
    matrix = np.zeros((len(embeddings), len(space.directions) - 1))
    matrix[
        row_numbers(offsets),
        concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets)),
    ] = values
    return matrix


def _search_shards(
    points: DataFrame, queries: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Return each shard's top matches for the queries routed to it.

    A task holds one shard in memory at a time and streams that shard's queries.
    """
    space = layout.space

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Yield (key, block) pairs, where the key is `2 * shard` for points and `2 * shard + 1` for queries."""
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + batch["floor"].is_valid().to_numpy(
                zero_copy_only=False
            )
            for start, stop in pairwise(
                np.union1d(
                    run_offsets(keys), np.arange(0, len(keys), QUERY_BLOCK_SIZE)
                ).tolist()
            ):
                yield keys[start], batch[start:stop]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, query_key = None, None
        for key, blocks in groupby(iter_blocks(batches), lambda item: item[0]):
            if key % 2 == 0:
                shard_points = pa.Table.from_batches(
                    [point_block for _, point_block in blocks]
                ).sort_by("vec_id")
                shard = Shard(
                    space,
                    shard_points["vec_id"].to_numpy(),
                    _to_matrix(shard_points["embedding"], space),
                    k,
                )
                query_key = key + 1
            elif key == query_key:
                for _, block in blocks:
                    ids = block["vec_id"].to_numpy()
                    top_k = shard.search(
                        ids,
                        _to_matrix(block["embedding"], space),
                        block["floor"].to_numpy(),
                    )
                    yield pa.record_batch(
                        {
                            "query_id": ids[top_k.queries],
                            "vec_id": top_k.ids,
                            "score": top_k.scores,
                        }
                    )

    num_partitions = min(
        int(layout.first_shards[-1]), get_shuffle_partitions(points.sparkSession)
    )
    partitioned = points.unionByName(queries, allowMissingColumns=True).repartitionById(
        num_partitions, "shard"
    )
    ordered = partitioned.sortWithinPartitions("shard", col("floor").isNotNull())
    return ordered.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score double"
    )
