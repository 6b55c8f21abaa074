"""Connected components and shortest distances in undirected graphs.

Edges are rows of (src, dst). Every step is staged in the shared scratch folder to truncate lineage,
so losing an executor recomputes only one step. A node's neighbours are only aggregated, never collected into a list.
"""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct

from cardwatch.operators.skew import (
    get_min_slice_rows,
    get_shuffle_partitions,
    skew_join,
)
from cardwatch.storage.scratch import stage, stage_and_measure

HUB_LEVELS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with a neighbour. The component ID is its minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations.
    """
    oriented_edges = edges.where("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    while True:
        symmetric_edges = _symmetrize_edges(oriented_edges)
        nodes = symmetric_edges.groupBy("src").agg(
            expr("least(src, min(dst)) AS lowest"),
            expr("min(dst) < src AND min(dst) <> max(dst) AS unsettled"),
        )
        nodes, num_unconverged = stage_and_measure(nodes, "count_if(unsettled)")
        if not num_unconverged:
            return nodes.selectExpr("src AS node", "lowest AS component")
        larger_neighbours = skew_join(
            symmetric_edges.where("dst > src"), nodes, ["src"], salt_by=["dst"]
        )
        oriented_edges = stage(
            _small_star(
                stage(larger_neighbours.selectExpr("dst AS src", "lowest AS dst"))
            )
        )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, distance, source) for each `node` in `sources` and every node reachable from them.

    Node IDs are strings. `source` is the source with the fewest hops, with ties broken by minimum ID. Components
    within the size limit are searched in a single task, regardless of depth. Larger ones run a few levels of
    join-based breadth-first search (BFS) and are then split again, since removing a hub leaves mostly small
    components. Any that are still large are searched using path contraction.
    """
    frontier = stage(sources.selectExpr("node", "node AS source").distinct())
    small_components, large_components = _split_by_component_size(edges, frontier)
    results = [
        frontier.selectExpr("node", "0 AS distance", "source"),
        _search_in_tasks(small_components, frontier, 0),
    ]
    visited_levels = []
    should_continue = not large_components.isEmpty()
    while should_continue and len(visited_levels) < HUB_LEVELS:
        visited_levels.append(frontier)
        frontier, should_continue = stage_and_measure(
            _expand_frontier(large_components, frontier, visited_levels[-2:]),
            "count(*) > 0",
        )
        results.append(
            frontier.selectExpr("node", f"{len(visited_levels)} AS distance", "source")
        )
    if should_continue:
        remaining_edges = stage(
            _remove_nodes(
                large_components, reduce(DataFrame.unionByName, visited_levels)
            )
        )
        small_components, large_components = _split_by_component_size(
            remaining_edges, frontier
        )
        results += [
            _search_in_tasks(small_components, frontier, HUB_LEVELS),
            _search_contracted(large_components, frontier, HUB_LEVELS),
        ]
    return reduce(DataFrame.unionByName, results)


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *columns
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum node among them."""
    min_neighbours = oriented_edges.groupBy("src").agg(expr("min(dst) AS lowest"))
    joined_df = skew_join(oriented_edges, min_neighbours, ["src"], salt_by=["dst"])
    return joined_df.selectExpr(
        "if(dst = lowest, src, dst) AS src", "lowest AS dst"
    ).distinct()


def _split_by_component_size(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the components that contain a frontier node into (bucketed edges of small ones, edges of large ones)."""
    spark = edges.sparkSession
    max_component_edges = get_min_slice_rows(edges.sparkSession)
    components = connected_components(edges)
    labelled_edges = skew_join(
        edges, components.withColumnRenamed("node", "src"), ["src"], salt_by=["dst"]
    )
    labelled_edges, num_edges = stage_and_measure(labelled_edges, "count(*)")
    reachable_components = (
        components.join(frontier, "node", "left_semi").select("component").distinct()
    )
    component_sizes = stage(
        labelled_edges.groupBy("component")
        .count()
        .join(reachable_components, "component", "left_semi")
    )
    edges_with_size = skew_join(
        labelled_edges, component_sizes, ["component"], salt_by=["src", "dst"]
    )
    num_buckets = max(get_shuffle_partitions(spark), num_edges // max_component_edges)
    small_components = edges_with_size.where(f"count <= {max_component_edges}")
    return (
        small_components.selectExpr(
            "src", "dst", f"pmod(xxhash64(component), {num_buckets}) AS bucket"
        ),
        stage(
            edges_with_size.where(f"count > {max_component_edges}").select("src", "dst")
        ),
    )


def _search_in_tasks(
    edges: DataFrame, frontier: DataFrame, start_distance: int
) -> DataFrame:
    def run_bfs(bucket_edges: pa.Table) -> pa.Table:
        neighbours, current_level = defaultdict(list), {}
        for src, dst, source in zip(
            *(bucket_edges[name].to_pylist() for name in ("src", "dst", "source"))
        ):
            neighbours[src].append(dst)
            if source is not None:
                current_level[src] = source
        visited, results, distance = set(current_level), [], start_distance
        while current_level:
            candidates = [
                (source, dst)
                for src, source in current_level.items()
                for dst in neighbours[src]
                if dst not in visited
            ]
            current_level = {
                node: source for source, node in sorted(candidates, reverse=True)
            }
            visited.update(current_level)
            distance += 1
            results += [
                {"node": node, "distance": distance, "source": source}
                for node, source in current_level.items()
            ]
        schema = pa.schema(
            {"node": pa.string(), "distance": pa.int32(), "source": pa.string()}
        )
        return pa.Table.from_pylist(results, schema)

    seeded_edges = _symmetrize_edges(edges, "bucket").join(
        frontier.withColumnRenamed("node", "src"), "src", "left"
    )
    return seeded_edges.groupBy("bucket").applyInArrow(
        run_bfs, "node string, distance int, source string"
    )


def _search_contracted(
    edges: DataFrame, frontier: DataFrame, start_distance: int
) -> DataFrame:
    """Compute distances beyond the frontier: first for junctions, one contracted path per step, then for path nodes."""
    arcs = _find_arcs_to_junctions(edges, frontier)

    def propagate_distances(arc_subset: DataFrame, junctions: DataFrame) -> DataFrame:
        joined_df = skew_join(
            arc_subset,
            junctions.withColumnRenamed("node", "junction"),
            ["junction"],
            salt_by=["src"],
        )
        return joined_df.selectExpr(
            "src AS node", "distance + length AS distance", "source", "true AS improved"
        )

    def select_shortest(candidates: DataFrame) -> DataFrame:
        shortest = F.min(struct("distance", "source", "improved")).alias("best")
        return candidates.groupBy("node").agg(shortest).select("node", "best.*")

    distances = frontier.selectExpr(
        "node", f"{start_distance} AS distance", "source", "true AS improved"
    )
    improved = True
    while improved:
        candidates = propagate_distances(
            arcs.where("NOT on_path"), distances.where("improved")
        )
        distances = select_shortest(
            distances.withColumn("improved", lit(False)).union(candidates)
        )
        distances, improved = stage_and_measure(distances, "count_if(improved)")
    result_df = distances.where(f"distance > {start_distance}").union(
        select_shortest(propagate_distances(arcs.where("on_path"), distances))
    )
    return result_df.drop("improved")


def _find_arcs_to_junctions(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """For each edge in each direction, find the first `junction` it leads to and the `length` of that path.

    A node is `on_path` if it has degree 2 and is not in the frontier; all others are junctions. Pointer jumping
    extends each unfinished arc by its successor, so a path of n nodes takes log n iterations.
    """
    symmetric_edges = stage(_symmetrize_edges(edges.where("src <> dst")).distinct())
    degrees = symmetric_edges.groupBy("src").agg(
        count("*").alias("degree"), array(F.min("dst"), F.max("dst")).alias("ends")
    )
    path_nodes = stage(
        degrees.where("degree = 2").join(
            frontier.selectExpr("node AS src"), "src", "left_anti"
        )
    )
    marked_edges = skew_join(
        symmetric_edges,
        path_nodes.selectExpr("src", "true AS on_path"),
        ["src"],
        "left",
        salt_by=["dst"],
    )
    dst_neighbours = path_nodes.selectExpr("src AS dst", "ends")
    edges_with_neighbours = skew_join(
        marked_edges,
        dst_neighbours,
        ["dst"],
        "left",
        salt_by=["src"],
        like=symmetric_edges,
    )
    first_hop_exprs = [
        "dst AS junction",
        "if(ends[0] = src, ends[1], ends[0]) AS next",
        "1 AS length",
    ]
    arcs = edges_with_neighbours.selectExpr(
        "src", "dst", "on_path IS TRUE AS on_path", *first_hop_exprs
    )
    while True:
        arcs, num_unfinished = stage_and_measure(arcs, "count(next)")
        if not num_unfinished:
            return arcs
        successors = arcs.where("on_path").select(
            "src", "dst", struct("junction", "next", "length")
        )
        joined_df = arcs.where("next IS NOT NULL").join(
            successors.toDF("junction", "next", "way"), ["junction", "next"]
        )
        extended_arcs = joined_df.selectExpr(
            "src", "dst", "on_path", "way.junction", "way.next", "length + way.length"
        )
        arcs = arcs.where("next IS NULL").union(extended_arcs)


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, last_levels: list[DataFrame]
) -> DataFrame:
    """Return the frontier's unvisited neighbours. Visited neighbours can only be in the last two BFS levels."""
    candidates = skew_join(
        _symmetrize_edges(edges),
        frontier.withColumnRenamed("node", "src"),
        ["src"],
        salt_by=["dst"],
    )
    neighbours = candidates.groupBy(col("dst").alias("node")).agg(
        expr("min(source) AS source")
    )
    return neighbours.join(
        reduce(DataFrame.unionByName, last_levels), "node", "left_anti"
    )


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    remaining_edges = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        removed_nodes = nodes.selectExpr(f"node AS {endpoint}")
        remaining_edges = skew_join(
            remaining_edges,
            removed_nodes,
            [endpoint],
            "left_anti",
            salt_by=[other_endpoint],
            like=edges,
        )
    return remaining_edges
