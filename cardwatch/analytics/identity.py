"""Identity graph linking clients through any passport or phone they have ever shared.

Passports and phones are modeled as nodes alongside clients, so a phone shared by a million clients
produces a million edges rather than one edge per pair of clients.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.text import empty_as_null
from cardwatch.operators.graph import connected_components, find_nearest_sources
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage

# Node ids are prefixed with their type. Clients sort first, so a component is labeled with its smallest client id.
CLIENT_NODE = f"'c' || {empty_as_null('client_id')}"
PASSPORT_NODE = f"'p' || {empty_as_null('passport_num')}"
PHONE_NODE = f"'t' || {empty_as_null('phone')}"


def find_identity_rings(clients: DataFrame) -> DataFrame:
    """Label each client in the raw snapshots with its connected component's smallest client id and client count."""
    edges = _build_identity_edges(clients)
    components = connected_components(_filter_shared_edges(edges)).where(
        "node LIKE 'c%'"
    )
    ring_sizes = components.groupBy("component").agg(expr("count(*) AS ring_size"))
    ring_members = skew_join(components, ring_sizes, ["component"], salt_by=["node"])
    all_clients = (
        edges.selectExpr("src AS node").distinct().join(ring_members, "node", "left")
    )
    return all_clients.selectExpr(
        "substr(node, 2) AS client_id",
        "substr(nvl(component, node), 2) AS ring_id",
        "nvl(ring_size, 1) AS ring_size",
    )


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each reachable client's shortest distance, in hops, to a client who ever held a blacklisted passport."""
    edges = _build_identity_edges(clients)
    blacklisted_passports = blacklist.selectExpr(f"{PASSPORT_NODE} AS dst").distinct()
    source_nodes = skew_join(
        edges, blacklisted_passports, ["dst"], "left_semi", salt_by=["src"]
    ).selectExpr("src AS node")
    distances = find_nearest_sources(_filter_shared_edges(edges), source_nodes).where(
        "node LIKE 'c%'"
    )
    return distances.selectExpr(
        "substr(node, 2) AS client_id",
        "int(distance / 2) AS distance",
        "substr(source, 2) AS nearest_client_id",
    )


def _build_identity_edges(clients: DataFrame) -> DataFrame:
    """Build distinct edges from clients (`src`) to passports and phones (`dst`, null if the value is missing)."""
    edges = clients.selectExpr(
        f"{CLIENT_NODE} AS src", f"explode(array({PASSPORT_NODE}, {PHONE_NODE})) AS dst"
    )
    return stage(edges.where("src IS NOT NULL").distinct())


def _filter_shared_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges to identifiers shared by several clients, which prunes most clients before graph traversal."""
    shared_identifiers = edges.groupBy("dst").count().where("count > 1").select("dst")
    return stage(
        skew_join(edges, shared_identifiers, ["dst"], "left_semi", salt_by=["src"])
    )
