"""Iterative graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, so losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize_counted


def build_star_edges(df: DataFrame, node_col: str, key_cols: list[str]) -> DataFrame:
    """Build edges ``(a, b)`` from each node sharing a key to that key's smallest node, avoiding all-pairs edges."""
    node_bounds = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_largest")
    )
    shared_keys = node_bounds.where("b <> _largest").drop("_largest")
    return lookup_join(df, shared_keys, key_cols, "inner").selectExpr(
        f"{node_col} AS a", "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another. A component's ID is any one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the lowest-hash
    node among itself and its neighbours, using a new seed. Only edges between the contracted nodes carry over.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    contractions: list[DataFrame] = []
    while edge_count:
        representatives = materialize_if_expensive(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, representatives.toDF(endpoint, "_leader"), [endpoint], "inner"
            ).drop(endpoint)
            edges = edges.withColumnRenamed("_leader", endpoint)
        edges, edge_count = materialize_counted(_normalize_edges(edges))

    components = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS node", "b AS component")
    )
    for representatives in reversed(contractions):
        merged = lookup_join(
            representatives, components.toDF("component", "_merged_into"), ["component"]
        )
        components = materialize_if_expensive(
            merged.selectExpr("node", "coalesce(_merged_into, component) AS component")
        )
    return components


def find_roots(edges: DataFrame) -> DataFrame:
    """Traverse ``(node, parent)`` edges, one per node, to the root: the first ancestor with no row of its own.

    Returns ``(node, root, depth)``, with a null root and depth for nodes that lead into a cycle. Pointer jumping
    doubles the distance covered in each iteration. If an iteration resolves no node, only cyclic paths remain.
    """
    unresolved = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS ended"
    )
    resolved: list[DataFrame] = []
    previous_count, unresolved_count = None, -1
    while unresolved_count not in (0, previous_count):
        ancestors = union_all([unresolved, *resolved]).toDF(
            "root", "next_root", "next_depth", "next_ended"
        )
        updated = lookup_join(unresolved, ancestors, ["root"]).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_ended, true) AS ended",
        )
        previous_count = unresolved_count
        updated, unresolved_count = materialize_counted(updated, "NOT ended")
        resolved.append(updated.where("ended"))
        unresolved = updated.where("NOT ended")
    return union_all([*resolved, unresolved.select("node")]).drop("ended")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = (
        f"CASE WHEN xxhash64({seed}, a) < xxhash64({seed}, b) THEN a ELSE b END"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node_sql} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min(struct(xxhash64({seed}, offer), offer)).offer AS component")
    )
