"""Graph algorithms that traverse paths of any length using iterative joins.

Both operators compress paths as they go, so a chain of n edges takes about log n iterations. Each
iteration is materialized in the shared directory, which truncates the query plan and survives
executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least

from fleetloom.operators.joins import skew_join
from fleetloom.session import materialize, materialize_with_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (two columns) to the minimum node of its ``component``.

    The minimum node itself gets no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges.
    """
    endpoint_columns = edges.columns
    edges = materialize(
        edges.select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("parent"),
        )
        .filter("node != parent")
        .distinct()
    )
    while True:
        compressed = _small_star(_large_star(edges))
        edges, totals = materialize_with_totals(compressed, moved="count_if(moved)")
        if not totals["moved"]:
            return edges.selectExpr("node", "parent AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node at its parent's minimum parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return skew_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        skew_join(edges, min_parents, ["node"])
        .selectExpr(
            "IF(parent = least, node, parent) AS node",
            "least AS parent",
            "moved OR parent != least AS moved",
        )
        .groupBy("node", "parent")
        .agg(bool_or("moved").alias("moved"))
    )


def shortest_hops(links: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each reachable ``node``.

    ``links`` holds edges (``origin``, ``node``, ``hops``), where a null origin is a virtual source.
    Each iteration extends known paths from the source by one edge, and shortcuts edges past any
    origin with in-degree 1. This halves linear chains, stays exact for branches and cycles, and
    avoids edge fan-out.
    """
    convergence_metrics = {
        "open": "count(origin)",
        "reached": "count_if(origin IS NULL)",
        "distance": "sum(IF(origin IS NULL, CAST(hops AS DECIMAL(20, 0)), 0))",
    }
    links, totals = materialize_with_totals(
        _keep_shortest_edges(links), **convergence_metrics
    )
    while totals["open"]:
        previous_totals = totals
        links, totals = materialize_with_totals(
            _keep_shortest_edges(_add_shortcut_edges(links)), **convergence_metrics
        )
        if all(
            totals[name] == previous_totals[name] for name in ("reached", "distance")
        ):
            break
    return links.filter("origin IS NULL").drop("origin")


def _add_shortcut_edges(links: DataFrame) -> DataFrame:
    """Extend edges back toward the source, preserving each node's distance from it."""
    incoming_stats = links.groupBy(col("node").alias("origin")).agg(
        count("*").alias("ways"),
        F.min("origin").alias("previous"),
        F.min("hops").alias("previous_hops"),
        expr("min(IF(origin IS NULL, hops, NULL))").alias("known_hops"),
    )
    # An edge whose origin has no incoming edges gets null hops and is dropped later.
    compressed_edge = """named_struct(
        'origin', IF(ways = 1, previous, origin),
        'hops', CASE WHEN ways = 1 THEN hops + previous_hops
                     WHEN ways > 1 OR origin IS NULL THEN hops END)"""
    source_edge = "named_struct('origin', NULL, 'hops', hops + known_hops)"
    return skew_join(links, incoming_stats, ["origin"], "left").selectExpr(
        "node", f"inline(array({compressed_edge}, {source_edge}))"
    )


def _keep_shortest_edges(links: DataFrame) -> DataFrame:
    valid_edges = links.filter("hops IS NOT NULL AND NOT origin <=> node")
    return valid_edges.groupBy("origin", "node").agg(F.min("hops").alias("hops"))
