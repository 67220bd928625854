"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

Each iteration is materialized in the shared scratch directory to truncate lineage, so losing an
executor costs only one iteration. Neighbours are always combined with aggregates, so high-degree
nodes are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerflow.operators.joins import join_on, salted_join, union_all
from ledgerflow.operators.skew import HotKeys, get_shuffle_partitions
from ledgerflow.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    release,
)

# Search frontiers are materialized separately and compacted once there are more than this many.
_STEPS_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ID (``component``) and ``size`` of its connected component.

    Edges are treated as undirected, and a component's ID is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    minimum-hash node in its neighbourhood, and the labels form the next, much smaller graph. The
    expected number of iterations is logarithmic, regardless of the graph's diameter.
    """
    links, link_count = materialize_counted(_to_undirected_edges(edges))
    levels = []
    while link_count or not levels:
        level_labels = materialize(
            _label_by_min_hash_neighbour(links, seed=len(levels))
        )
        levels.append(level_labels)
        previous, (links, link_count) = links, materialize_counted(
            _contract_edges(links, level_labels)
        )
        release(previous)

    labels = levels.pop()
    for level_labels in reversed(levels):
        relabelled = salted_join(
            level_labels, labels.toDF("label", "final"), ["label"], "left"
        )
        previous = labels
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(final, label) AS label")
        )
        release(previous, level_labels)
    components = materialize(
        labels.groupBy("label").agg(
            expr("min(node) AS component"), expr("count(*) AS size")
        )
    )
    return salted_join(labels, components, ["label"]).drop("label")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_edges: int = 25_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    A self-loop adds its node to the graph but contributes no score. Dangling nodes distribute
    their score across all nodes. The edges are partitioned once and cached, so only the scores are
    shuffled. The edges of a high-degree node are split into shards of about ``shard_edges``.
    """
    edges, edge_count = materialize_counted(edges)
    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession), edge_count // shard_edges + 1
    )
    nodes, node_count = materialize_counted(_compute_out_weights(edges, shard_edges))
    if not node_count:
        return nodes.selectExpr("node", "double(0) AS score")
    transitions = (
        salted_join(edges, nodes.withColumnRenamed("node", "source"), ["source"])
        .filter("source != target")
        .selectExpr(
            "source AS node",
            "pmod(xxhash64(target), shards) AS shard",
            "target",
            "weight / outflow AS share",
        )
        .repartition(num_partitions, "node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    zero_contributions = nodes.selectExpr("node", "double(0) AS received", "shards")
    scores = nodes.withColumn("score", lit(1 / node_count))
    previous = ()
    try:
        for _ in range(iterations):
            sharded_scores = scores.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard"
            )
            contributions = transitions.join(
                sharded_scores, ["node", "shard"]
            ).selectExpr("target AS node", "score * share AS received", "1 AS shards")
            inflows, total_inflow = materialize_with_metric(
                contributions.unionByName(zero_contributions)
                .groupBy("node")
                .agg(expr("sum(received) AS received"), expr("max(shards) AS shards")),
                F.sum("received"),
            )
            # Scores sum to 1, so any mass not propagated along an edge is distributed uniformly.
            base_score = (1 - damping * total_inflow) / node_count
            scores = inflows.withColumn("score", col("received") * damping + base_score)
            release(*previous)
            previous = (inflows,)
    finally:
        transitions.unpersist()
    return scores.select("node", "score")


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``origins`` along paths whose edge ``day`` never decreases.

    Returns each reachable ``node`` other than the origins, with the earliest ``day`` and the fewest
    ``hops`` of any path to it. Each iteration expands only the frontier (the nodes whose earliest
    day just improved) and materializes only the next frontier. The search ends when the frontier
    is empty. Edges that cannot improve any arrival are pruned periodically.
    """
    frontier, frontier_size = materialize_counted(
        origins.selectExpr("node", "DATE'0001-01-01' AS day", "0 AS hops")
    )
    frontiers, pruned = [frontier], ()
    hot_sources = HotKeys(edges, ["source"])
    hops = 0
    next_prune_hop = 4
    while frontier_size:
        if len(frontiers) > _STEPS_PER_MERGE:
            merged = materialize(_min_arrival_per_node(frontiers[:-1]))
            release(*frontiers[:-1])
            frontiers = [merged, frontier]
        if hops == next_prune_hop:
            earliest = _min_arrival_per_node(frontiers).selectExpr(
                "node AS target", "day AS best_day"
            )
            remaining_edges = salted_join(
                edges, earliest, ["target"], "left_anti", where="day >= best_day"
            )
            edges = materialize(remaining_edges)
            release(*pruned)
            pruned = (edges,)
            hot_sources = HotKeys(edges, ["source"])
            next_prune_hop = 4 * hops
        hops += 1
        sources = frontier.selectExpr("node AS source", "day AS since")
        out_edges = salted_join(
            edges, sources, ["source"], hot=hot_sources, where="day >= since"
        )
        candidates = _min_arrival_per_node(
            [out_edges.selectExpr("target AS node", "day", f"{hops} AS hops")]
        )
        # Force a sort-merge join: a broadcast would collect all visited nodes on the driver in
        # every iteration.
        visited = (
            union_all(frontiers).selectExpr("node", "day AS known_day").hint("merge")
        )
        improved = join_on(
            candidates, visited, ["node"], "left_anti", "day >= known_day"
        )
        frontier, frontier_size = materialize_counted(improved)
        frontiers.append(frontier)
    release(*pruned)
    return _min_arrival_per_node(frontiers).filter("hops > 0")


def _min_arrival_per_node(arrivals: list[DataFrame]) -> DataFrame:
    """Return the earliest day and minimum hop count for each node."""
    by_node = union_all(arrivals).groupBy("node")
    return by_node.agg(expr("min(day) AS day"), expr("min(hops) AS hops"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _contract_edges(links: DataFrame, node_labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate edges."""
    relabelled = links
    for endpoint in ("source", "target"):
        labels = node_labels.toDF(endpoint, "label")
        labelled = salted_join(
            relabelled, labels, [endpoint], hot=HotKeys(links, [endpoint])
        )
        relabelled = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return _to_undirected_edges(relabelled.filter("source != target"))


def _label_by_min_hash_neighbour(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    candidates = links.selectExpr(
        "explode(array(source, target)) AS node",
        f"IF(xxhash64({seed}, source) < xxhash64({seed}, target), source, target) AS label",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def _compute_out_weights(edges: DataFrame, shard_edges: int) -> DataFrame:
    """Return each node's total outgoing weight and the shard count for its outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, source, IF(source != target, weight, NULL), target, NULL) AS (node, weight)"
    )
    return endpoints.groupBy("node").agg(
        expr("sum(weight) AS outflow"),
        expr(f"count(weight) DIV {shard_edges} + 1 AS shards"),
    )
