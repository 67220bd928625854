"""Connected components for graphs of mostly small clusters, such as near-duplicate graphs."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerflow.llm.runtime import prepare_workers, store, materialize_with_metric
from ledgerflow.operators.graphs import connected_components
from ledgerflow.operators.joins import salted_join


def label_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` with the minimum node id in its connected ``component``.

    ``links`` is an edge list with two long columns. Each task first contracts about
    ``links_per_task`` edges locally. Partitioning is by edge hash, so high-degree nodes do not
    cause skew. The remaining edges, which connect clusters from different tasks, are then
    contracted iteratively.
    """
    prepare_workers(links.sparkSession)
    links, edge_count = materialize_with_metric(links.toDF("source", "target"))
    num_buckets = max(ceil(edge_count / links_per_task), 1)
    local_clusters = store(
        links.groupBy(
            expr(f"pmod(xxhash64(source, target), {num_buckets})")
        ).applyInArrow(_contract_edges, "node long, component long")
    )
    if num_buckets == 1:
        return local_clusters
    min_labels = store(
        local_clusters.groupBy("node").agg(expr("min(component) AS cluster"))
    )
    cross_edges = local_clusters.join(min_labels, "node").filter("component != cluster")
    merged = connected_components(
        cross_edges.selectExpr("component AS source", "cluster AS target")
    )
    merged = store(merged.selectExpr("node AS cluster", "component"))
    relabelled = salted_join(min_labels, merged, ["cluster"], "left")
    return store(
        relabelled.selectExpr("node", "coalesce(component, cluster) AS component")
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    """Find connected components in memory with a vectorized union-find.

    Attaches each edge's larger root to its smaller root and compresses paths, repeating until both
    endpoints of every edge share a root.
    """
    endpoints = np.stack([links["source"].to_numpy(), links["target"].to_numpy()])
    nodes = np.unique(endpoints)
    endpoints = nodes.searchsorted(endpoints)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[roots]})
