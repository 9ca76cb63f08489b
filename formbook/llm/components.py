"""Connected components of a graph of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.lookup import Lookup
from formbook.runtime import materialize

EDGE_SCHEMA = "node long, component long"


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning the non-root nodes and their roots (each component's minimum ID)."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(links: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``node, component`` for every node except each component's root (its minimum node ID).

    `links` is an edge list with two columns of node IDs.

    Each iteration hash-partitions the edges into groups of about `edges_per_task`, contracts each group to stars
    rooted at its local minimum nodes, and then redirects each edge to its target's parent. This is the alternating
    small-star/large-star algorithm of Kiveris et al. (2014), so long chains converge in a logarithmic number of
    iterations. Edges are partitioned by their larger endpoint to avoid skew on the root of a very large component.
    """
    edges = links.toDF("one", "other").filter("one != other")
    links = materialize(
        edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS component"
        )
    )
    n_edges = links.count()
    partition_cols = ["node", "component"]
    while True:
        n_partitions = max(1, math.ceil(n_edges / edges_per_task))
        partitioned_edges = links.withColumn(
            "part", F.pmod(F.xxhash64(*partition_cols), n_partitions)
        )
        star_edges = materialize(
            partitioned_edges.groupBy("part").applyInArrow(_to_stars, EDGE_SCHEMA)
        )
        if n_partitions == 1:
            return star_edges
        propagated_edges = materialize(_propagate_min_labels(star_edges))
        n_edges, n_unconverged = propagated_edges.agg(
            F.count("*"), F.count_if("unsettled")
        ).first()
        links = propagated_edges.drop("unsettled")
        partition_cols = ["node"]
        if not n_unconverged:
            return links


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node's own ID for roots and isolated nodes."""
    return (
        Lookup.of(components, ["node"])
        .attach(df)
        .withColumn("component", F.coalesce("component", "node"))
    )


def _to_stars(links: pa.Table) -> pa.Table:
    nodes, roots = local_connected_components(
        links["node"].to_numpy(), links["component"].to_numpy()
    )
    return pa.table({"node": nodes, "component": roots})


def _propagate_min_labels(star_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum label.

    A node's edges are flagged ``unsettled`` if any of them was redirected or the node still has multiple labels.
    """
    min_labels = Lookup.compute(
        star_edges.groupBy("node")
        .agg(F.min("component").alias("onward"))
        .withColumnRenamed("node", "component"),
        ["component"],
    )
    return (
        min_labels.attach(star_edges)
        .groupBy("node")
        # A node has at most one edge per partition, which bounds the size of the collected set.
        .agg(
            F.collect_set(F.coalesce("onward", "component")).alias("targets"),
            F.count("onward").alias("moves"),
        )
        .selectExpr(
            "node",
            "explode(targets) AS component",
            "moves > 0 OR size(targets) > 1 AS unsettled",
        )
    )
