"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when, zeroifnull

from tablehaul.llm.support.skew import salted_left_join, with_key_aggregates
from tablehaul.llm.support.workspace import Workspace

# Each task emits one row per linked node, with the smallest reachable node and the link count within that task.
LINK_SUMMARY_SCHEMA = "node long, reaches long, n_links long"


def summarise_links(
    adjacency: np.ndarray,
    row_nodes: np.ndarray,
    row_copies: np.ndarray,
    column_nodes: np.ndarray,
    column_copies: np.ndarray,
) -> list[np.ndarray]:
    """Return ``LINK_SUMMARY_SCHEMA`` columns for a boolean adjacency matrix, weighting nodes by their copy counts."""
    rows, columns = np.nonzero(adjacency)
    nodes, node_indices = np.unique(
        np.concatenate([row_nodes, column_nodes]), return_inverse=True
    )
    left = node_indices[rows]
    right = node_indices[len(row_nodes) + columns]
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, column_copies[columns])
    np.add.at(n_links, right, row_copies[rows])

    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    has_links = n_links > 0
    return [nodes[has_links], nodes[roots[has_links]], n_links[has_links]]


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for ``(node, reaches)`` edges.

    A component's id is its smallest node, which has no output row. In each iteration, a node's parent is its smallest
    neighbour. The edge to the parent is redirected to the grandparent, and every other edge is redirected to the
    parents of its endpoints. The edge count never grows, and a path converges in a logarithmic number of iterations.
    """
    node = col("node")
    reaches = col("reaches")
    parent = col("parent")
    oriented_cols = [
        greatest(node, reaches).alias("node"),
        least(node, reaches).alias("reaches"),
    ]
    edges = workspace.keep(
        edges.filter(node != reaches)
        .select(*oriented_cols)
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("reaches")).toDF("reaches", "beyond")
        edges_with_parents = with_key_aggregates(
            edges, "node", "reaches", parent=(F.min, "reaches")
        )
        edges_with_parents = salted_left_join(
            edges_with_parents, parents, "reaches", "node"
        )
        redirected_edges = edges_with_parents.select(
            when(reaches == parent, node).otherwise(parent).alias("node"),
            coalesce("beyond", reaches).alias("reaches"),
            ((reaches != parent) | col("beyond").isNotNull()).alias("moved"),
        )
        previous_edges = edges
        edges = workspace.keep(
            redirected_edges.filter(node != reaches)
            .groupBy(*oriented_cols)
            .agg(F.max("moved").alias("moved"))
        )
        workspace.drop(previous_edges)
    return edges.select("node", reaches.alias("component"))


def assign_components(
    workspace: Workspace, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``, given ``LINK_SUMMARY_SCHEMA`` rows counting each link once.

    Each member has an ``id``, a representative ``node`` (the smallest id among its exact duplicates) and the size of
    that duplicate group in ``copies``. Exact duplicates count as linked to each other.
    """
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = link_counts.join(connected_components(workspace, links), "node", "left")
    n_links = zeroifnull("n_links") + col("copies") - 1
    component = coalesce("component", "node")
    return salted_left_join(members, nodes, "node", "id").withColumns(
        {"n_links": n_links, "component_id": component}
    )
