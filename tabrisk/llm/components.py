"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tabrisk.operators.joins import LOOKUP_ROWS_PER_SALT, salt_hot_keys
from tabrisk.runtime import materialize_and_count, materialize, get_parallelism

# Nodes with more edges than one task should process are salted. This is the lower bound on that degree threshold.
MIN_HUB_DEGREE = 128


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(n_nodes)``. Runs locally within a task."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges_df`` has the columns ``left`` and ``right`` of any orderable type. Edges are directed from a node to a
    smaller parent. Each iteration reattaches a node's other parents to its minimum parent and points the node at that
    parent's own minimum parent, so the edge count never grows and path lengths halve. Every iteration is materialised
    to shared storage.
    """
    endpoints = greatest("left", "right").alias("node"), least("left", "right").alias(
        "parent"
    )
    edges, n_edges = materialize_and_count(
        edges_df.select(*endpoints).filter("node <> parent")
    )
    n_changes = n_edges
    skew_threshold = min(
        max(n_edges // get_parallelism(edges_df.sparkSession), MIN_HUB_DEGREE),
        LOOKUP_ROWS_PER_SALT,
    )
    while n_changes:
        min_parents = edges.groupBy(col("node").alias("via")).agg(
            F.min("parent").alias("target")
        )
        reversed_edges = edges.select(
            col("parent").alias("node"), col("node").alias("via")
        )
        candidate_edges = reversed_edges.union(min_parents.select("via", "target"))
        join_keys = ["via"]
        if n_edges > skew_threshold:
            candidate_edges, min_parents, join_keys = salt_hot_keys(
                candidate_edges, min_parents, join_keys, "node", skew_threshold
            )
        observation = Observation()
        edges = materialize(
            candidate_edges.join(min_parents, join_keys, "left")
            .withColumn("parent", coalesce("target", "via"))
            .filter("node <> parent")
            .observe(observation, count("target").alias("changes"))
            .select("node", "parent")
        )
        n_changes = observation.get["changes"]
    return edges.withColumnRenamed("parent", "root")
