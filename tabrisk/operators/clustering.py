"""Cluster rows on standardised numeric columns, using k-means or hierarchical clustering with Ward linkage."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    avg,
    col,
    count,
)

from tabrisk.functions.literals import array_literal
from tabrisk.functions.vectors import to_matrix, squared_distances
from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.operators.sampling import SEED
from tabrisk.operators.scaling import Scale, apply_scales, standard_scales
from tabrisk.runtime import (
    collect_bounded,
    run_concurrently,
    local_frame,
    materialize,
    repartition_deterministically,
)

MERGE_SCHEMA = (
    "node_no int, left_child int, right_child int, height double, row_count bigint"
)


class ClusterMerge(NamedTuple):
    """One merge step of a dendrogram. Internal nodes are numbered after the leaves, in merge order."""

    node_no: int
    left_child: int
    right_child: int
    height: float
    row_count: int


def _standardise_points(
    df: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, list[Scale]]:
    complete_df = drop_incomplete_rows(df, columns)
    scales = standard_scales(complete_df, columns)
    return apply_scales(complete_df, scales).select(
        key, array(*columns).alias("point")
    ), list(scales.values())


def _fit_centroids(
    points_df: DataFrame, key: str, k: int, iterations: int, restarts: int, seed: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the distinct points if there are at most ``k``."""
    row_count, approx_distinct = points_df.agg(
        count("*"), approx_count_distinct("point")
    ).first()
    if approx_distinct <= 2 * k:
        distinct_rows = points_df.select("point").distinct().take(k + 1)
        if len(distinct_rows) <= k:
            return sorted(row.point for row in distinct_rows)
    training_df = materialize(
        repartition_deterministically(points_df, [key], row_count).select(
            array_to_vector(col("point")).alias("features")
        )
    )
    estimators = [
        KMeans(k=k, maxIter=iterations, tol=1e-3, seed=seed + run)
        for run in range(restarts)
    ]
    models = run_concurrently(
        points_df.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / row_count, 9)
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    centroid_matrix = np.array(centroids)

    @arrow_udf("index int, distance double")
    def find_nearest(points: pa.Array) -> pa.Array:
        sq_distances = squared_distances(to_matrix(points), centroid_matrix)
        field_arrays = [
            sq_distances.argmin(axis=1).astype(np.int32),
            np.sqrt(sq_distances.min(axis=1)),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["index", "distance"])

    return find_nearest("point")


def assign_kmeans_segments(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    num_segments: int,
    number_by: str,
    restarts: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Return each complete row's ``segment``, the segment's ``centre`` in original units and the ``distance`` to it.

    Segments are numbered from 0, ordered by their centroid's value in the column ``number_by``.
    """
    points_df, scales = _standardise_points(df, key, columns)
    centroids = _fit_centroids(
        points_df, key, num_segments, iterations=300, restarts=restarts, seed=seed
    )
    centroids.sort(key=lambda centroid: centroid[list(columns).index(number_by)])
    unscaled_centroids = [
        [scale.restore(value) for scale, value in zip(scales, centroid, strict=True)]
        for centroid in centroids
    ]
    return points_df.withColumn("nearest", _nearest_centroid(centroids)).select(
        key,
        col("nearest.index").alias("segment"),
        array_literal(unscaled_centroids, "array<array<double>>")[
            col("nearest.index")
        ].alias("centre"),
        "nearest.distance",
    )


def assign_ward_segments(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    levels: Sequence[int],
    max_leaves: int = 256,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return each complete row's ``leaf_no`` and ``segment_of_<level>``, along with the dendrogram.

    Linkage over individual rows is quadratic, so k-means first reduces them to at most ``max_leaves`` clusters. The
    hierarchy above those clusters is exact. Segments are numbered from 0, ordered by their lowest key.
    """
    points_df, _ = _standardise_points(df, key, columns)
    centroids = _fit_centroids(
        points_df, key, max_leaves, iterations=20, restarts=1, seed=seed
    )
    assigned_df = materialize(
        points_df.withColumn("centre", _nearest_centroid(centroids)["index"])
    )
    mean_point = array(*[avg(col("point")[axis]) for axis in range(len(columns))])
    summary_df = assigned_df.groupBy("centre").agg(
        F.min(key).alias("first"), count("*").alias("size"), mean_point.alias("mean")
    )
    leaves = sorted(
        collect_bounded(summary_df, max_leaves, "The list of leaves"),
        key=lambda leaf: leaf.first,
    )
    merges = compute_ward_linkage(
        [leaf.mean for leaf in leaves], [leaf.size for leaf in leaves]
    )

    leaf_no_by_centroid = {leaf.centre: number for number, leaf in enumerate(leaves)}
    leaf_no = array_literal(
        [leaf_no_by_centroid.get(index) for index in range(len(centroids))],
        "array<int>",
    )[col("centre")]
    cuts = {
        f"segment_of_{level}": _cut_dendrogram(merges, len(leaves), level)
        for level in levels
    }
    segments_df = assigned_df.select(key, leaf_no.alias("leaf_no"))
    segments_df = segments_df.withColumns(
        {
            name: array_literal(cut, "array<int>")[col("leaf_no")]
            for name, cut in cuts.items()
        }
    )
    return segments_df, local_frame(df.sparkSession, merges, MERGE_SCHEMA)


def compute_ward_linkage(
    means: Sequence[Sequence[float]], sizes: Sequence[int]
) -> list[ClusterMerge]:
    """Repeatedly merge the two clusters with the lowest Ward distance and return the merge steps.

    For clusters of sizes a and b, the Ward distance is sqrt(2ab / (a + b)) times the distance between their means.
    """
    centroids = np.array(means, dtype=float)
    weights = np.array(sizes, dtype=float)
    nodes, merges = list(range(len(sizes))), []
    while len(nodes) > 1:
        sq_distances = (
            2
            * np.outer(weights, weights)
            / np.add.outer(weights, weights)
            * squared_distances(centroids, centroids)
        )
        sq_distances[np.tril_indices(len(nodes))] = np.inf
        left, right = np.unravel_index(sq_distances.argmin(), sq_distances.shape)
        merged_size = weights[left] + weights[right]
        merges.append(
            ClusterMerge(
                len(sizes) + len(merges),
                nodes[left],
                nodes[right],
                float(np.sqrt(sq_distances.min())),
                int(merged_size),
            )
        )
        centroids[left] = (
            weights[left] * centroids[left] + weights[right] * centroids[right]
        ) / merged_size
        weights[left], nodes[left] = merged_size, merges[-1].node_no
        centroids = np.delete(centroids, right, axis=0)
        weights = np.delete(weights, right)
        del nodes[right]
    return merges


def _cut_dendrogram(
    merges: Sequence[ClusterMerge], num_leaves: int, num_clusters: int
) -> list[int]:
    """Cut the tree into ``num_clusters`` clusters, numbered by their first leaf, and return each leaf's label."""
    members = {leaf: [leaf] for leaf in range(num_leaves)}
    for merge in merges[: max(num_leaves - num_clusters, 0)]:
        members[merge.node_no] = members.pop(merge.left_child) + members.pop(
            merge.right_child
        )
    labels = {
        leaf: label
        for label, cluster in enumerate(sorted(members.values(), key=min))
        for leaf in cluster
    }
    return [labels[leaf] for leaf in range(num_leaves)]
