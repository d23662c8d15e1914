"""Tests for nearest-neighbour search and clustering against brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.credit import ID_COLUMN
from tabrisk.operators import clustering
from tabrisk.plans import segments
from tabrisk.plans.segments import SEGMENT_FEATURES
from tabrisk.sources.storage import resolve_current_version
from tests.support import load


def _load_standardised_columns(data_dir, columns):
    features_pdf = (
        load(data_dir, "applicants")
        .set_index(ID_COLUMN)[list(columns)]
        .dropna()
        .sort_index()
    )
    return (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)


def _pairwise_distances(points, other_points):
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(other_points), axis=2
    )


def _best_kmeans_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(20):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 3, replace=False
        )
        for _ in range(40):
            labels = _pairwise_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append((_pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_kmeans_converges_to_near_optimal_cost(spark, small):
    result_pdf = (
        segments.kmeans_segments(spark, small)
        .toPandas()
        .set_index(ID_COLUMN)
        .sort_index()
    )
    points = _load_standardised_columns(small, SEGMENT_FEATURES)
    raw_pdf = load(small, "applicants")[list(SEGMENT_FEATURES)].dropna()
    unscaled_centroids = result_pdf.groupby("segment")[
        ["centre_duration", "centre_amount", "centre_age"]
    ].first()
    centroids = (
        unscaled_centroids.to_numpy() - raw_pdf.mean().to_numpy()
    ) / raw_pdf.std(ddof=0).to_numpy()
    assert (
        list(unscaled_centroids.index) == [0, 1, 2]
        and unscaled_centroids.centre_amount.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        result_pdf.distance, _pairwise_distances(points, centroids).min(axis=1)
    )
    assert (
        np.linalg.norm(
            points.groupby(result_pdf.segment).mean() - centroids, axis=1
        ).max()
        <= 0.01
    )
    assert (result_pdf.distance**2).sum() <= 1.02 * _best_kmeans_cost(points.to_numpy())


def _compute_ward_clusters(points: np.ndarray, num_clusters: int) -> set[frozenset]:
    def sum_of_squares(cluster):
        return points[list(cluster)].var(axis=0).sum() * len(cluster)

    clusters = {frozenset([index]) for index in range(len(points))}
    while len(clusters) > num_clusters:
        a, b = min(
            combinations(clusters, 2),
            key=lambda pair: sum_of_squares(pair[0] | pair[1])
            - sum_of_squares(pair[0])
            - sum_of_squares(pair[1]),
        )
        clusters = clusters - {a, b} | {a | b}
    return clusters


def test_ward_is_exact_on_few_distinct_points(table):
    distinct_points = np.random.default_rng(2).normal(size=(20, 2))
    points = np.vstack([distinct_points, distinct_points[:3], distinct_points[:3]])
    df = table(
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
        "id int, x double, y double",
    )
    assignments_df, merge_tree_df = clustering.assign_ward_segments(
        df, "id", ["x", "y"], levels=[30, 8, 3]
    )
    result_pdf = assignments_df.orderBy("id").toPandas()
    assert (
        result_pdf.leaf_no.nunique()
        == result_pdf.segment_of_30.nunique()
        == merge_tree_df.count() + 1
        == 20
    )
    for level in (8, 3):
        labels = result_pdf[f"segment_of_{level}"]
        assert list(labels.unique()) == list(range(level))
        assert set(
            result_pdf.id.groupby(labels).agg(frozenset)
        ) == _compute_ward_clusters(points / points.std(axis=0), level)


def test_ward_leaves_retain_most_variance_and_merge_tree_is_published(
    spark, medium, tmp_path
):
    result_pdf = (
        segments.publish_hierarchy(spark, f"{medium}/applicants.parquet", str(tmp_path))
        .toPandas()
        .set_index(ID_COLUMN)
    )
    points = _load_standardised_columns(medium, SEGMENT_FEATURES)
    squared_errors = (
        points - points.groupby(result_pdf.leaf_no).transform("mean")
    ) ** 2
    assert (
        result_pdf.leaf_no.nunique() <= 256 and squared_errors.to_numpy().mean() <= 0.05
    )
    assert len(result_pdf[["segment_of_8", "segment_of_3"]].drop_duplicates()) == 8
    merge_tree_pdf = (
        spark.read.parquet(
            f"{resolve_current_version(spark, str(tmp_path))}/merge_tree"
        )
        .orderBy("node_no")
        .toPandas()
    )
    assert (
        merge_tree_pdf.height.is_monotonic_increasing
        and merge_tree_pdf.row_count.iloc[-1] == len(points)
    )


@pytest.mark.parametrize("rows, expected", [(0, 0), (1, 1), (9, 2)])
def test_segment_count_does_not_exceed_distinct_points(spark, rows, expected):
    points_df = spark.range(rows).selectExpr("id", "id % 2 AS x", "7 AS y")
    assert (
        len(
            {
                row.segment
                for row in clustering.assign_kmeans_segments(
                    points_df, "id", "xy", 3, "x"
                ).collect()
            }
        )
        == expected
    )
    assert (
        len(
            {
                row.segment_of_3
                for row in clustering.assign_ward_segments(points_df, "id", "xy", [3])[
                    0
                ].collect()
            }
        )
        == expected
    )
