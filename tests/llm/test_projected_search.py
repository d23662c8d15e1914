"""Tests for the projected index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabrisk.llm import queries
from tabrisk.llm.kd_tree import KdTree, box_distances
from tabrisk.llm.projected_search import ProjectedIndex, chi_square_quantile
from tests.support import load

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def verify_and_compute_recall(results, ids, vectors, query_ids, k):
    """Verify the scores and ranking of ``results`` and return recall@k against the exact neighbours."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    assert sorted(set(results.query_id)) == sorted(query_ids)
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        scores[index_by_id[query_id]] = -np.inf
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.vec_id.is_unique
        )
        np.testing.assert_allclose(
            neighbours.score,
            scores[neighbours.vec_id.map(index_by_id)],
            rtol=1e-12,
            atol=1e-14,
        )
        assert neighbours.equals(
            neighbours.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        hits += np.isin(neighbours.vec_id, ids[np.lexsort((ids, -scores))[:k]]).sum()
    return hits / (k * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.95, 12), (0.5, 2), (0.99, 30))
    ]
    assert actual == pytest.approx(
        [3.841459, 21.026070, 2 * math.log(2), 50.892181], abs=1e-6
    )


def test_kd_tree_is_balanced_and_box_distances_are_lower_bounds():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    tree, leaves = KdTree.build(points, 10)
    assert {len(leaf) for leaf in leaves} == {62, 63}
    for leaf_id, leaf in enumerate(leaves):
        assert set(tree.leaf_of(points[leaf])) == {leaf_id}
        lower_bounds = box_distances(
            points, points[leaf].min(axis=0)[None], points[leaf].max(axis=0)[None]
        )
        assert (
            lower_bounds <= ((points[:, None] - points[leaf]) ** 2).sum(axis=2) + 1e-12
        ).all()


@pytest.mark.parametrize("shape", ["clusters", "uneven norms", "a third are copies"])
def test_recall_across_many_cells(table, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2400, 24))
    ids = np.arange(2400)
    if shape == "clusters":
        vectors = 0.2 * vectors + vectors[ids % 31]
    elif shape == "uneven norms":
        vectors *= rng.lognormal(size=(len(ids), 1))
    else:
        vectors[::3] = vectors[0]
    vectors_df = table(zip(ids.tolist(), vectors.tolist(), strict=True), VECTORS_SCHEMA)
    index = ProjectedIndex(vectors_df, cell_rows=60, sample_rows=500)
    assert (
        verify_and_compute_recall(
            index.search(vectors_df.where("vec_id % 10 = 0"), 10).toPandas(),
            ids,
            vectors,
            ids[::10],
            10,
        )
        >= 0.95
    )


def test_lower_confidence_reduces_recall(spark, small):
    vectors_df = spark.read.parquet(f"{small}/embeddings.parquet")
    embeddings = load(small, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    index = ProjectedIndex(vectors_df)
    low_confidence_recall, high_confidence_recall = (
        verify_and_compute_recall(
            index.search(vectors_df, 5, confidence).toPandas(), ids, vectors, ids, 5
        )
        for confidence in (0.3, 0.9999)
    )
    assert 0.3 <= low_confidence_recall < 0.9 and high_confidence_recall > 0.995


def test_ignores_invalid_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [2.0]),
        (11, [2.0]),
        (12, [2.0, 5.0, 1.0]),
        (13, [-1.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(
        [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
    ).withColumns({"cell": lit(1), "id": lit("x")})
    actual = (
        ProjectedIndex(vectors_df)
        .search(vectors_df.where("vec_id <= 10"), 20)
        .collect()
    )
    assert sorted(actual) == [(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, 13, -1.0)]


def test_handles_empty_tables(table):
    empty_df = table([], VECTORS_SCHEMA)
    single_row_df = table([(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = ProjectedIndex(vectors_df).search(queries_df, 3)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_query_meets_recall_target(spark, medium):
    embeddings = load(medium, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    assert (
        verify_and_compute_recall(
            queries.nearest_embeddings(spark, medium).toPandas(),
            ids,
            vectors,
            ids[ids % 20 == 0],
            20,
        )
        >= 0.95
    )
