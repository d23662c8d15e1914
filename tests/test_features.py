"""Tests for data splits, folds, preprocessing, projections and least squares regression."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tabrisk.credit import ID_COLUMN, NUMERIC_COLUMNS
from tabrisk.models.preprocessing import Predictors, Preprocessor
from tabrisk.operators import projection, regression, scaling
from tabrisk.operators.reshape import select_columns
from tabrisk.plans import features
from tabrisk.plans.regression import least_squares
from tabrisk.sources.tables import read_table
from tests import brute_force
from tests.support import load


def _make_labeled_df(spark, num_good, num_bad):
    return spark.range(num_good + num_bad).selectExpr(
        "id", f"int(id >= {num_good}) AS is_bad_risk"
    )


@pytest.mark.parametrize("scale", [True, False])
def test_features_are_fitted_on_training_rows_only_and_reproducible(
    spark, small, tmp_path, scale
):
    features_df = features.prepare_features(
        spark, f"{small}/applicants.parquet", str(tmp_path), scale=scale
    )
    pdf = (
        features_df.toPandas()
        .merge(load(small, "applicants"), on=ID_COLUMN)
        .sort_values(ID_COLUMN)
    )
    expected = brute_force.encode(pdf[pdf.data_split == "train"], pdf, scale)
    assert (pdf.data_split == "test").sum() == math.ceil(len(pdf) / 5)
    np.testing.assert_allclose(np.stack(pdf.features), expected, atol=1e-10)
    preprocessor = features.load_preprocessor(spark, str(tmp_path))
    assert preprocessor.feature_names == list(expected.columns)
    rebuilt_df = preprocessor.transform(features.read_examples(spark, small)).select(
        ID_COLUMN, "features"
    )
    assert rebuilt_df.exceptAll(features_df.select(ID_COLUMN, "features")).isEmpty()


def test_preprocessor_handles_empty_and_constant_predictors_and_unseen_codes(table):
    schema = "constant double, empty double, code string, blank string"
    train_df = table(
        [(0.1, None, "b", None), (0.1, math.nan, "", None), (None, None, None, None)],
        schema,
    )
    preprocessor = Preprocessor.fit(
        train_df, Predictors(["constant", "empty"], ["code", "blank"])
    )
    assert preprocessor.feature_names == ["constant", "code_", "code_b"]
    test_df = table(
        [
            (2.1, 5.0, "unseen", "x"),
            (math.nan, None, None, None),
            (0.1, None, "b", None),
        ],
        schema,
    )
    assert [row.features for row in preprocessor.transform(test_df).collect()] == [
        [2, 0, 0],
        [0, 1, 0],
        [0, 0, 1],
    ]


def test_vocabulary_encodes_unseen_values_as_zeros(table):
    vocabulary = scaling.Vocabulary.fit(
        table([("b", None), ("B", None)], "x string, y string"), ["x", "y"]
    )
    encoded_df = table([("b", "new"), ("c", None)], "x string, y string").select(
        vocabulary.indicators(), vocabulary.active_names()
    )
    assert (vocabulary.names, encoded_df.collect()) == (
        ["x_B", "x_b"],
        [([0, 1], ["x_b"]), ([0, 0], [])],
    )


@pytest.mark.parametrize("fit", [scaling.standard_scales, scaling.range_scales])
def test_constant_columns_scale_to_zero(table, fit):
    df = table([(0.1, None)] * 7, "constant double, empty double").repartition(3)
    assert set(scaling.apply_scales(df, fit(df, df.columns)).collect()) == {(0.0, None)}


def test_selects_columns_by_type_name_or_position(table):
    df = table([], "a int, b string, c double, d string")
    assert select_columns(
        df, types=[StringType], names=["a"], without=["d"]
    ).columns == ["a", "b"]
    assert select_columns(df, positions=[-1, 2]).columns == ["c", "d"]


def _normalize_signs(components):
    return components * np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])


def test_pca_matches_numpy_svd(spark, small):
    pdf = (
        features.pca_projection(spark, small)
        .toPandas()
        .merge(load(small, "bills"), on="row_id")
    )
    values = pdf[["total_bill", "tip", "guests"]].to_numpy(float)
    standardised = (values - values.mean(axis=0)) / values.std(axis=0)
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    assert (
        len(pdf)
        == np.isfinite(load(small, "bills")[["total_bill", "tip", "guests"]])
        .all(axis=1)
        .sum()
    )
    np.testing.assert_allclose(
        pdf[["pc1", "pc2"]],
        standardised @ _normalize_signs(components[:2].T),
        atol=1e-9,
    )
    assert [pdf.variance_ratio_1[0], pdf.variance_ratio_2[0]] == pytest.approx(
        singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_lda_solves_fisher_eigenproblem(spark, small):
    pdf = (
        features.lda_projection(spark, small)
        .drop("purpose")
        .toPandas()
        .merge(load(small, "applicants"), on=ID_COLUMN)
    )
    centred = pdf[list(NUMERIC_COLUMNS)] - pdf[list(NUMERIC_COLUMNS)].mean()
    between = centred.groupby(pdf.purpose).transform("mean").to_numpy()
    within = centred.to_numpy() - between
    eigenvalues, eigenvectors = map(
        np.real, np.linalg.eig(np.linalg.solve(within.T @ within, between.T @ between))
    )
    components = eigenvectors[:, np.argsort(-eigenvalues)[:2]]
    components /= np.sqrt(
        ((within @ components) ** 2).sum(axis=0) / (len(pdf) - pdf.purpose.nunique())
    )
    np.testing.assert_allclose(
        pdf[["ld1", "ld2"]], centred @ _normalize_signs(components), atol=1e-8
    )
    assert pdf.variance_ratio_1[0] == pytest.approx(
        eigenvalues.max() / eigenvalues.sum()
    )


def test_degenerate_projections_return_no_rows(spark):
    df = spark.range(30).selectExpr(
        "id AS a",
        "id * id AS b",
        "2 * id AS twice",
        "0.1D AS flat",
        "id % 3 AS c3",
        "id % 2 AS c2",
    )
    assert projection.project_pca(
        df.selectExpr("flat", "flat AS also"), ["flat", "also"]
    ).isEmpty()
    assert projection.project_lda(df, ["a", "b"], "c2").isEmpty()
    assert projection.project_lda(df, ["a", "twice"], "c3").isEmpty()
    assert projection.project_lda(df, ["a", "b"], "c3").count() == 30


def test_least_squares_matches_numpy(spark, small):
    actual = least_squares(spark, small).toPandas()
    pdf = load(small, "applicants")[list(NUMERIC_COLUMNS)].dropna().assign(intercept=1)
    coefficients, (rss,), *_ = np.linalg.lstsq(pdf[actual.term], pdf.credit_amount)
    np.testing.assert_allclose(actual.coefficient, coefficients, rtol=1e-9)
    assert (actual.equations[0], actual.residual_norm[0]) == (
        len(pdf),
        pytest.approx(math.sqrt(rss)),
    )


def test_least_squares_on_square_correlated_and_singular_systems(spark, table):
    square_df = table(
        [(1, 1, 0, 4), (1, 0, 1, 5), (0, 1, 1, 6)], "a int, b int, c int, y int"
    )
    model = regression.fit_least_squares(square_df, "y", "abc", intercept=False)
    assert model.weights == pytest.approx({"a": 1.5, "b": 2.5, "c": 3.5})
    df = spark.range(5000).selectExpr(
        "1000000000 + 1000 * id AS a",
        "a + id % 2 AS b",
        "a + b AS c",
        "3 * a - 2 * b AS y",
    )
    assert regression.fit_least_squares(df, "y", "ab").weights == pytest.approx(
        {"a": 3, "b": -2}, rel=1e-7
    )
    assert regression.fit_least_squares(df, "y", "abc") == regression.LinearFit(
        5000, dict.fromkeys("abc")
    )
    assert (
        regression.fit_simple_regression(
            df.withColumn("a", lit(0.1)), "y", "a"
        ).intercept
        is None
    )
