"""Check statistics that SQL cannot express against NumPy, and cover degenerate inputs for all statistics."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, expr

from tabrisk.credit import NUMERIC_COLUMNS
from tabrisk.operators import (
    cleaning,
    correlation,
    distributions,
    significance,
    statistics,
)
from tabrisk.operators.bootstrap import bootstrap_means
from tabrisk.plans import charts
from tabrisk.plans import statistics as queries
from tests.support import collect_by_key, load


@pytest.fixture
def degenerate(table):
    rows = [
        (value, 0.1, None, 7.0 if value == 1 else math.nan)
        for value in (1.0, 2.0, 3.0, 10.0)
    ]
    return table(
        rows, "varied double, constant double, empty double, single double"
    ).repartition(3)


def test_describe_handles_constant_empty_and_single_value_columns(degenerate):
    stats = collect_by_key(
        statistics.describe(degenerate, degenerate.columns), "feature"
    )
    assert (stats["varied"].median, stats["varied"].q1, stats["varied"].mode) == (
        2.5,
        1.75,
        1,
    )
    assert (stats["constant"].mean, stats["constant"].variance) == (0.1, 0)
    assert (stats["empty"].n, stats["empty"].mean, stats["empty"].outliers) == (
        0,
        None,
        0,
    )
    assert (stats["single"].n, stats["single"].q3, stats["single"].std) == (1, 7, None)


def test_distribution_shape_handles_degenerate_and_shifted_columns(degenerate):
    stats = collect_by_key(
        statistics.compute_distribution_shape(degenerate, degenerate.columns), "feature"
    )
    assert [stats[name][1:] for name in ("constant", "empty", "single")] == [
        (4, 0, 0),
        (0, None, None),
        (1, None, None),
    ]
    shifted_stats = statistics.compute_distribution_shape(
        degenerate.selectExpr("varied + 1e9 AS varied"), ["varied"]
    ).first()
    assert shifted_stats[1:] == pytest.approx(stats["varied"][1:])


def test_impute_leaves_all_null_columns_unchanged(degenerate):
    for method in ("mean", "median", "mode"):
        imputed_df = cleaning.impute(degenerate, **{method: ["empty", "single"]})
        assert set(imputed_df.select("empty", "single").collect()) == {(None, 7.0)}


def test_midpoint_and_interpolated_quartiles_differ(table):
    df = table(
        [(value,) for value in (10, 12, 15, 18, 20, 22, 25, 28, 30, 100)], "v bigint"
    )
    interpolated = statistics.describe(df, ["v"]).first()
    midpoint = statistics.count_midpoint_outliers(df, ["v"]).first()
    assert (interpolated.q1, interpolated.median, interpolated.q3) == (15.75, 21, 27.25)
    assert (
        interpolated.whisker_low,
        interpolated.whisker_high,
        interpolated.outliers,
    ) == (10, 30, 1)
    assert (
        midpoint.q1,
        midpoint.q3,
        midpoint.low_outliers,
        midpoint.high_outliers,
    ) == (16.5, 26.5, 0, 1)


def test_correlations_are_null_without_variance(degenerate):
    pearson = {
        row[:2]: row[2:]
        for row in correlation.compute_pearson_matrix(
            degenerate, degenerate.columns
        ).collect()
    }
    assert len(pearson) == 16
    assert [pearson["varied", name] for name in degenerate.columns] == [
        (4, 1),
        (4, None),
        (0, None),
        (1, None),
    ]
    extended_df = degenerate.withColumn("falling", -exp("varied"))
    spearman = {
        row.feature_a: row[2:]
        for row in correlation.compute_spearman_matrix(extended_df, extended_df.columns)
        .where("feature_b = 'varied'")
        .collect()
    }
    assert spearman == {
        "falling": (4, -1, 0),
        "constant": (4, None, None),
        "empty": (0, None, None),
        "single": (1, None, None),
    }


def test_spearman_ranks_pairwise_complete_rows(spark, small):
    rows_by_pair = {
        row[:2]: row for row in queries.spearman_matrix(spark, small).collect()
    }
    assert set(rows_by_pair) == set(combinations(sorted(NUMERIC_COLUMNS), 2))
    for pair, row in rows_by_pair.items():
        ranks = load(small, "applicants")[list(pair)].dropna().rank()
        assert (row.n, row.rho) == (len(ranks), pytest.approx(ranks.corr().iloc[0, 1]))
        t_statistic = row.rho * math.sqrt((row.n - 2) / (1 - row.rho**2))
        assert row.p_value == pytest.approx(
            math.erfc(abs(t_statistic) / math.sqrt(2)), abs=1e-3
        )


def test_z_test_on_known_and_degenerate_groups(table):
    groups = {
        "known": [78, 82, 85, 88, 90, 76, 95, 89, 84, 91],
        "equal": [5, 5, 5],
        None: [3, None],
    }
    df = table(
        [(name, value) for name, values in groups.items() for value in values],
        "g string, v bigint",
    )
    results = collect_by_key(significance.z_test(df, "v", 80, ["g"]), "g")
    assert results["known"][3:] == (
        pytest.approx(3.0778, abs=1e-4),
        pytest.approx(0.002085, abs=1e-6),
        True,
    )
    assert results["equal"][3:] == results[None][3:] == (None, None, None)


def test_t_test_on_known_and_degenerate_groups(table):
    groups = {
        "known": ([78, 82, 85, 88, 90], [72, 75, 70, 68, 74]),
        "lone first": ([5], [1, 3]),
        "one sample": ([], [1, 2, 3]),
        "two rows": ([1], [2]),
        "no spread": ([1, 1], [2, 2]),
    }
    rows = [
        (name, sample_index == 0, value)
        for name, samples in groups.items()
        for sample_index in (0, 1)
        for value in samples[sample_index]
    ]
    results = collect_by_key(
        significance.t_test(
            table(rows, "g string, first boolean, v bigint"), "v", col("first"), ["g"]
        ),
        "g",
    )
    assert results["known"][3:] == (
        pytest.approx(5.1406, abs=1e-4),
        pytest.approx(0.000885, abs=1e-6),
        True,
    )
    assert results["lone first"][3:] == (
        pytest.approx(math.sqrt(3)),
        pytest.approx(1 / 3),
        False,
    )
    assert {results[name][3:] for name in ("one sample", "two rows", "no spread")} == {
        (None, None, None)
    }


def test_branch_significance_tests_match_numpy(spark, small):
    z_tests, t_tests = (
        collect_by_key(query(spark, small), "branch_id")
        for query in (queries.branch_z_test, queries.branch_t_test)
    )
    for branch_id, loans in (
        load(small, "applicants").dropna(subset="credit_amount").groupby("branch_id")
    ):
        bad_amounts, good_amounts = (
            loans.credit_amount[loans.credit_risk == outcome] for outcome in (2, 1)
        )
        if min(len(bad_amounts), len(good_amounts)) > 1:
            pooled_variance = (
                bad_amounts.var() * (len(bad_amounts) - 1)
                + good_amounts.var() * (len(good_amounts) - 1)
            ) / (len(bad_amounts) + len(good_amounts) - 2)
            assert t_tests[branch_id].t == pytest.approx(
                (bad_amounts.mean() - good_amounts.mean())
                / math.sqrt(
                    pooled_variance / len(bad_amounts)
                    + pooled_variance / len(good_amounts)
                )
            )
            assert z_tests[branch_id].z == pytest.approx(
                (loans.credit_amount.mean() - 3300) / loans.credit_amount.sem()
            )


@pytest.mark.parametrize("event", ["true", "false"])
def test_binomial_likelihood_is_one_for_certain_outcome(spark, event):
    likelihood_df = significance.binomial_likelihood(
        spark.range(3), expr(event), ["id"]
    )
    assert set(likelihood_df.select("probability", "log_probability").collect()) == {
        (1, 0)
    }


def test_approximate_aggregates_stay_within_error_bounds(spark, medium):
    profiles = collect_by_key(queries.approx_branch_profile(spark, medium), "branch_id")
    for branch_id, loans in (
        load(medium, "applicants").dropna(subset="credit_amount").groupby("branch_id")
    ):
        amounts = np.sort(loans.credit_amount)
        row = profiles[branch_id]
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert abs(row.distinct_amounts - len(set(amounts))) <= max(
            3, 0.1 * len(set(amounts))
        )
        for quantile, value in zip(
            (0.25, 0.5, 0.75), (row.q1, row.q2, row.q3), strict=True
        ):
            assert (
                np.abs(np.flatnonzero(amounts == value) + 1 - quantile * row.n).min()
                <= 0.01 * row.n + 1
            )


def test_bootstrap_intervals_match_normal_approximation(spark, medium):
    intervals = collect_by_key(queries.group_means_bootstrap(spark, medium), "purpose")
    for purpose, amounts in (
        load(medium, "applicants")
        .dropna(subset="credit_amount")
        .groupby("purpose")
        .credit_amount
    ):
        row = intervals[purpose]
        assert (row.n, row.mean_amount) == (len(amounts), pytest.approx(amounts.mean()))
        assert amounts.min() <= row.ci_low <= row.ci_high <= amounts.max()
        if row.n >= 500:
            standardised_bounds = (
                np.array([row.ci_low, row.ci_high]) - row.mean_amount
            ) / amounts.sem()
            assert standardised_bounds == pytest.approx([-1.96, 1.96], abs=0.4)


def test_sharded_bootstrap_is_accurate_and_independent_of_partitioning(spark):
    df = spark.range(10_001).selectExpr(
        "IF(id = 0, 'lone', 'large') AS g", "1e6 + id AS v"
    )
    results = collect_by_key(bootstrap_means(df, "v", "g"), "g")
    assert results["lone"][1:] == (1, 1e6, 1e6, 1e6)
    interval = [results["large"].ci_low, results["large"].ci_high]
    assert interval == pytest.approx(1_005_000.5 + np.array([-56.6, 56.6]), abs=10)
    assert collect_by_key(bootstrap_means(df.repartition(5), "v", "g"), "g") == results


def test_histogram_handles_fixed_range_constant_values_and_extreme_integers(table):
    def get_bin_counts(values, **kwargs):
        histogram_df = distributions.compute_histogram(
            table([(value,) for value in values], "v bigint"), "v", 4, **kwargs
        )
        return [row.n for row in histogram_df.orderBy("bin_no").collect()]

    assert get_bin_counts([-1, 0, 24, 25, 100, 101], span=(0, 100)) == [2, 1, 0, 1]
    assert get_bin_counts([7, 7, None]) == [2, 0, 0, 0]
    assert get_bin_counts([-(2**62), -1, 0, 2**62]) == [1, 1, 1, 1]


def test_joint_density_approximates_exact_kde(spark, small):
    grid_pdf = charts.kde_2d(spark, small).toPandas()
    points = load(small, "bills")[["total_bill", "tip"]].to_numpy()
    points = points[np.isfinite(points).all(axis=1)]
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    offsets = grid_pdf[["x", "y"]].to_numpy()[:, None] - points
    squared_distances = (offsets @ np.linalg.inv(kernel_cov) * offsets).sum(axis=2)
    exact_density = np.exp(-squared_distances / 2).mean(axis=1) / (
        math.tau * np.linalg.det(kernel_cov) ** 0.5
    )
    assert len(grid_pdf) == 200 * 200 and grid_pdf.density.min() >= 0
    assert np.abs(grid_pdf.density - exact_density).max() <= 0.001 * exact_density.max()
    assert grid_pdf[["x", "y"]].max().to_numpy() == pytest.approx(
        points.max(axis=0) + 3 * np.sqrt(np.diag(kernel_cov))
    )


def test_density_is_empty_for_constant_or_collinear_columns(degenerate):
    assert distributions.estimate_density(degenerate, "constant").isEmpty()
    assert distributions.estimate_joint_density(
        degenerate, "varied", "constant"
    ).isEmpty()
    assert distributions.estimate_joint_density(
        degenerate.withColumn("twice", 2 * col("varied")), "varied", "twice"
    ).isEmpty()
