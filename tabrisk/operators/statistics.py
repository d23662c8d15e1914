"""Exact descriptive statistics.

Order statistics come from *value counts*, one row per distinct ``value`` with its count ``n``. Counting pre-aggregates
frequent values before the shuffle, and ranks are running totals over the counts, so no task ever holds a whole column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    sort_array,
    sqrt,
)

from tabrisk.operators.joins import null_safe_join
from tabrisk.operators.ordering import add_running_totals
from tabrisk.operators.reshape import (
    aggregate_per_column,
    add_missing_categories,
    replace_non_finite_with_null,
    unpivot_columns,
)
from tabrisk.runtime import materialize

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return materialized value counts of numeric ``columns`` per ``feature`` and group, excluding missing values."""
    unpivoted = unpivot_columns(
        replace_non_finite_with_null(df), columns, "double", by
    ).filter("value IS NOT NULL")
    return materialize(
        unpivoted.groupBy("feature", *by, "value").agg(count("*").alias("n"))
    )


def weighted_mode() -> Column:
    """Return an aggregate over value counts for the most frequent value, choosing the smallest on ties."""
    return expr("min_by(value, (-n AS rarity, value))")


def _quantile(probability: float, midpoint: bool = False) -> Column:
    """Return an aggregate over ranked value counts that interpolates the value at rank ``probability * (n - 1)``."""
    rank = f"({probability}D * (n_total - 1))"
    lower, upper = (
        f"min(IF(n_through > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = "0.5D" if midpoint else f"max({rank} - floor({rank}))"
    return expr(f"{lower} + ({upper} - {lower}) * {weight}")


def compute_location_stats(
    counts: DataFrame, by: Sequence[str] = ("feature",), midpoint: bool = False
) -> DataFrame:
    """Compute n, mean, mode, min, q1, median, q3, max and the outlier fences per group of materialized value counts.

    Quartiles use linear interpolation, or midpoint interpolation if ``midpoint`` is set.
    """
    summary = (
        add_running_totals(counts, ["value"], ["n"], by)
        .groupBy(*by)
        .agg(
            expr(
                "IF(min(value) = max(value), min(value), sum(n * value) / sum(n))"
            ).alias("mean"),
            weighted_mode().alias("mode"),
            F.sum("n").alias("n"),
            F.min("value").alias("min"),
            _quantile(0.25, midpoint).alias("q1"),
            _quantile(0.5).alias("median"),
            _quantile(0.75, midpoint).alias("q3"),
            F.max("value").alias("max"),
        )
    )
    return summary.selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS lower_fence",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS upper_fence",
    )


def _extend_summary(
    counts: DataFrame, summary: DataFrame, by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add aggregates to ``summary``. Each may reference ``value``, its count ``weight`` and the summary's columns."""
    weighted_values = counts.select(*by, "value", col("n").alias("weight"))
    aggregates = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
    return (
        null_safe_join(weighted_values, summary, by)
        .groupBy(*summary.columns)
        .agg(*aggregates)
    )


def summarize(counts: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """Extend :func:`compute_location_stats` with sample variance and std, box-plot whiskers and an outlier count.

    Only values strictly outside the fences count as outliers.
    """
    summary = _extend_summary(
        counts,
        compute_location_stats(counts, by),
        by,
        variance="try_divide(sum(weight * pow(value - mean, 2)), n - 1)",
        whisker_low="least(min(IF(value >= lower_fence, value, NULL)), q1)",
        whisker_high="greatest(max(IF(value <= upper_fence, value, NULL)), q3)",
        outliers="sum(IF(value < lower_fence OR value > upper_fence, weight, 0))",
    )
    return summary.withColumn("std", sqrt("variance"))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`summarize` statistics per column and group. If ungrouped, a column with no values has n = 0."""
    summary = summarize(count_numeric_values(df, columns, by), ["feature", *by])
    return (
        summary
        if by
        else add_missing_categories(summary, "feature", columns, zero=["n", "outliers"])
    )


def compute_central_tendency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, median and mode of each column."""
    summary = compute_location_stats(count_numeric_values(df, columns)).select(
        "feature", "n", "mean", "median", "mode"
    )
    return add_missing_categories(summary, "feature", columns, zero=["n"])


def count_midpoint_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's low and high outliers using midpoint quartiles. A value on a fence counts as an outlier."""
    counts = count_numeric_values(df, columns)
    fences = compute_location_stats(counts, midpoint=True).select(
        "feature", "n", "q1", "q3", "lower_fence", "upper_fence"
    )
    outliers = _extend_summary(
        counts,
        fences,
        ["feature"],
        low_outliers="sum(IF(value <= lower_fence, weight, 0))",
        high_outliers="sum(IF(value >= upper_fence, weight, 0))",
    )
    return add_missing_categories(
        outliers, "feature", columns, zero=["n", "low_outliers", "high_outliers"]
    )


def compute_quantile_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ascending upper ``edges`` of at most ``num_bins`` equal-frequency bins per column and group.

    The upper edge of the last bin is omitted.
    """
    group_keys = ["feature", *by]
    ranked = add_running_totals(
        count_numeric_values(df, columns, by), ["value"], ["n"], group_keys
    )
    upper_edges = ranked.filter(
        f"n_through < n_total AND {num_bins} * n_through div n_total > {num_bins} * (n_through - n) div n_total"
    )
    return upper_edges.groupBy(*group_keys).agg(
        sort_array(collect_list("value")).alias("edges")
    )


def compute_distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the bias-corrected skewness and excess kurtosis of each column. Both are 0 for a constant column."""
    agg_templates = {
        "n": "count({0})",
        "g1": "IF(min({0}) = max({0}), NULL, skewness({0}))",
        "g2": "IF(min({0}) = max({0}), NULL, kurtosis({0}))",
    }
    return aggregate_per_column(
        replace_non_finite_with_null(df), columns, agg_templates
    ).selectExpr(
        "feature",
        "n",
        "IF(n < 3, NULL, coalesce(g1 * sqrt(n * (n - 1D)) / (n - 2), 0)) AS sample_skewness",
        "IF(n < 4, NULL, coalesce(((n + 1) * g2 + 6) * (n - 1) / ((n - 2D) * (n - 3)), 0)) AS excess_kurtosis",
    )


def compute_approx_profile(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Profile an integer column per group: exact count, min and max, and approximate quartiles and distinct count.

    Runs in one pass with mergeable sketches. A quartile's rank error is at most ``n / accuracy``, and the distinct
    count's relative error is about 1%.
    """
    stats = (
        df.filter(col(column).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(column).alias("min"),
            F.max(column).alias("max"),
            percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
            hll_sketch_estimate(hll_sketch_agg(column, 13)).alias("distinct_values"),
        )
    )
    quartiles = [col("quartiles")[index].alias(f"q{index + 1}") for index in range(3)]
    return stats.select(*by, "n", "min", "max", *quartiles, "distinct_values")
