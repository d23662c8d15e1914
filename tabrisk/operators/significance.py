"""Statistical tests per group. Each test first aggregates the table to a few moments per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabrisk.functions.probability import (
    binomial_log_pmf,
    normal_two_sided,
    student_two_sided,
)
from tabrisk.operators.cleaning import drop_incomplete_rows

ALPHA = 0.05


def _sum_squared_deviations(value: Column) -> Column:
    """Return an aggregate for the sum of squared deviations from the mean, exactly 0 if all values are equal."""
    return when(F.min(value) < F.max(value), var_pop(value) * count(value)).otherwise(
        0.0
    )


def z_test(
    df: DataFrame,
    column: str,
    expected_mean: float,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided z-test of the mean of ``column`` against ``expected_mean``; null for zero-variance groups."""
    moments = (
        drop_incomplete_rows(df, [column])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(column).alias("mean"),
            _sum_squared_deviations(col(column)).alias("squares"),
        )
    )
    z = try_divide(
        col("mean") - expected_mean, expr("sqrt(try_divide(squares, n * (n - 1D)))")
    )
    results = moments.select(
        *by, "n", "mean", z.alias("z"), normal_two_sided(z).alias("p_value")
    )
    return results.withColumn("rejected", col("p_value") < alpha)


def t_test(
    df: DataFrame,
    column: str,
    in_first_sample: Column,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided pooled-variance t-test for equal means between rows matching ``in_first_sample`` and the rest.

    The result is null for groups that lack one of the samples, have fewer than three rows or have zero variance.
    """
    first = when(in_first_sample, col(column))
    second = when(~in_first_sample, col(column))
    moments = (
        drop_incomplete_rows(df, [column])
        .groupBy(*by)
        .agg(
            count(first).alias("n_first"),
            count(second).alias("n_second"),
            (avg(first) - avg(second)).alias("gap"),
            (_sum_squared_deviations(first) + _sum_squared_deviations(second)).alias(
                "squares"
            ),
        )
    )
    dof = expr("n_first + n_second - 2")
    variance = try_divide("squares", dof) * expr(
        "try_divide(1, n_first) + try_divide(1, n_second)"
    )
    t = try_divide("gap", sqrt(variance))
    results = moments.select(
        *by,
        "n_first",
        "n_second",
        t.alias("t"),
        student_two_sided(t, dof).alias("p_value"),
    )
    return results.withColumn("rejected", col("p_value") < alpha)


def binomial_likelihood(
    df: DataFrame, event: Column, by: Sequence[str], rate: float | None = None
) -> DataFrame:
    """Return the binomial probability of each group's exact event count at ``rate``, by default the overall rate."""
    if rate is None:
        rate = df.agg(try_divide(count_if(event), count("*"))).first()[0] or 0.0
    counts = df.groupBy(*by).agg(count("*").alias("n"), count_if(event).alias("events"))
    log_likelihoods = counts.withColumn(
        "log_probability", binomial_log_pmf(col("events"), col("n"), rate)
    )
    return log_likelihoods.select(
        *counts.columns,
        lit(float(rate)).alias("rate"),
        exp("log_probability").alias("probability"),
        "log_probability",
    )
