"""Pearson and Spearman correlation of column pairs, using pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tabrisk.functions.probability import student_two_sided
from tabrisk.operators.joins import lookup_join
from tabrisk.operators.ordering import add_running_totals
from tabrisk.operators.reshape import (
    replace_non_finite_with_null,
    add_pair_names,
    unpivot_pairs,
)
from tabrisk.runtime import materialize_and_count, materialize


def compute_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``n`` and ``pearson_r`` for each column pair. The correlation is null if either column is constant."""
    coefficient_sql = "least(1, greatest(-1, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))))"
    stats_df = (
        unpivot_pairs(replace_non_finite_with_null(df), pairs)
        .groupBy("pair")
        .agg(
            count("*").alias("n"),
            expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), {coefficient_sql}, NULL) AS pearson_r"
            ),
        )
    )
    return add_pair_names(stats_df, pairs).fillna(0, ["n"])


def compute_pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`compute_pearson` to all ordered column pairs.

    Only the upper triangle is computed and then mirrored, so the matrix is exactly symmetric.
    """
    upper_triangle_df = compute_pearson(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs_sql = "array_distinct(array((feature_a, feature_b), (feature_b AS feature_a, feature_a AS feature_b)))"
    coefficient_sql = "IF(feature_a = feature_b, sign(pearson_r), pearson_r)"
    mirrored_df = upper_triangle_df.selectExpr(
        f"{symmetric_pairs_sql} AS cells", "n", f"{coefficient_sql} AS pearson_r"
    )
    return mirrored_df.selectExpr("inline(cells)", "n", "pearson_r")


def compute_spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``rho`` and the two-sided ``p_value`` for each pair of distinct columns, with names in sorted order.

    Rows are first aggregated to joint value counts. Ranks are computed from the marginal counts and joined back.
    """
    pairs = list(combinations(sorted(columns), 2))
    joint_df, row_count = materialize_and_count(
        unpivot_pairs(replace_non_finite_with_null(df), pairs)
        .groupBy("pair", "x", "y")
        .count()
    )
    unpivoted_df = joint_df.selectExpr(
        "pair",
        "count",
        "inline(array(('x' AS side, x AS value), ('y' AS side, y AS value)))",
    )
    marginals_df = materialize(
        unpivoted_df.groupBy("pair", "side", "value").agg(F.sum("count").alias("n"))
    )
    cumulative_df = add_running_totals(marginals_df, ["value"], ["n"], ["pair", "side"])
    ranks_df = materialize(
        cumulative_df.selectExpr(
            "pair", "side", "value", "n_through - (n + n_total) / 2 AS centred_rank"
        )
    )
    for side, other_side in ("xy", "yx"):
        side_ranks_df = ranks_df.filter(col("side") == side).selectExpr(
            "pair", f"value AS {side}", f"centred_rank AS r{side}"
        )
        joint_df = lookup_join(
            joint_df,
            side_ranks_df,
            ["pair", side],
            spread_by=other_side,
            fact_rows=row_count,
        )
    coefficient_sql = "try_divide(sum(count * rx * ry), sqrt(sum(count * rx * rx) * sum(count * ry * ry)))"
    stats_df = joint_df.groupBy("pair").agg(
        F.sum("count").alias("n"), expr(f"{coefficient_sql} AS rho")
    )
    clamped_df = stats_df.withColumn(
        "rho", expr("IF(n < 3, NULL, IF(abs(rho) > 1, sign(rho), rho))")
    )
    p_value = student_two_sided(
        expr("rho * sqrt(try_divide(n - 2, (1 - rho) * (1 + rho)))"), col("n") - 2
    )
    result_df = clamped_df.withColumn(
        "p_value", when(F.abs("rho") == 1, 0.0).otherwise(p_value)
    )
    return add_pair_names(result_df, pairs).fillna(0, ["n"])
