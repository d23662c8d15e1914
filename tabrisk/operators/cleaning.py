"""Imputation, removal of incomplete data and deduplication. Null, NaN and infinite values all count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit

from tabrisk.functions.literals import sql_name
from tabrisk.operators.ordering import fill_nulls_in_order, get_top_n_per_group
from tabrisk.operators.reshape import replace_non_finite_with_null, unpivot_columns
from tabrisk.operators.statistics import (
    weighted_mode,
    compute_location_stats,
    count_numeric_values,
)


def impute(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
) -> DataFrame:
    """Impute missing values in the given columns with their mean, exact median or mode (the smallest value on ties).

    Imputed numeric columns become doubles. A column with no values stays null.
    """
    df = replace_non_finite_with_null(df)
    string_cols = [name for name in mode if dict(df.dtypes)[name] == "string"]
    statistic_by_col = {name: "median" for name in median} | {
        name: "mode" for name in mode if name not in string_cols
    }
    fill_values = dict.fromkeys([*mean, *median, *mode])
    if mean:
        fill_values |= zip(
            mean, df.agg(*[avg(sql_name(name)) for name in mean]).first(), strict=True
        )
    if statistic_by_col:
        fill_values |= {
            row.feature: row[statistic_by_col[row.feature]]
            for row in compute_location_stats(
                count_numeric_values(df, list(statistic_by_col))
            ).collect()
        }
    if string_cols:
        counts_df = (
            unpivot_columns(df, string_cols, "string")
            .dropna()
            .groupBy("feature", "value")
            .agg(F.count("*").alias("n"))
        )
        fill_values |= counts_df.groupBy("feature").agg(weighted_mode()).collect()
    return df.withColumns(
        {
            name: coalesce(
                sql_name(name),
                lit(value).cast("string" if name in string_cols else "double"),
            )
            for name, value in fill_values.items()
        }
    )


def forward_fill(df: DataFrame, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the previous non-missing value by ``order_col``. Leading nulls stay null."""
    return fill_nulls_in_order(replace_non_finite_with_null(df), order_col, columns)


def backward_fill(df: DataFrame, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the next non-missing value by ``order_col``. Trailing nulls stay null."""
    return fill_nulls_in_order(
        replace_non_finite_with_null(df), order_col, columns, backward=True
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return replace_non_finite_with_null(df).filter(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in columns or df.columns)
    )


def count_missing_values(df: DataFrame) -> dict[str, int]:
    """Return the number of missing values in each column, in schema order."""
    counts_df = replace_non_finite_with_null(df).selectExpr(
        *[f"count_if({sql_name(name)} IS NULL)" for name in df.columns]
    )
    return dict(zip(df.columns, counts_df.first(), strict=True))


def drop_incomplete_columns(df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Drop columns with any missing value. Return the result and the missing count of every input column."""
    missing_counts = count_missing_values(df)
    return (
        df.select(
            *[sql_name(name) for name, count in missing_counts.items() if not count]
        ),
        missing_counts,
    )


def deduplicate_with_counts(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the first row and adding the row count as ``copies``."""
    dedup_cols = [sql_name(name) for name in df.columns if name != order_col]
    deduplicated_df = (
        replace_non_finite_with_null(df)
        .groupBy(*dedup_cols)
        .agg(F.min(order_col).alias(order_col), F.count("*").alias("copies"))
    )
    return deduplicated_df.select(*map(sql_name, df.columns), "copies")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the first row for each key by ``order_col``, even if later rows differ. Null is treated as a regular key."""
    return get_top_n_per_group(df, keys, [order_col], 1).drop("place")
