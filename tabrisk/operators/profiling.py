"""Data profiling: completeness, duplicates, type inference and category frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    regexp_replace,
    when,
)

from tabrisk.functions.literals import map_lookup, sql_name, sql_text
from tabrisk.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, percent
from tabrisk.operators.joins import null_safe_join
from tabrisk.operators.reshape import (
    add_missing_categories,
    replace_non_finite_with_null,
    unpivot_columns,
)
from tabrisk.runtime import materialize


def summarize_quality(df: DataFrame) -> DataFrame:
    """Return one row with the row, column, missing cell and duplicate row counts, and the completeness percentage.

    The first occurrence of a row does not count as a duplicate. Completeness is 0 for an empty table.
    """
    columns = [sql_name(name) for name in df.columns]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
    distinct_rows = (
        replace_non_finite_with_null(df)
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
    )
    totals = distinct_rows.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"{len(columns)} AS column_count",
        f"coalesce(sum(_copies * ({null_count_sql})), 0) AS missing_cells",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )
    completeness_sql = (
        "coalesce(100 * (1 - try_divide(missing_cells, row_count * column_count)), 0)"
    )
    return totals.selectExpr("*", f"{completeness_sql} AS completeness_percent")


def count_column_values(
    df: DataFrame,
    string_cols: Sequence[str],
    numeric_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute and materialize the value counts of string and numeric columns in a single pass.

    Each row has the ``feature``, a string ``code`` or numeric ``value`` (both null for missing cells) and count ``n``.
    """
    structs = [
        f"({sql_text(name)} AS feature, {sql_name(name)} AS code, double(NULL) AS value)"
        for name in string_cols
    ]
    structs += [
        f"({sql_text(name)} AS feature, string(NULL) AS code, double({sql_name(name)}) AS value)"
        for name in numeric_cols
    ]
    unpivoted = replace_non_finite_with_null(df).selectExpr(
        *map(sql_name, by), f"inline(array({', '.join(structs)}))"
    )
    return materialize(unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n")))


def _count_text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_columns(df, columns, "string")
        .groupBy("feature", "value")
        .agg(count("*").alias("n"))
    )


def _align_stats_to_columns(
    df: DataFrame, stats: DataFrame, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Return one row of ``stats`` for every column of ``df``, labelled with its name and one-based position."""
    positions = {name: index for index, name in enumerate(df.columns, 1)}
    return add_missing_categories(stats, "feature", df.columns, zero_fill_cols).select(
        col("feature").alias("column_name"),
        map_lookup(positions, col("feature"), "int").alias("column_no"),
        *stats.columns[1:],
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing value count and exact distinct count."""
    stats = _count_text_values(replace_non_finite_with_null(df), df.columns).groupBy(
        "feature"
    )
    stats = stats.agg(
        expr("sum(IF(value IS NULL, n, 0)) AS missing_values"),
        count("value").alias("distinct_values"),
    )
    profile = _align_stats_to_columns(df, stats, ["missing_values", "distinct_values"])
    return profile.withColumn(
        "data_type", map_lookup(dict(df.dtypes), col("column_name"))
    )


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer each string column's ``kind`` (integer, float or text) and count its filled, empty and distinct values.

    All rows are scanned, and distinct numbers are counted by numeric value rather than by string representation.
    """
    value = col("value")
    value_counts = _count_text_values(raw_df, raw_df.columns).withColumn(
        "breadth",
        when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .when(value != "", 3),
    )
    normalized_integer = regexp_replace(
        regexp_replace(value, r"\A(?:\+|(-))?0*", "$1"), r"\A-\z", ""
    )
    column_counts = value_counts.groupBy("feature").agg(
        F.max("breadth").alias("breadth"),
        expr("sum(IF(breadth IS NULL, 0, n)) AS filled_rows"),
        expr("sum(IF(breadth IS NULL, n, 0)) AS empty_rows"),
        array(
            count_distinct(when(col("breadth") == 1, normalized_integer)),
            count_distinct(when(col("breadth") <= 2, value).cast("double")),
            count("breadth"),
        ).alias("distinct_by_kind"),
    )
    stats = column_counts.selectExpr(
        "feature",
        "elt(breadth, 'integer', 'float', 'text') AS kind",
        "filled_rows",
        "empty_rows",
        "element_at(distinct_by_kind, breadth) AS distinct_values",
    )
    return _align_stats_to_columns(
        raw_df, stats, ["filled_rows", "empty_rows", "distinct_values"]
    )


def cast_to_inferred_types(raw_df: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast string columns to the ``inferred_types`` returned by :func:`infer_column_types`."""
    sql_types = {"integer": "bigint", "float": "double"}
    numeric_cols = (
        inferred_types.filter(col("kind").isin(*sql_types))
        .select("column_name", "kind")
        .collect()
    )
    return raw_df.withColumns(
        {
            name: expr(f"{sql_types[kind]}(nullif({sql_name(name)}, ''))")
            for name, kind in numeric_cols
        }
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of every non-null value of each categorical column."""
    counts = materialize(_count_text_values(df, columns).filter("value IS NOT NULL"))
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    return null_safe_join(counts, totals, ["feature"]).select(
        "feature", "value", "n", percent(col("n"), col("total")).alias("percent")
    )


def crosstab(df: DataFrame, row_feature: str, column_feature: str) -> DataFrame:
    """Count each pair of non-null categories, with its percentage of the row total and of the grand total."""
    counts = materialize(
        df.dropna(subset=[row_feature, column_feature])
        .groupBy(row_feature, column_feature)
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy(row_feature).agg(F.sum("n").alias("total"))
    return null_safe_join(counts, totals, [row_feature]).select(
        row_feature,
        column_feature,
        "n",
        percent(col("n"), col("total")).alias(f"percent_of_{row_feature}"),
        percent(col("n"), counts.agg(F.sum("n")).scalar()).alias("percent_of_all"),
    )
