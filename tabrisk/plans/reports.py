"""Data quality and exploratory data analysis (EDA) reports on the raw input files.

Each report is a long-format table with columns ``section``, ``feature``, ``item`` and ``figure``. Nearly all metrics
are derived from a single pass that computes value counts for every column.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabrisk.credit import (
    BAD,
    CATEGORICAL_COLUMNS,
    CREDIT_COLUMNS,
    GOOD,
    NUMERIC_COLUMNS,
    TARGET_COLUMN,
)
from tabrisk.operators.profiling import count_column_values, summarize_quality
from tabrisk.operators.reshape import add_missing_categories
from tabrisk.operators.statistics import compute_location_stats, summarize
from tabrisk.operators.validation import Verdict, lines_verdict
from tabrisk.plans.ingest import admit_sound_records, quarantine
from tabrisk.runtime import materialize, new_run_dir, repartition_if_needed
from tabrisk.sources import raw_text
from tabrisk.sources.codebook import read_codebook
from tabrisk.sources.json_lines import write_json
from tabrisk.sources.storage import (
    child,
    publishing,
    validate_destination_outside_source,
    write_json_document,
    write_table,
)
from tabrisk.sources.tables import table_path

# Numeric features whose means are compared between the good and bad risk classes.
COMPARED_MEASURES = ("age_years", "credit_amount", "duration_months")

_CLASS_CODES = {"good": GOOD, "bad": BAD}


def _build_feature_metrics(
    feature_stats_df: DataFrame, **sections: Mapping[str, str]
) -> DataFrame:
    """Unpivot one row per ``feature`` into report rows; each section maps item names to SQL expressions."""
    struct_exprs = [
        f"('{section}' AS section, feature, '{item}' AS item, double({sql}) AS figure)"
        for section, metric_exprs in sections.items()
        for item, sql in metric_exprs.items()
    ]
    return feature_stats_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def _build_code_metrics(code_stats_df: DataFrame, **sections: str) -> DataFrame:
    """Unpivot one row per ``feature`` and ``code`` into report rows, using the code as the item name."""
    struct_exprs = [
        f"('{name}' AS section, feature, code AS item, double({sql}) AS figure)"
        for name, sql in sections.items()
    ]
    return code_stats_df.filter("code IS NOT NULL").selectExpr(
        f"inline(array({', '.join(struct_exprs)}))"
    )


def _sum_if_sql(condition: str, value_expr: str = "n") -> str:
    return f"coalesce(sum(IF({condition}, {value_expr}, 0)), 0)"


def compute_quality_metrics(records_df: DataFrame, invalid_row_count: int) -> DataFrame:
    """Compute completeness, duplicates, column profiles, code counts, class balance and ranges for parsed records."""
    counts_df = count_column_values(
        records_df, CATEGORICAL_COLUMNS, [*NUMERIC_COLUMNS, TARGET_COLUMN]
    )
    overview_df = summarize_quality(records_df.select(*CREDIT_COLUMNS)).withColumn(
        "feature", lit("all")
    )
    overview_exprs = {"rows": "row_count", "unsound_rows": str(invalid_row_count)}
    overview_exprs |= {
        name: name
        for name in ("missing_cells", "completeness_percent", "duplicate_rows")
    }

    is_missing = "code IS NULL AND value IS NULL"
    column_stats_df = counts_df.groupBy("feature").agg(
        expr(f"{_sum_if_sql(is_missing)} AS gaps"),
        expr(f"count_if(NOT ({is_missing})) AS seen"),
    )
    class_counts_df = counts_df.filter(col("feature") == TARGET_COLUMN).selectExpr(
        f"'{TARGET_COLUMN}' AS feature",
        "sum(n) AS n",
        *[
            f"{_sum_if_sql(f'value = {code}')} AS {name}"
            for name, code in _CLASS_CODES.items()
        ],
    )
    class_balance_exprs = {f"{name}_count": name for name in _CLASS_CODES} | {
        f"{name}_percent": f"100D * {name} / n" for name in _CLASS_CODES
    }
    ranges_df = compute_location_stats(
        counts_df.filter(
            col("feature").isin(*NUMERIC_COLUMNS) & col("value").isNotNull()
        )
    )
    section_dfs = [
        _build_feature_metrics(overview_df, overview=overview_exprs),
        _build_feature_metrics(
            add_missing_categories(
                column_stats_df, "feature", CREDIT_COLUMNS, ["gaps", "seen"]
            ),
            column={"missing": "gaps", "distinct": "seen"},
        ),
        _build_code_metrics(counts_df, code="n"),
        _build_feature_metrics(class_counts_df, target=class_balance_exprs),
        _build_feature_metrics(
            add_missing_categories(ranges_df, "feature", NUMERIC_COLUMNS),
            numeric={name: name for name in ("min", "mean", "median", "max")},
        ),
    ]
    return reduce(DataFrame.union, section_dfs)


def compute_exploratory_metrics(records_df: DataFrame) -> DataFrame:
    """Compute class balance, summary stats, outliers, target correlations and per-code bad rates for valid records."""
    counts_df = count_column_values(
        records_df, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, by=[TARGET_COLUMN]
    )
    is_bad = f"{TARGET_COLUMN} = {BAD}"
    pooled_counts_df = materialize(
        counts_df.groupBy("feature", "code", "value").agg(
            F.sum("n").alias("n"), expr(f"{_sum_if_sql(is_bad)} AS bad")
        )
    )
    numeric_counts_df = pooled_counts_df.filter("value IS NOT NULL")
    bad_risk_stats_df = numeric_counts_df.groupBy("feature").agg(
        F.sum("bad").alias("bad"),
        expr("try_divide(sum(bad * value), sum(bad)) AS bad_mean"),
    )
    numeric_stats_df = add_missing_categories(
        summarize(numeric_counts_df.drop("bad")).join(bad_risk_stats_df, "feature"),
        "feature",
        NUMERIC_COLUMNS,
        ["n", "outliers"],
    )
    numeric_metrics_df = _build_feature_metrics(
        numeric_stats_df,
        numeric={
            "count": "n",
            **{
                name: name
                for name in ("mean", "std", "min", "q1", "median", "q3", "max")
            },
        },
        outlier={
            "lower_fence": "lower_fence",
            "upper_fence": "upper_fence",
            "count": "outliers",
        },
        # Point-biserial correlation: for a 0/1 target, Pearson's r is the scaled difference between the bad-risk
        # mean and the overall mean.
        correlation={
            "pearson": "try_divide(bad_mean - mean, std) * sqrt(try_divide(bad, n - bad) * try_divide(n, n - 1))"
        },
    )
    code_metrics_df = _build_code_metrics(
        pooled_counts_df, code_count="n", code_bad_percent="100D * bad / n"
    )
    return (
        _compute_class_metrics(counts_df)
        .union(numeric_metrics_df)
        .union(code_metrics_df)
    )


def _compute_class_metrics(counts_df: DataFrame) -> DataFrame:
    is_first_feature = f"feature = '{NUMERIC_COLUMNS[0]}'"
    class_structs = []
    for name, code in _CLASS_CODES.items():
        in_class = f"{TARGET_COLUMN} = {code}"
        sum_exprs = [
            _sum_if_sql(f"{in_class} AND feature = '{feature}'", "n * value")
            + f" AS {feature}"
            for feature in COMPARED_MEASURES
        ]
        class_structs.append(
            f"('{name}' AS feature, {_sum_if_sql(f'{in_class} AND {is_first_feature}')} AS n, {', '.join(sum_exprs)})"
        )
    totals_df = counts_df.selectExpr(
        f"{_sum_if_sql(is_first_feature)} AS everyone",
        f"array({', '.join(class_structs)}) AS classes",
    )
    metric_exprs = {"count": "n", "percent": "try_divide(100D * n, everyone)"}
    metric_exprs |= {
        f"mean_{feature}": f"try_divide({feature}, n)" for feature in COMPARED_MEASURES
    }
    return _build_feature_metrics(
        totals_df.selectExpr("everyone", "inline(classes)"), **{"class": metric_exprs}
    )


def _publish_report(
    metrics_df: DataFrame,
    rounding_expr: Column,
    validation_result: Verdict,
    destination: str,
) -> None:
    spark = metrics_df.sparkSession
    with publishing(spark, destination) as staging_dir:
        rounded_df = (
            metrics_df.withColumn("figure", rounding_expr)
            .hint("rebalance")
            .sortWithinPartitions("section", "feature", "item")
        )
        write_json(rounded_df, child(staging_dir, "figures"))
        write_json_document(
            spark,
            child(staging_dir, "validation.json"),
            validation_result.as_document(),
        )


def report_quality(
    spark: SparkSession,
    raw_path: str,
    data_dir: str,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Profile all parsed lines and publish ``quality_report``; with ``strict``, fail fast if any line is invalid."""
    validate_destination_outside_source(spark, output_dir, raw_path)
    lines_df = repartition_if_needed(raw_text.read_raw_lines(spark, raw_path))
    checked_df = write_table(
        raw_text.examined_lines(lines_df, read_codebook(spark, data_dir)),
        new_run_dir(spark, "lines"),
    )
    invalid_df = checked_df.filter("reason IS NOT NULL").select(
        *lines_df.columns, "reason", "parsed"
    )
    line_validation = lines_verdict(invalid_df)
    if strict:
        line_validation.enforce()
    quarantine(invalid_df.filter("NOT parsed").drop("parsed"), output_dir, "quality")
    metrics_df = materialize(
        compute_quality_metrics(
            checked_df.filter("parsed"), invalid_df.filter("parsed").count()
        )
    )
    duplicate_count = int(
        metrics_df.filter("section = 'overview' AND item = 'duplicate_rows'")
        .first()
        .figure
    )
    validation_result = Verdict(
        line_validation.errors,
        (f"{duplicate_count} rows repeat an earlier one",) if duplicate_count else (),
    )
    _publish_report(
        metrics_df,
        F.round("figure", 2),
        validation_result,
        child(output_dir, "quality_report"),
    )
    return metrics_df


def report_exploration(
    spark: SparkSession,
    raw_path: str,
    data_dir: str,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Analyze all valid lines and publish ``eda_report``; with ``strict``, fail fast if any line is invalid."""
    codebook = read_codebook(spark, data_dir)
    valid_df, rejected_df = admit_sound_records(
        spark, raw_path, codebook, output_dir, "eda", strict
    )
    metrics_df = materialize(compute_exploratory_metrics(valid_df))
    rounding_expr = expr(
        "IF(section = 'correlation', round(figure, 4), round(figure, 2))"
    )
    _publish_report(
        metrics_df,
        rounding_expr,
        lines_verdict(rejected_df),
        child(output_dir, "eda_report"),
    )
    return metrics_df


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality report on all raw input and return its unrounded metrics."""
    return report_quality(
        spark,
        table_path(data_dir, "raw_lines"),
        data_dir,
        new_run_dir(spark, "reports"),
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the EDA report on all raw input and return its unrounded metrics."""
    return report_exploration(
        spark,
        table_path(data_dir, "raw_lines"),
        data_dir,
        new_run_dir(spark, "reports"),
    )
