"""Descriptive statistics, correlations and hypothesis tests on the bills and the portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tabrisk.credit import LABEL_COLUMN, NUMERIC_COLUMNS, labelled
from tabrisk.operators import correlation, profiling, significance, statistics
from tabrisk.operators.bootstrap import bootstrap_means
from tabrisk.operators.ordering import get_top_n
from tabrisk.plans.cleaning import BILL_NUMERIC_COLUMNS
from tabrisk.plans.reports import COMPARED_MEASURES
from tabrisk.runtime import repartition_if_needed
from tabrisk.sources.tables import read_table

PLANNED_AMOUNT = 3300


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants").select(*NUMERIC_COLUMNS)


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of each numeric bill column."""
    stats_df = statistics.compute_central_tendency(
        read_table(spark, data_dir, "bills"), BILL_NUMERIC_COLUMNS
    )
    return stats_df.toDF("feature", "n", "mean_value", "median_value", "mode_value")


def dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, variance, standard deviation and interquartile range of each numeric bill column."""
    return statistics.describe(
        read_table(spark, data_dir, "bills"), BILL_NUMERIC_COLUMNS
    ).selectExpr(
        "feature",
        "n",
        "max - min AS value_range",
        "variance AS sample_variance",
        "std AS sample_std",
        "q3 - q1 AS iqr",
    )


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each numeric bill column."""
    return statistics.compute_distribution_shape(
        read_table(spark, data_dir, "bills"), BILL_NUMERIC_COLUMNS
    )


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate bills by the payer's sex and smoker status, with counts and proportions."""
    return profiling.crosstab(read_table(spark, data_dir, "bills"), "sex", "smoker")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric feature."""
    summary_df = statistics.describe(_read_measures(spark, data_dir), NUMERIC_COLUMNS)
    return summary_df.select(
        "feature", "n", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values strictly outside each numeric feature's IQR fences, using interpolated quartiles."""
    summary_df = statistics.describe(_read_measures(spark, data_dir), NUMERIC_COLUMNS)
    return summary_df.select(
        "feature", "q1", "q3", "lower_fence", "upper_fence", "outliers"
    )


def iqr_outliers_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the low and high outliers of each numeric feature, using midpoint quartiles and inclusive fences."""
    return statistics.count_midpoint_outliers(
        _read_measures(spark, data_dir), NUMERIC_COLUMNS
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric features."""
    return correlation.compute_pearson_matrix(
        repartition_if_needed(_read_measures(spark, data_dir)), NUMERIC_COLUMNS
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation and p-value for every pair of numeric features."""
    return correlation.compute_spearman_matrix(
        repartition_if_needed(_read_measures(spark, data_dir)), NUMERIC_COLUMNS
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by absolute Pearson correlation with the bad-risk label."""
    pairs_df = correlation.compute_pearson(
        labelled(read_table(spark, data_dir, "applicants")),
        [(name, LABEL_COLUMN) for name in NUMERIC_COLUMNS],
    )
    correlations_df = pairs_df.selectExpr("feature_a AS feature", "n", "pearson_r")
    return get_top_n(
        correlations_df, [F.abs("pearson_r").desc(), "feature"], len(NUMERIC_COLUMNS)
    )


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, credit amount and loan duration for each risk class."""
    grouped_by_class = labelled(read_table(spark, data_dir, "applicants")).groupBy(
        "credit_risk_label"
    )
    return grouped_by_class.agg(
        count("*").alias("applicants"),
        *[avg(name).alias(f"mean_{name}") for name in COMPARED_MEASURES],
    )


def group_means_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean credit amount per loan purpose, with a 95% bootstrap confidence interval."""
    means_df = bootstrap_means(
        read_table(spark, data_dir, "applicants"), "credit_amount", "purpose"
    )
    return means_df.withColumnRenamed("mean", "mean_amount")


def approx_branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and distinct count of credit amounts per branch."""
    profile_df = statistics.compute_approx_profile(
        read_table(spark, data_dir, "applicants"), "credit_amount", ["branch_id"]
    )
    return profile_df.withColumnsRenamed(
        {
            "min": "min_amount",
            "max": "max_amount",
            "distinct_values": "distinct_amounts",
        }
    )


def branch_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-sample z-test of each branch's mean credit amount against ``PLANNED_AMOUNT``."""
    results_df = significance.z_test(
        read_table(spark, data_dir, "applicants"),
        "credit_amount",
        PLANNED_AMOUNT,
        ["branch_id"],
    )
    return results_df.withColumnRenamed("mean", "mean_amount")


def branch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample t-test per branch comparing the mean credit amount of bad and good loans."""
    loans_df = labelled(read_table(spark, data_dir, "applicants"))
    results_df = significance.t_test(
        loans_df, "credit_amount", col(LABEL_COLUMN) == 1, ["branch_id"]
    )
    return results_df.withColumnsRenamed({"n_first": "n_bad", "n_second": "n_good"})


def branch_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binomial probability of each branch's bad loan count, given the portfolio's bad rate."""
    loans_df = labelled(read_table(spark, data_dir, "applicants"))
    likelihoods_df = significance.binomial_likelihood(
        loans_df, col(LABEL_COLUMN) == 1, ["branch_id"]
    )
    return likelihoods_df.withColumnsRenamed(
        {"events": "bad_count", "rate": "overall_rate"}
    )
