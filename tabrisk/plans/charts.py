"""Aggregated chart data. Each result is small enough to plot, regardless of the size of the source table."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import labelled
from tabrisk.operators import distributions
from tabrisk.operators.statistics import describe
from tabrisk.plans.reports import COMPARED_MEASURES
from tabrisk.sources.tables import read_table

_CLASS_GROUP_KEYS = ["credit_risk_label"]


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of loan amounts for good and bad credit risks, using 35 shared bins."""
    loans = labelled(read_table(spark, data_dir, "applicants"))
    return distributions.compute_histogram(
        loans, "credit_amount", 35, _CLASS_GROUP_KEYS
    ).withColumnRenamed("n", "applicants")


def fixed_range_histogram(
    spark: SparkSession,
    data_dir: str,
    span: tuple[float, float] = (0, 100),
    bins: int = 10,
) -> DataFrame:
    """Return a histogram of applicant ages in equal-width bins over ``span``. Ages outside it are excluded."""
    age_histogram = distributions.compute_histogram(
        read_table(spark, data_dir, "applicants"), "age_years", bins, span=span
    )
    return age_histogram.withColumnRenamed("n", "applicants")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of age, amount and term for good and bad credit risks."""
    stats = describe(
        labelled(read_table(spark, data_dir, "applicants")),
        COMPARED_MEASURES,
        _CLASS_GROUP_KEYS,
    )
    return stats.selectExpr(
        "feature",
        *_CLASS_GROUP_KEYS,
        "n",
        "q1",
        "median AS q2",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers"
    )


def pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise 2D histograms of age, amount and term for bubble plots sized by the mean installment rate."""
    loans = labelled(read_table(spark, data_dir, "applicants"))
    histograms = distributions.compute_pairwise_histograms(
        loans, COMPARED_MEASURES, 20, _CLASS_GROUP_KEYS, size="installment_rate"
    )
    return histograms.toDF(
        "feature_x",
        "feature_y",
        *_CLASS_GROUP_KEYS,
        "bin_x",
        "bin_y",
        "applicants",
        "mean_installment_rate"
    )


def kde_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of bill totals."""
    return distributions.estimate_density(
        read_table(spark, data_dir, "bills"), "total_bill"
    )


def kde_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a joint kernel density estimate of bill total and tip."""
    return distributions.estimate_joint_density(
        read_table(spark, data_dir, "bills"), "total_bill", "tip"
    )


def violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violin plot statistics of bill totals per day of the week."""
    stats = distributions.compute_violin_stats(
        read_table(spark, data_dir, "bills"), "total_bill", ["day_name"]
    )
    return stats.withColumnsRenamed({"mean": "mean_value", "median": "median_value"})
