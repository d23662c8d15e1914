"""Least-squares regressions of tip on bill total and of credit amount on the other numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabrisk.credit import NUMERIC_COLUMNS
from tabrisk.operators import regression
from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.runtime import local_frame
from tabrisk.sources.tables import read_table


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tip on bill total and return the predicted tip and residual for each bill."""
    bills_df = drop_incomplete_rows(
        read_table(spark, data_dir, "bills"), ["total_bill"]
    )
    model = regression.fit_simple_regression(bills_df, "tip", "total_bill")
    return bills_df.select(
        "row_id",
        model.prediction().alias("predicted_tip"),
        (col("tip") - model.prediction()).alias("residual"),
        lit(model.weights["total_bill"]).cast("double").alias("slope"),
        lit(model.intercept).cast("double").alias("intercept"),
    )


def least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress credit amount on the six other numeric features and return the coefficients."""
    feature_cols = [name for name in NUMERIC_COLUMNS if name != "credit_amount"]
    model = regression.fit_least_squares(
        read_table(spark, data_dir, "applicants"), "credit_amount", feature_cols
    )
    rows = [
        (term, coefficient, model.equations, model.residual_norm)
        for term, coefficient in {"intercept": model.intercept, **model.weights}.items()
    ]
    return local_frame(
        spark,
        rows,
        "term string, coefficient double, equations bigint, residual_norm double",
    )
