"""Borrower segmentation by loan duration, credit amount and age."""

from pyspark.sql import DataFrame, SparkSession

from tabrisk.credit import ID_COLUMN
from tabrisk.operators import clustering
from tabrisk.runtime import new_run_dir
from tabrisk.sources.storage import child, publishing, read_parquet, write_table
from tabrisk.sources.tables import read_table, table_path

SEGMENT_FEATURES = ("duration_months", "credit_amount", "age_years")


def publish_hierarchy(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Run Ward clustering and publish the assignments as ``segments`` and the dendrogram as ``merge_tree``."""
    segments_df, merges_df = clustering.assign_ward_segments(
        read_parquet(spark, source), ID_COLUMN, SEGMENT_FEATURES, levels=[8, 3]
    )
    with publishing(spark, destination) as staging_dir:
        write_table(merges_df.coalesce(1), child(staging_dir, "merge_tree"))
        return write_table(segments_df, child(staging_dir, "segments"))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's k-means segment (k=3, numbered by ascending amount) and distance to its centroid."""
    applicants_df = read_table(spark, data_dir, "applicants")
    return clustering.assign_kmeans_segments(
        applicants_df, ID_COLUMN, SEGMENT_FEATURES, 3, number_by="credit_amount"
    ).selectExpr(
        ID_COLUMN,
        "segment",
        "centre[0] AS centre_duration",
        "centre[1] AS centre_amount",
        "centre[2] AS centre_age",
        "distance",
    )


def ward_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's initial cluster and Ward segments at the eight- and three-cluster levels."""
    return publish_hierarchy(
        spark, table_path(data_dir, "applicants"), new_run_dir(spark, "hierarchy")
    )
