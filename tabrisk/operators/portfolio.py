"""Human-readable views of a credit portfolio and its bad rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    row_number,
    spark_partition_id,
)

from tabrisk.credit import CATEGORICAL_COLUMNS, LABEL_COLUMN
from tabrisk.functions.literals import map_lookup
from tabrisk.functions.numbers import percent, rounded_ratio
from tabrisk.operators.ordering import add_running_totals
from tabrisk.operators.reshape import unpivot_columns
from tabrisk.runtime import materialize
from tabrisk.sources.codebook import Codebook


def decode(
    df: DataFrame, codebook: Codebook, columns: Sequence[str], keep_unknown: bool = True
) -> DataFrame:
    """Replace codes with their codebook meanings. Undocumented codes are kept if ``keep_unknown``, else set to null."""

    def decode_column(name: str) -> Column:
        decoded = map_lookup(codebook.of(name), col(name))
        return coalesce(decoded, name) if keep_unknown else decoded

    return df.withColumns({name: decode_column(name) for name in columns})


def compute_bad_rates(
    labelled_df: DataFrame,
    by: Sequence[str],
    digits: int | None = None,
    mean_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the applicant count, bad risk count, bad risk percentage and means of ``mean_columns`` per group.

    If ``digits`` is given, the percentage is rounded half up to that many decimal places.
    """
    means = {f"average_{name}": avg(name) for name in mean_columns}
    agg_exprs = {
        "applicants": count("*"),
        "bad_risk_count": F.sum(LABEL_COLUMN),
        **means,
    }
    stats_df = labelled_df.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    bad_count = col("bad_risk_count")
    applicant_count = col("applicants")
    bad_rate = (
        percent(bad_count, applicant_count)
        if digits is None
        else rounded_ratio(100 * bad_count, applicant_count, digits)
    )
    return stats_df.select(
        *by, applicant_count, bad_count, bad_rate.alias("bad_risk_percent"), *means
    )


def compute_bad_rates_per_value(
    labelled_df: DataFrame, columns: Sequence[str], digits: int | None = None
) -> DataFrame:
    """Apply :func:`compute_bad_rates` to every non-null ``value`` of each ``feature`` in a single pass."""
    unpivoted_df = unpivot_columns(
        labelled_df, columns, "string", keep=[LABEL_COLUMN]
    ).filter("value IS NOT NULL")
    return compute_bad_rates(unpivoted_df, ["feature", "value"], digits)


def rank_by_rate(rates_df: DataFrame) -> DataFrame:
    """Add ``rate_rank`` to the output of :func:`compute_bad_rates_per_value`.

    Values are ranked within each feature by ascending bad rate, with ties broken by value. Dirty data can have
    unbounded cardinality, so ranking uses range partitions rather than a single window per feature.
    """
    sort_columns = ["bad_risk_percent", "value"]
    partitioned_df = materialize(
        rates_df.repartitionByRange(*sort_columns).withColumn(
            "part", spark_partition_id()
        )
    )
    partition_counts_df = add_running_totals(
        partitioned_df.groupBy("feature", "part").count(),
        ["part"],
        ["count"],
        ["feature"],
    )
    rank_in_partition = row_number().over(
        Window.partitionBy("feature", "part").orderBy(*sort_columns)
    )
    joined_df = partitioned_df.join(partition_counts_df, ["feature", "part"])
    return joined_df.select(
        *rates_df.columns,
        (F.expr("count_through - count") + rank_in_partition)
        .cast("int")
        .alias("rate_rank"),
    )


def build_code_dictionary(
    df: DataFrame, codebook_df: DataFrame, field_specs_df: DataFrame
) -> DataFrame:
    """Return every documented or observed code with its row count, status, meaning and display label."""
    unpivoted_df = unpivot_columns(df, CATEGORICAL_COLUMNS, "string").filter(
        "value IS NOT NULL"
    )
    observed_df = unpivoted_df.groupBy("feature", col("value").alias("code")).count()
    documented_df = codebook_df.selectExpr(
        "feature", "code", "meaning", "coalesce(plain_wording, meaning) AS wording"
    )
    codes_df = observed_df.join(documented_df, ["feature", "code"], "full")
    return codes_df.join(
        field_specs_df.select("feature", "field_no"), "feature", "left"
    ).selectExpr(
        "feature",
        "code",
        "field_no",
        "coalesce(count, 0) AS observed_rows",
        "CASE WHEN meaning IS NULL THEN 'undocumented' WHEN count IS NULL THEN 'unused' ELSE 'observed' END AS status",
        "meaning",
        "concat(upper(left(wording, 1)), substr(wording, 2)) AS display_label",
    )
