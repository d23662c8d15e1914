"""Order-dependent operations over whole tables: running totals, row numbers, forward/backward fill and top-N rows.

A window over a whole table, or over one large group, runs in a single task. To avoid that, rows are split into range
buckets of similar size. A small aggregate summarises everything before each bucket and is unioned in as a leading
marker row, so the windows can run per bucket. No join or broadcast is needed, and null group keys need no special case.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    desc,
    expr,
    first,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from tabrisk.runtime import materialize, get_parallelism

MAX_RANGE_BUCKETS = 20_000
BLOCK_ROWS = 65_536

_BUCKET_COL = "_slice"
_IS_DATA_COL = "_is_data"


def _add_range_bucket(df: DataFrame, order: str) -> DataFrame:
    """Add a bucket number that increases with the non-null numeric column ``order``. Equal values share a bucket."""
    num_buckets = min(4 * get_parallelism(df.sparkSession), MAX_RANGE_BUCKETS)
    sort_key_df = df.withColumn("_at", col(order).cast("double") + 0.0)
    quantiles = sort_key_df.approxQuantile(
        "_at",
        [index / num_buckets for index in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return (
        Bucketizer(splits=splits, inputCol="_at", outputCol=_BUCKET_COL)
        .transform(sort_key_df)
        .drop("_at")
    )


def _group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``. Without keys it uses a single partition, so the table must be small."""
    return Window.partitionBy(*keys or [lit(0)])


def _running_window(
    keys: Sequence[str], order: Sequence[Column | str], until: int = 0
) -> WindowSpec:
    return (
        _group_window(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, until)
    )


def _union_bucket_markers(
    rows: DataFrame,
    markers_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> tuple[DataFrame, WindowSpec]:
    """Return ``rows`` unioned with one marker row per bucket, and a running window that sorts the marker first."""
    combined_df = rows.withColumn(_IS_DATA_COL, lit(True)).unionByName(
        markers_df.withColumn(_IS_DATA_COL, lit(False)), allowMissingColumns=True
    )
    return combined_df, _running_window(keys, [_IS_DATA_COL, *order])


def add_running_totals(
    df: DataFrame, order: Sequence[str], weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum ``<weight>_through`` and the total ``<weight>_total`` for each weight column.

    Both are computed within the groups ``by``. ``order`` must be unique within a group and start with a non-null
    numeric column. ``df`` is read three times, so it should be materialized or cheap to recompute.
    """
    bucketed_df = _add_range_bucket(df, order[0])
    bucket_sums_df = bucketed_df.groupBy(*by, _BUCKET_COL).agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    markers_df = bucket_sums_df.select(
        *by,
        _BUCKET_COL,
        *[
            F.sum(name).over(_group_window(by)).alias(f"{name}_total")
            for name in weights
        ],
        *[
            F.sum(name).over(_running_window(by, [_BUCKET_COL], until=-1)).alias(name)
            for name in weights
        ],
    )
    combined_df, bucket_window = _union_bucket_markers(
        bucketed_df, markers_df, [*by, _BUCKET_COL], order
    )
    totals = {f"{name}_through": F.sum(name).over(bucket_window) for name in weights}
    totals |= {
        f"{name}_total": first(f"{name}_total").over(bucket_window) for name in weights
    }
    return (
        combined_df.withColumns(totals)
        .filter(_IS_DATA_COL)
        .drop(_BUCKET_COL, _IS_DATA_COL)
    )


def add_row_numbers(df: DataFrame, order: str, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers as the column ``name``, ordered by the unique numeric column ``order``."""
    numbered_df = add_running_totals(df.withColumn("_row", lit(1)), [order], ["_row"])
    return numbered_df.withColumnRenamed("_row_through", name).drop(
        "_row", "_row_total"
    )


def add_nested_row_numbers(
    df: DataFrame, outer_column: str, inner_column: str, name: str
) -> DataFrame:
    """Like :func:`add_row_numbers`, but ordered by ``outer_column`` and then ``inner_column``.

    ``inner_column`` must be an integer that is unique within each outer value, such as a line number. Rows are counted
    in blocks of ``inner_column``, so a heavily skewed outer value is still distributed over many tasks.
    """
    blocked_df = df.withColumn(
        "_block", call_function("div", col(inner_column), lit(BLOCK_ROWS))
    )
    keys = [outer_column, "_block"]
    block_counts_df = add_running_totals(
        materialize(blocked_df.groupBy(*keys).count()), keys, ["count"]
    )
    markers_df = block_counts_df.select(
        *keys, expr("count_through - count").alias(name)
    )
    combined_df, block_window = _union_bucket_markers(
        blocked_df.withColumn(name, lit(1)), markers_df, keys, [inner_column]
    )
    return (
        combined_df.withColumn(name, F.sum(name).over(block_window))
        .filter(_IS_DATA_COL)
        .drop("_block", _IS_DATA_COL)
    )


def fill_nulls_in_order(
    df: DataFrame, order: str, columns: Sequence[str], backward: bool = False
) -> DataFrame:
    """Forward-fill nulls along the unique numeric column ``order``, or backward-fill them if ``backward`` is set."""
    sort_direction, last_value_by = (desc, min_by) if backward else (asc, max_by)

    def fill_over_window(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in columns}
        )

    bucketed_df = _add_range_bucket(df, order)
    last_values_df = bucketed_df.groupBy(_BUCKET_COL).agg(
        *[
            last_value_by(name, when(col(name).isNotNull(), col(order))).alias(name)
            for name in columns
        ]
    )
    markers_df = fill_over_window(
        last_values_df, _running_window([], [sort_direction(_BUCKET_COL)], until=-1)
    )
    combined_df, bucket_window = _union_bucket_markers(
        bucketed_df, markers_df, [_BUCKET_COL], [sort_direction(order)]
    )
    return (
        fill_over_window(combined_df, bucket_window)
        .filter(_IS_DATA_COL)
        .drop(_BUCKET_COL, _IS_DATA_COL)
    )


def get_top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered in ``place``. The limit is applied before the window."""
    row_number = F.row_number().over(_group_window([]).orderBy(*order))
    return df.orderBy(*order).limit(count).select(row_number.alias("place"), "*")


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered in ``place``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)
