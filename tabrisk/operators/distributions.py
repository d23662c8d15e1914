"""Compute the data for histograms, pair plots, density curves, contour plots and violin plots."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    std,
    struct,
)

from tabrisk.functions.literals import sql_double, sql_name
from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.operators.joins import null_safe_join
from tabrisk.operators.reshape import add_pair_names, unpivot_pairs
from tabrisk.operators.statistics import count_numeric_values, summarize
from tabrisk.runtime import local_frame, materialize, get_parallelism

# A Gaussian density underflows to 0 in double precision at this many standard deviations, so skipping points beyond
# that is lossless.
_KERNEL_UNDERFLOW_SIGMAS = 39

# Cell width for binning rows and kernel truncation radius in the joint density, both in kernel standard deviations.
# Binning changes a density by at most width^2 / 4, or 0.1%, of the peak; the truncated tail is 2e-8 of the peak.
_CELL_WIDTH = 1 / 16
_KERNEL_CUTOFF_SIGMAS = 6


def bin_number(column: str, low: float | None, high: float | None, bins: int) -> Column:
    """Return the equal-width bin index between ``low`` and ``high``. The last bin is closed; exact for integers."""
    if low == high:
        return lit(0)
    value_sql = sql_name(column)
    if isinstance(low, int) and isinstance(high, int):
        overflow_safe_sql = (
            value_sql
            if bins * (high - low) < 2**63
            else f"CAST({value_sql} AS decimal(20, 0))"
        )
        index_sql = f"({bins} * ({overflow_safe_sql} - bigint({low}))) div {high - low}"
    else:
        index_sql = f"floor({bins} * ({value_sql} - {sql_double(low)}) / {sql_double(high - low)})"
    return expr(f"int(least({index_sql}, {bins - 1}))")


def compute_histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Return row counts ``n`` for equal-width bins shared by all groups, including empty bins.

    The bins cover the column's range by default. If ``span`` is given, they cover it and values outside are ignored.
    """
    complete_df = drop_incomplete_rows(df, [column])
    low, high = (
        map(float, span)
        if span
        else complete_df.agg(F.min(column), F.max(column)).first()
    )
    binned_df = complete_df.filter(col(column).between(low, high)).select(
        *by, bin_number(column, low, high, bins).alias("bin")
    )
    bin_counts = binned_df.groupBy(*by, "bin").count().groupBy(*by)
    bin_counts = bin_counts.agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    start_sql = sql_double(low or 0)
    range_sql = sql_double((high or 0) - (low or 0))
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    ).selectExpr(
        *by,
        "bin_no",
        f"{start_sql} + bin_no * {range_sql} / {bins} AS bin_start",
        f"{start_sql} + (bin_no + 1) * {range_sql} / {bins} AS bin_end",
        "coalesce(counts[bin_no], 0) AS n",
    )


def compute_pairwise_histograms(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str], size: str
) -> DataFrame:
    """Return the non-empty 2D bins for each column pair and group, with their row count ``n`` and ``mean_size``."""
    complete_df = drop_incomplete_rows(df, columns).withColumn("_size", col(size))
    ranges = complete_df.agg(
        *[struct(F.min(name), F.max(name)) for name in columns]
    ).first()
    binned_df = complete_df.withColumns(
        {
            name: bin_number(name, *bounds, bins)
            for name, bounds in zip(columns, ranges, strict=True)
        }
    )
    pairs = list(combinations(sorted(columns), 2))
    grouped_bins = unpivot_pairs(binned_df, pairs, [*by, "_size"]).groupBy(
        "pair", *by, expr("int(x) AS bin_x"), expr("int(y) AS bin_y")
    )
    return add_pair_names(
        grouped_bins.agg(count("*").alias("n"), avg("_size").alias("mean_size")),
        pairs,
        "inner",
    )


def estimate_density(
    df: DataFrame, column: str, num_points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Evaluate a Gaussian KDE at ``num_points`` grid points, extending ``margin`` bandwidths beyond the data range."""
    agg_exprs = [
        count("*").alias("n"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        std(column).alias("std"),
    ]
    summary_df = (
        drop_incomplete_rows(df, [column])
        .groupBy(lit(column).alias("feature"))
        .agg(*agg_exprs)
    )
    density_df = _estimate_group_densities(
        count_numeric_values(df, [column]), summary_df, ["feature"], num_points, margin
    )
    return density_df.select("point_no", "x", "density")


def compute_violin_stats(
    df: DataFrame, column: str, by: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Return the kernel density over each non-null group's range, along with its row count, mean and median."""
    counts_df = count_numeric_values(
        drop_incomplete_rows(df, [*by, column]), [column], by
    )
    group_keys = ["feature", *by]
    density_df = _estimate_group_densities(
        counts_df, summarize(counts_df, group_keys), group_keys, num_points, margin=0.0
    )
    return density_df.select(*by, "point_no", "x", "density", "n", "mean", "median")


def _estimate_group_densities(
    counts_df: DataFrame,
    summary_df: DataFrame,
    by: Sequence[str],
    num_points: int,
    margin: float,
) -> DataFrame:
    """Compute an exact KDE with Scott's bandwidth for each non-constant group.

    Each value contributes only to the grid points where its kernel does not underflow.
    """
    grids_df = summary_df.filter("min < max").selectExpr(
        "*", "std * pow(n, -0.2D) AS width"
    )
    grids_df = materialize(
        grids_df.selectExpr(
            "*",
            f"min - {margin} * width AS start",
            f"(max - min + {2 * margin} * width) / {num_points - 1} AS step",
        )
    )
    grid_params_df = grids_df.select(*by, "start", "step", "width")
    values_df = null_safe_join(
        counts_df.withColumnRenamed("n", "weight"), grid_params_df, by
    )
    first_point_sql = f"greatest(floor((value - start - {_KERNEL_UNDERFLOW_SIGMAS} * width) / step), 0)"
    last_point_sql = f"least(ceil((value - start + {_KERNEL_UNDERFLOW_SIGMAS} * width) / step), {num_points - 1})"
    exploded_df = values_df.repartition(
        get_parallelism(counts_df.sparkSession)
    ).selectExpr(
        "*",
        f"explode(sequence(int({first_point_sql}), int({last_point_sql}))) AS point_no",
    )
    kernel_sql = (
        "weight * exp(-0.5D * pow((start + point_no * step - value) / width, 2))"
    )
    kernel_sums_df = exploded_df.groupBy(*by, "point_no").agg(
        expr(f"sum({kernel_sql}) AS mass")
    )
    grid_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
    )
    return null_safe_join(
        grid_points_df, kernel_sums_df, [*by, "point_no"], "left"
    ).selectExpr(
        "*",
        "start + point_no * step AS x",
        "coalesce(mass, 0) / (n * width * sqrt(2 * pi())) AS density",
    )


def estimate_joint_density(
    df: DataFrame, x: str, y: str, num_points: int = 200, margin: float = 3.0
) -> DataFrame:
    """Evaluate a bivariate Gaussian KDE with Scott's bandwidth on a square grid. Collinear data yields no rows.

    Nearby rows are first aggregated to their centroid, so kernel cost scales with the area covered, not the row count.
    """
    spark = df.sparkSession
    points_df = drop_incomplete_rows(df, [x, y]).selectExpr(
        f"double({sql_name(x)}) AS x", f"double({sql_name(y)}) AS y"
    )
    axis_stats_exprs = [
        f"struct(min({axis}) AS low, max({axis}) AS high, std({axis}) AS std)"
        for axis in "xy"
    ]
    n, covariance, x_stats, y_stats = points_df.selectExpr(
        "count(*)", "covar_samp(x, y)", *axis_stats_exprs
    ).first()
    has_variance = n >= 3 and x_stats.low < x_stats.high and y_stats.low < y_stats.high
    rho = covariance / (x_stats.std * y_stats.std) if has_variance else 1.0
    if 1 - rho**2 < 1e-12:
        return local_frame(
            spark, [], "x_no int, y_no int, x double, y double, density double"
        )
    x_axis, y_axis = (
        _GridAxis(stats.low, stats.high, stats.std * n ** (-1 / 6), num_points, margin)
        for stats in (x_stats, y_stats)
    )
    conditional_std = math.sqrt(1 - rho**2)

    # u and v are offsets from the grid origin in kernel standard deviations; the kernel is isotropic in u and w.
    scaled_df = points_df.select(
        x_axis.scaled(col("x")).alias("u"), y_axis.scaled(col("y")).alias("v")
    )
    whitened_df = scaled_df.select(
        "u", ((col("v") - rho * col("u")) / conditional_std).alias("w")
    )
    grouped_cells = whitened_df.groupBy(
        floor(col("u") / _CELL_WIDTH), floor(col("w") / _CELL_WIDTH)
    )
    centroids_df = grouped_cells.agg(
        avg("u").alias("u"), avg("w").alias("w"), count("*").alias("weight")
    )

    x_exploded_df = centroids_df.repartition(get_parallelism(spark)).withColumn(
        "x_no", x_axis.around(col("u"), _KERNEL_CUTOFF_SIGMAS)
    )
    x_offset = col("x_no") * x_axis.step
    conditionals_df = x_exploded_df.select(
        "x_no",
        (rho * x_offset + conditional_std * col("w")).alias("ridge"),
        (col("weight") * _gaussian_kernel(x_offset - col("u"))).alias("height"),
    )
    xy_exploded_df = conditionals_df.withColumn(
        "y_no", y_axis.around(col("ridge"), _KERNEL_CUTOFF_SIGMAS * conditional_std)
    )
    kernel_value = col("height") * _gaussian_kernel(
        (col("y_no") * y_axis.step - col("ridge")) / conditional_std
    )
    kernel_sums_df = xy_exploded_df.groupBy("x_no", "y_no").agg(
        F.sum(kernel_value).alias("mass")
    )

    grid_df = spark.range(num_points * num_points).selectExpr(
        f"int(id div {num_points}) AS x_no", f"int(id % {num_points}) AS y_no"
    )
    normaliser = n * math.tau * x_axis.width * y_axis.width * conditional_std
    return grid_df.join(kernel_sums_df, ["x_no", "y_no"], "left").select(
        "x_no",
        "y_no",
        x_axis.position(col("x_no")).alias("x"),
        y_axis.position(col("y_no")).alias("y"),
        (coalesce("mass", lit(0.0)) / normaliser).alias("density"),
    )


def _gaussian_kernel(z_score: Column) -> Column:
    return exp(-0.5 * z_score * z_score)


class _GridAxis:
    """One axis of the density grid. ``width`` is the kernel bandwidth, and ``step`` is the spacing in bandwidths."""

    def __init__(
        self, low: float, high: float, bandwidth: float, num_points: int, margin: float
    ):
        self.start = low - margin * bandwidth
        self.width = bandwidth
        self.points = num_points
        self.step = ((high - low) / bandwidth + 2 * margin) / (num_points - 1)

    def scaled(self, value: Column) -> Column:
        return (value - self.start) / self.width

    def position(self, index: Column) -> Column:
        return self.start + index * (self.step * self.width)

    def around(self, centre: Column, radius: float) -> Column:
        """Explode to one row per grid index within ``radius`` of the scaled ``centre``."""
        bounds = [
            floor((centre - radius) / self.step),
            ceil((centre + radius) / self.step),
        ]
        return explode(
            sequence(
                *[
                    least(greatest(bound, lit(0)), lit(self.points - 1)).cast("int")
                    for bound in bounds
                ]
            )
        )
