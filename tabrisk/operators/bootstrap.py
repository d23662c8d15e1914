"""Bootstrap confidence intervals for group means, with each group sharded across tasks.

Sampling n rows with replacement is a multinomial draw over a group's distinct values. It can be split into two stages
without changing its distribution: first sample the number of draws per shard, then sample the values within each
shard. Every shard recomputes the first stage from the group's seed, so the shards agree without communicating.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    percentile,
    posexplode,
    sort_array,
    struct,
)

from tabrisk.operators.cleaning import drop_incomplete_rows
from tabrisk.operators.joins import null_safe_join
from tabrisk.runtime import materialize, get_parallelism

VALUES_PER_SHARD = 2_048
MAX_SHARDS = 4_096
_MAX_DRAWS_PER_BATCH = 4_000_000


def bootstrap_means(
    df: DataFrame,
    value_col: str,
    group_col: str,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return ``n``, the exact ``mean`` and the percentile interval (``ci_low``, ``ci_high``) for each non-null group."""
    values_df = drop_incomplete_rows(df, [group_col, value_col]).select(
        col(group_col).alias("key"), col(value_col).cast("double").alias("value")
    )
    counts_df = materialize(values_df.groupBy("key", "value").count())
    group_stats_df = counts_df.groupBy("key").agg(
        expr("sum(count) AS n"),
        expr("sum(count * value) / sum(count) AS mean"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr(f"least(ceil(count(*) / {VALUES_PER_SHARD}), {MAX_SHARDS}) AS shards"),
    )
    with_shard_count_df = null_safe_join(
        counts_df, group_stats_df.select("key", "shards"), ["key"]
    )
    sharded_df = with_shard_count_df.selectExpr(
        "key", "pmod(xxhash64(value), shards) AS shard", "value", "count"
    )
    partial_sums_df = _compute_resample_sums(sharded_df, resamples, seed).select(
        "key", posexplode("sums").alias("resample", "part")
    )
    totals_df = partial_sums_df.groupBy("key", "resample").agg(
        F.sum("part").alias("total")
    )
    bounds_df = totals_df.groupBy("key").agg(
        percentile(
            "total", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        ).alias("ends")
    )
    interval_exprs = [
        f"least(greatest(ends[{index}] / n, low), high) AS {name}"
        for index, name in enumerate(["ci_low", "ci_high"])
    ]
    return (
        group_stats_df.join(bounds_df, "key")
        .selectExpr("key", "n", "mean", *interval_exprs)
        .withColumnRenamed("key", group_col)
    )


def _compute_resample_sums(
    sharded_df: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Compute each shard's partial sum for every resample."""
    shard_sizes_df = sharded_df.groupBy("key", "shard").agg(
        F.sum("count").alias("size")
    )
    layouts_df = shard_sizes_df.groupBy("key").agg(
        sort_array(collect_list(struct("shard", "size"))).alias("layout")
    )
    plans_df = layouts_df.selectExpr(
        "key AS group",
        "posexplode(layout.shard) AS (slot, part)",
        "layout.size AS sizes",
        "xxhash64(key) AS stream",
    )
    num_partitions = get_parallelism(sharded_df.sparkSession)
    grouped_values = sharded_df.repartition(num_partitions, "key", "shard").groupBy(
        "key", "shard"
    )
    cogrouped = grouped_values.cogroup(
        plans_df.repartition(num_partitions, "group", "part").groupBy("group", "part")
    )
    schema = (
        f"key {sharded_df.schema['key'].dataType.simpleString()}, sums array<double>"
    )
    return cogrouped.applyInArrow(
        partial(_resample_shard, resamples=resamples, seed=seed), schema
    )


def _resample_shard(
    shard: pa.Table, plans: pa.Table, *, resamples: int, seed: int
) -> pa.Table:
    (plan,) = plans.to_pylist()
    shard_sizes = np.array(plan["sizes"])
    stream_id = plan["stream"] % 2**64
    group_rng = np.random.default_rng([seed, stream_id])
    draw_counts = group_rng.multinomial(
        shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
    )[:, plan["slot"]]
    sorted_shard = shard.sort_by("value")
    values = sorted_shard["value"].to_numpy()
    counts = sorted_shard["count"].to_numpy()
    shard_rng = np.random.default_rng([seed, stream_id, plan["slot"] + 1])
    batches = np.array_split(
        draw_counts, 1 + len(values) * resamples // _MAX_DRAWS_PER_BATCH
    )
    sums = np.concatenate(
        [
            shard_rng.multinomial(batch, counts / counts.sum()) @ values
            for batch in batches
        ]
    )
    return pa.table({"key": plans["group"], "sums": [sums]})
