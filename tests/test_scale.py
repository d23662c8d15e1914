"""Scalability tests for hot-key salting, range-partitioned ordering and efficient physical plans."""

from collections import Counter
from itertools import accumulate

import pytest
from tabrisk.operators import joins, ordering
from tabrisk.plans import (
    cleaning,
    features,
    films,
    portfolio,
)
from tabrisk.runtime import repartition_deterministically
from tabrisk.sources.tables import read_table
from tests.support import get_physical_plan


def test_salting_distributes_hot_key_evenly(spark):
    facts_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    left_df, right_df, _ = joins.salt_hot_keys(
        facts_df, spark.range(5).toDF("key"), ["key"], "id", piece_rows=100
    )
    assert (
        max(
            Counter(
                row[joins.SALT_COL] for row in left_df.filter("key = 0").collect()
            ).values()
        )
        < 150
    )
    assert Counter(row.key for row in right_df.collect()) == {
        0: 10,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }


@pytest.mark.parametrize("partitions", [1, 40])
def test_running_totals_span_partitions_within_groups(spark, setting, partitions):
    setting("spark.sql.shuffle.partitions", partitions)
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS g", "4611686018427387904 + id * id AS at", "id % 7 AS w"
    )
    result_rows = (
        ordering.add_running_totals(df, ["at"], ["w"], ["g"]).orderBy("at").collect()
    )
    for group in (None, 1, 2):
        group_rows = [row for row in result_rows if row.g == group]
        assert [row.w_through for row in group_rows] == list(
            accumulate(row.w for row in group_rows)
        )
        assert {row.w_total for row in group_rows} == {group_rows[-1].w_through}


def test_forward_and_backward_fill_span_all_null_partitions(spark):
    df = (
        spark.range(2000)
        .selectExpr("id", "IF(id IN (10, 1900), id, NULL) AS v")
        .repartition(6)
    )
    forward_counts, backward_counts = (
        Counter(
            row.v
            for row in ordering.fill_nulls_in_order(df, "id", ["v"], backward).collect()
        )
        for backward in (False, True)
    )
    assert (forward_counts, backward_counts) == (
        {None: 10, 10: 1890, 1900: 100},
        {10: 11, 1900: 1890, None: 99},
    )


def test_row_numbers_are_consecutive_when_large_file_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 16)
    df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, 100, id) AS file", "3 * id AS line"
    )
    numbered_df = ordering.add_nested_row_numbers(df, "file", "line", "number").orderBy(
        "file", "line"
    )
    assert [row.number for row in numbered_df.collect()] == list(range(1, 601))


def test_grouped_credit_risk_uses_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(portfolio.grouped_credit_risk(spark, small))
    assert "PushedFilters: [In(credit_risk, [1,2])]" in plan
    assert (
        "struct<savings_status:string,employment_duration:string,credit_risk:bigint>"
        in plan
    )


def test_dedup_applies_partial_window_limit_before_shuffle(spark, small):
    assert "row_number(), 1, Partial" in get_physical_plan(
        cleaning.dedup_by_key(spark, small)
    )


@pytest.mark.parametrize("query", [cleaning.forward_fill, portfolio.arrival_numbers])
def test_row_level_windows_are_partitioned_by_slice(spark, small, query):
    window_nodes = [
        line
        for line in get_physical_plan(query(spark, small)).splitlines()
        if "Window [" in line and "_is_data" in line
    ]
    assert window_nodes and all("_slice" in line for line in window_nodes)


def test_training_rows_per_partition_stay_bounded_as_table_grows(spark):
    for row_count in (10_000_000, 60_000_000):
        assert (
            row_count
            / repartition_deterministically(
                spark.range(10), ["id"], row_count
            ).rdd.getNumPartitions()
            <= 250_000
        )
