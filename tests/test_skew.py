"""Tests for operators that handle data skew by distributing hot keys and large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    floor,
    lag,
    lit,
    nullifzero,
    row_number,
    spark_partition_id,
    struct,
)

from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS, TEXT, build_schema
from reckonry.operators.components import connected_components
from reckonry.operators.joins import find_hot_keys, lookup_join, prefilter_by_keys
from reckonry.operators.ordering import (
    find_threshold_crossings,
    with_global_row_number,
    with_previous_values,
    with_running_total,
)
from reckonry.operators.quality import quality_issues
from reckonry.runtime.scratch import materialize
from tests.building import customer, make_dataframe, order
from tests.comparing import assert_same_rows

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(strained_spark):
    """Return a DataFrame where 50% of the rows share one key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 701) END AS key"
    return strained_spark.range(ROWS).selectExpr(
        "id AS line_id", key_expr, "id % 13 - 5 AS value"
    )


@pytest.fixture(scope="module")
def lookup(strained_spark):
    rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        ("unused", "d"),
        *((str(i), "e") for i in range(400)),
    ]
    return make_dataframe(strained_spark, build_schema(key=TEXT, detail=TEXT), rows)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_hot_keys_include_null(skewed):
    assert find_hot_keys(skewed, "key") == {"hot": ROWS / 2, None: ROWS / 10}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_lookup_join_matches_standard_join(skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert_same_rows(
        joined_df, skewed.join(lookup, "key", how).select(joined_df.columns)
    )


def test_lookup_join_applies_extra_join_condition(skewed, lookup):
    unmatched_df = lookup_join(
        skewed, lookup, "key", "left_anti", where=expr("detail = 'b' AND value > 0")
    )
    assert_same_rows(unmatched_df, skewed.filter("NOT (key <=> 'hot' AND value > 0)"))


def test_lookup_join_distributes_hot_key_across_partitions(skewed, lookup):
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.6
    assert largest_task_share(lookup_join(skewed, lookup, "key", "left")) < 0.35


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, lookup, "key", "full")


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, strained_spark):
    row_counts = [
        prefilter_by_keys(session.range(10), session.range(3)).count()
        for session in (spark, strained_spark)
    ]
    assert row_counts == [3, 10]


def test_quality_issues_for_heavily_duplicated_order_are_not_skewed(strained_spark):
    rows_by_table = {ORDERS: [order()] * 2001, CUSTOMERS: [customer()], PAYMENTS: []}
    issues_df = quality_issues(
        *(
            make_dataframe(strained_spark, table, rows_by_table[table])
            for table in rows_by_table
        )
    )
    assert_same_rows(
        issues_df,
        [("duplicate_order", "O1"), *[("order_without_payment", "O1")] * 2001],
    )
    assert largest_task_share(issues_df) < 0.4


def test_finds_threshold_crossings_in_hot_and_small_groups(skewed):
    df = skewed.dropna().withColumn("value", F.abs("value") * 40 + 1)
    running_total = F.sum("value").over(Window.partitionBy("key").orderBy("line_id"))
    for step in (100, 5000):
        crossings_df = find_threshold_crossings(
            df,
            ["key"],
            ["line_id"],
            "value",
            lambda total, step=step: floor(total / step),
        )
        crossing_count = floor(running_total / step) - floor(
            (running_total - col("value")) / step
        )
        assert_same_rows(
            crossings_df, df.withColumn("marks", crossing_count).filter("marks > 0")
        )


def test_running_total_matches_window_sum_without_skew(skewed):
    df = skewed.dropna()
    totals_df = with_running_total(df, ["key"], ["value", "line_id"], "value", "total")
    window = Window.partitionBy("key").orderBy("value", "line_id")
    assert_same_rows(totals_df, df.withColumn("total", F.sum("value").over(window)))
    assert largest_task_share(totals_df) < 0.4


def test_previous_values_match_window_lag_without_skew(skewed):
    df = skewed.dropna().withColumns(
        {"value": nullifzero("value"), "line_id": nullifzero("line_id")}
    )
    lagged_df = with_previous_values(df, ["key"], ["line_id"], ["value"], "previous")
    window = Window.partitionBy("key").orderBy("line_id")
    assert_same_rows(
        lagged_df, df.withColumn("previous", lag(struct("value")).over(window))
    )
    assert largest_task_share(lagged_df) < 0.4


def test_global_row_numbers_are_contiguous_across_partitions(skewed):
    sort_order = [desc("value"), asc("line_id")]
    numbered_df = with_global_row_number(skewed, sort_order, "place")
    assert_same_rows(
        numbered_df,
        skewed.withColumn("place", row_number().over(Window.orderBy(*sort_order))),
    )
    assert largest_task_share(numbered_df) < 0.6


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    chain = random.Random(3).sample([f"n{i}" for i in range(150)], 150)
    spokes = [f"s{i}" for i in range(100)]
    edges = [*zip(chain, chain[1:], strict=False), *(("z", spoke) for spoke in spokes)]
    edges += [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("a", "b"),
        ("alone", "alone"),
        ("loose", None),
    ]
    components_df = connected_components(
        make_dataframe(spark, build_schema(left=TEXT, right=TEXT), edges),
        "left",
        "right",
    )
    assert_same_rows(
        components_df,
        [
            (node, min(nodes))
            for nodes in (chain, [*spokes, "z"], "abc")
            for node in nodes
        ],
    )


def test_hot_keys_of_materialized_data_are_cached_unless_refreshed(strained_spark):
    df = materialize(strained_spark.range(100).selectExpr("id", "id div 90 AS key"))
    hot_keys = find_hot_keys(df, "key")
    assert (
        hot_keys == {0: 90}
        and find_hot_keys(df.withColumn("other", lit(1)), "key") is hot_keys
    )
    assert (
        find_hot_keys(df, "key", afresh=True) is not hot_keys
        and find_hot_keys(df.filter("id > 80"), "key") == {}
    )
