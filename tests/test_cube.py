"""Tests that the revenue cube scales its partition count with the input and counts distinct customers exactly."""

import re

from pyspark.sql.functions import count, count_distinct, grouping_id, trunc

from reckonry.model import CUSTOMERS, ORDERS
from reckonry.operators import revenue
from tests.building import customer, make_dataframe, order
from tests.comparing import assert_same_rows


def test_partitions_scale_with_row_count_and_distinct_counts_are_exact(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(revenue, "_CUBE_ROWS_PER_TASK", 2)
    rows = [
        order(
            f"O{n}",
            day=f"2030-0{n % 3 + 1}-0{n % 2 + 1}",
            buyer=f"C{n % 7}",
            category=[None, *"aAbb"][n % 5],
        )
        for n in range(140)
    ]
    orders = make_dataframe(spark, ORDERS, rows)
    customers = make_dataframe(
        spark,
        CUSTOMERS,
        [customer(f"C{n % 5}", [None, "North", "South"][n % 5 % 3]) for n in range(6)],
    )
    (cube := revenue.revenue_cube(orders, customers)).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert set(map(int, partition_counts)) == {
        max(73, spark.sparkContext.defaultParallelism)
    }
    sales = orders.join(customers, "customer_id").withColumn(
        "month_start", trunc("order_date", "month")
    )
    expected = sales.cube("month_start", *revenue.DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    assert_same_rows(cube.select(expected.columns), expected)
