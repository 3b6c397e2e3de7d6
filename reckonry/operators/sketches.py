"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from reckonry.functions.dates import explode_date_range, month_start
from reckonry.operators.kpis import compute_order_values
from reckonry.operators.revenue import join_sales_to_customers
from reckonry.runtime.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Pre-merge frequent-item sketches in this many groups, so that no task receives a sketch from every partition.
_MERGE_GROUPS = 256


def approx_active_customers(
    orders: DataFrame, customers: DataFrame, days: int = 28
) -> DataFrame:
    """Compute order count and approximate distinct buyers per region and day over the trailing ``days``.

    Daily sketches, rather than individual orders, are exploded into the rolling windows they belong to.
    """
    daily_sketches = materialize(
        join_sales_to_customers(orders, customers)
        .groupBy("region", "order_date")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
        )
    )
    last_day = daily_sketches.select(F.max("order_date")).scalar()
    return (
        daily_sketches.withColumn(
            "last_period", least(date_add("order_date", days - 1), last_day)
        )
        .withColumn("calendar_date", explode_date_range("order_date", "last_period"))
        .groupBy("region", "calendar_date")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order values per month and category."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "net_revenue", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_order_values(orders)
        .groupBy(month_start("order_date").alias("month_start"), "product_category")
        .agg(
            count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_dominant_keys(
    df: DataFrame, key: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: all non-empty ``key`` values in at least ``min_share`` of rows, and none below half that.

    The count error is under a fifth of ``min_share``, so the cutoff can be set midway between the two bounds.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    sketches = (
        df.select(col(key).alias("value"))
        .filter("value != ''")
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy(lit(key)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS commonest"
        ),
        F.sum("rows").alias("total_rows"),
    )
    return merged.select(
        inline("commonest").alias("key_value", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * (min_share * 0.75))
