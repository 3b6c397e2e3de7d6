"""Detect revenue drops and spikes against a trailing baseline, and order amount outliers that suggest entry errors."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from reckonry.functions.measures import total
from reckonry.operators.joins import lookup_join
from reckonry.operators.revenue import DIMENSIONS, join_sales_to_customers
from reckonry.runtime.scratch import materialize, materialize_measured, scratch_folder

NO_HISTORY = "insufficient_history"
DROP = "revenue_drop"
SPIKE = "revenue_spike"
NORMAL = "normal"

# Tolerance so that floating-point error doesn't exclude a value that lies exactly on a clipping bound.
_LIMIT_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Revenue is anomalous below ``drop`` or above ``spike`` times the mean of up to ``days`` preceding days."""

    days: int = 7
    drop: Decimal = Decimal("0.80")
    spike: Decimal = Decimal("1.50")


def with_trailing_baseline(
    daily_df: DataFrame,
    revenue_col: str,
    partition_cols: Sequence[str] = (),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``baseline`` and ``anomaly_type`` to a DataFrame with one row per ``partition_cols`` and ``order_date``.

    The baseline is the mean of the preceding rows, regardless of date gaps. Classification compares decimal sums,
    so a day exactly on a threshold is normal.
    """
    trailing_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(asc_nulls_last("order_date"))
        .rowsBetween(-thresholds.days, -1)
    )
    trailing_sum = col("_history")
    trailing_count = col("_known")
    scaled_revenue = col(revenue_col) * trailing_count
    anomaly_type = (
        when(trailing_count == 0, NO_HISTORY)
        .when(scaled_revenue < trailing_sum * lit(thresholds.drop), DROP)
        .when(scaled_revenue > trailing_sum * lit(thresholds.spike), SPIKE)
        .otherwise(NORMAL)
    )
    windowed_df = daily_df.withColumns(
        {
            "_history": F.sum(revenue_col).over(trailing_window),
            "_known": F.count(revenue_col).over(trailing_window).cast("int"),
        }
    )
    baseline = try_divide(trailing_sum.cast("double"), trailing_count)
    return windowed_df.select(
        *daily_df.columns,
        baseline.alias("baseline"),
        anomaly_type.alias("anomaly_type")
    )


def revenue_anomalies(
    kpis: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Classify the ``net_revenue`` of each ``order_date`` against its trailing baseline."""
    classified_df = with_trailing_baseline(
        kpis.select("order_date", "net_revenue"), "net_revenue", thresholds=thresholds
    )
    return classified_df.withColumnRenamed("baseline", "previous_7_day_avg")


def _daily_revenue_by(
    orders: DataFrame, customers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        join_sales_to_customers(orders, customers)
        .groupBy(*group_cols, "order_date")
        .agg(total("net_revenue").alias("revenue"))
    )


def slice_anomalies(
    orders: DataFrame, customers: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return revenue drops and spikes for each combination of region, segment and category."""
    classified_df = with_trailing_baseline(
        _daily_revenue_by(orders, customers, DIMENSIONS),
        "revenue",
        DIMENSIONS,
        thresholds,
    )
    return classified_df.where(col("anomaly_type").isin(DROP, SPIKE))


def robust_revenue_anomalies(
    orders: DataFrame, customers: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Classify each region's daily revenue against a baseline that excludes earlier anomalies.

    Each classification depends on earlier ones, which a window function cannot express. Orders are first aggregated
    to one row per region and day, so the size of each pandas group is bounded by the number of days.
    """
    window_size = thresholds.days
    drop_ratio = Fraction(thresholds.drop)
    spike_ratio = Fraction(thresholds.spike)

    def classify_region(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("order_date")
        window = deque(maxlen=window_size)
        baselines = []
        anomaly_types = []
        for revenue in map(Fraction, pdf["revenue"]):
            inliers = [value for value in window if value is not None]
            mean = sum(inliers) / len(inliers) if inliers else None
            if mean is None:
                anomaly_type = NO_HISTORY
            elif revenue < drop_ratio * mean:
                anomaly_type = DROP
            else:
                anomaly_type = SPIKE if revenue > spike_ratio * mean else NORMAL
            window.append(None if anomaly_type in (DROP, SPIKE) else revenue)
            baselines.append(None if mean is None else float(mean))
            anomaly_types.append(anomaly_type)
        return pdf.assign(baseline=baselines, anomaly_type=anomaly_types)

    schema = "region string, order_date date, revenue decimal(18,2), baseline double, anomaly_type string"
    return (
        _daily_revenue_by(orders, customers, ["region"])
        .groupBy("region")
        .applyInPandas(classify_region, schema)
    )


def _update_clipping_bounds(
    price_histogram: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Recompute each category's mean and bounds from its in-bounds prices, and flag if more prices get clipped."""
    inliers = lookup_join(
        price_histogram, bounds, "product_category", spread_by="log_price"
    ).where("log_price BETWEEN low AND high")
    # Compute moments around the previous mean to avoid catastrophic cancellation in the variance.
    offset = expr("log_price - mean")
    weight = col("orders")
    mean_shift = F.sum(offset * weight) / F.sum(weight)
    variance = greatest(
        F.sum(offset * offset * weight) / F.sum(weight) - mean_shift * mean_shift,
        lit(0.0),
    )
    category_stats = inliers.groupBy("product_category").agg(
        (F.max("mean") + mean_shift).alias("mean"),
        (sqrt(variance) * num_stddevs * _LIMIT_MARGIN).alias("reach"),
        F.min("log_price").alias("lowest"),
        F.max("log_price").alias("highest"),
    )
    return category_stats.selectExpr(
        "product_category",
        "mean",
        "lowest",
        "highest",
        "greatest(lowest, mean - reach) AS low",
        "least(highest, mean + reach) AS high",
        "lowest < highest AND (lowest < mean - reach OR highest > mean + reach) AS removes",
    )


def order_amount_outliers(orders: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Sigma-clip each category's log unit prices at ``num_stddevs`` standard deviations until convergence.

    Returns the outlier orders with the iteration that removed them and their side of the mean. The remaining prices
    always form an interval, so each iteration only narrows one interval per category over a price histogram.
    The orders themselves are scanned only twice.
    """
    # In whole cents both operands are exact doubles, so equal unit prices get identical logarithms.
    priced_orders = orders.where("order_amount > 0 AND quantity > 0").selectExpr(
        "order_id",
        "product_category",
        "order_amount",
        "ln(double(order_amount * 100) / quantity) AS log_price",
    )
    folder = scratch_folder(orders.sparkSession, "trimming")
    price_histogram = materialize(
        priced_orders.groupBy("product_category", "log_price").agg(
            F.count("*").alias("orders")
        ),
        folder,
    )
    initial_bounds = price_histogram.groupBy("product_category").agg(
        expr("sum(log_price * orders) / sum(orders) AS mean"),
        F.min("log_price").alias("low"),
        F.max("log_price").alias("high"),
    )

    bounds = materialize(initial_bounds, folder)
    bounds_history = []
    for iteration in count(1):
        updated_bounds = _update_clipping_bounds(
            price_histogram, bounds, num_stddevs
        ).where("removes")
        bounds, metrics = materialize_measured(
            updated_bounds, folder, categories=F.count("*")
        )
        bounds_history.append(bounds.withColumn("removal_round", lit(iteration)))
        if not metrics["categories"]:
            break

    is_clipped = expr(
        "log_price BETWEEN lowest AND highest AND log_price NOT BETWEEN low AND high"
    )
    outliers = lookup_join(
        priced_orders,
        reduce(DataFrame.unionByName, bounds_history),
        "product_category",
        where=is_clipped,
    )
    return outliers.selectExpr(
        "order_id",
        "product_category",
        "order_amount",
        "removal_round",
        "if(log_price > mean, 'high', 'low') AS side",
    )
