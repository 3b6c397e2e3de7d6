"""Forecast daily revenue per region for the coming weeks, as a basis for targets.

A forecast is the region's recent level times a weekday seasonality factor. The factors are pooled across regions,
since a small region's weekly pattern is mostly noise. Both are recency-weighted averages over the full history.
Daily revenue is first winsorized at the quartiles to limit the effect of promotions, outages and data entry errors.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    percentile,
    try_divide,
    weekday,
)

from reckonry.functions.dates import explode_date_range, in_date_range
from reckonry.functions.measures import money_or_zero, total
from reckonry.operators.calendar import broadcast_calendar
from reckonry.operators.revenue import join_sales_to_customers
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.sources.store import Store, Version

FORECASTS = "revenue_forecasts"
QUALITY = "forecast_quality"

# Ages at which a day gets half weight. The weight then decays with the square of the age but never reaches zero.
WEEKDAY_LOOKBACK_DAYS = 182
LEVEL_LOOKBACK_DAYS = 42


def regional_daily_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    sales = join_sales_to_customers(orders, customers)
    return sales.groupBy("region", col("order_date").alias("day")).agg(
        total("net_revenue").alias("revenue")
    )


def _estimate_typical_revenue(
    daily: DataFrame, group_col: str, half_weight_days: int
) -> DataFrame:
    """Estimate ``typical`` daily revenue per ``group_col`` as a winsorized mean whose weights decay with ``age``."""
    weight = 1 / (1 + F.pow(col("age") / half_weight_days, 2))
    quartiles = daily.groupBy(group_col).agg(
        percentile("revenue", [0.25, 0.75], ceil(1e6 * weight)).alias("quartiles")
    )
    clipped = expr("least(greatest(revenue, quartiles[0]), quartiles[1])")
    return (
        daily.join(quartiles, group_col)
        .groupBy(group_col)
        .agg((F.sum(weight * clipped) / F.sum(weight)).alias("typical"))
    )


def forecast(daily: DataFrame, origin: date, horizon_days: int = 28) -> DataFrame:
    """Forecast ``regional_daily_revenue`` per region for ``horizon_days`` after ``origin``, ignoring rows after ``origin``."""
    observed = daily.filter(col("day") <= origin)
    history = (
        observed.groupBy("region")
        .agg(F.min("day").alias("start"))
        .select("region", explode_date_range("start", lit(origin)).alias("day"))
        .join(observed, ["region", "day"], "left")
        .withColumn("age", datediff(lit(origin), "day"))
        .selectExpr(
            "region",
            "age",
            "weekday(day) AS weekday",
            "double(coalesce(revenue, 0)) AS revenue",
        )
    )
    all_regions = history.groupBy("age", "weekday").agg(
        greatest(F.sum("revenue"), lit(0.0)).alias("revenue")
    )
    factors = _estimate_typical_revenue(
        all_regions, "weekday", WEEKDAY_LOOKBACK_DAYS
    ).select(
        "weekday",
        try_divide("typical", avg("typical").over(Window.partitionBy())).alias(
            "factor"
        ),
    )
    deseasonalized = history.join(broadcast_calendar(factors), "weekday").withColumn(
        "revenue", expr("try_divide(revenue, coalesce(factor, 1))")
    )
    levels = _estimate_typical_revenue(
        deseasonalized.dropna(subset="revenue"), "region", LEVEL_LOOKBACK_DAYS
    ).toDF("region", "level")
    return (
        levels.withColumn(
            "forecast_date",
            explode_date_range(
                date_add(lit(origin), 1), date_add(lit(origin), horizon_days)
            ),
        )
        .join(
            broadcast_calendar(factors),
            expr("weekday = weekday(forecast_date)"),
            "left",
        )
        .selectExpr(
            "region",
            "forecast_date",
            "round(greatest(level * coalesce(factor, 1), 0), 2) AS forecast_revenue",
        )
    )


def backtest(daily: DataFrame, origin: date, horizon_days: int = 28) -> DataFrame:
    """Join the ``forecast`` to actual revenue and a seasonal naive baseline that repeats the week ending at ``origin``."""
    actual = daily.selectExpr("region", "day AS forecast_date", "revenue AS actual")
    last_week = daily.filter(
        in_date_range("day", origin - timedelta(days=6), origin)
    ).selectExpr("region", "weekday(day) AS weekday", "revenue AS naive")
    return (
        forecast(daily, origin, horizon_days)
        .withColumn("weekday", weekday("forecast_date"))
        .join(actual, ["region", "forecast_date"], "left")
        .join(last_week, ["region", "weekday"], "left")
        .select(
            "region",
            "forecast_date",
            money_or_zero("actual").alias("actual_revenue"),
            money_or_zero("naive").alias("naive_revenue"),
            "forecast_revenue",
        )
    )


def train_and_test(
    output_store: Store, orders: DataFrame, customers: DataFrame, holdout_days: int = 28
) -> Version:
    """Backtest on the last ``holdout_days`` and report the total absolute error of the forecast and the baseline."""
    last_day = orders.select(F.max("order_date")).first()[0] or date.today()
    draft = output_store.begin()
    with temporary_folder(output_store.spark, "history") as scratch:
        daily = materialize(regional_daily_revenue(orders, customers), scratch)
        forecasts = draft.replace(
            FORECASTS,
            backtest(daily, last_day - timedelta(days=holdout_days), holdout_days),
        )
    errors = forecasts.selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_revenue - actual_revenue)) AS forecast_error",
        "double(sum(abs(naive_revenue - actual_revenue))) AS naive_error",
    )
    draft.replace(QUALITY, errors)
    return draft.publish()
