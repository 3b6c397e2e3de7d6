"""The six dashboard measures, for a day, a calendar period or any date range.

The ledger is aggregated once into additive daily facts, with each source table grouped by its own date column.
Every period is then a rollup of that small table.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    trunc,
    weekday,
    when,
    year,
)

from reckonry.functions.dates import month_start, in_date_range
from reckonry.functions.measures import (
    is_revenue_order,
    is_success,
    to_money,
    net_amount,
    percent,
    sum_or_zero,
    target_status,
    total,
    sum_money_or_zero,
)
from reckonry.operators.calendar import date_spine, fill_days

GRAINS = ("week", "month", "quarter")


def daily_facts(
    orders: DataFrame, payments: DataFrame, targets: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return one row of sums and counts per ``calendar_date`` that has an order, a payment or a target."""

    def group_by_date(df: DataFrame, date_col: str) -> GroupedData:
        return df.groupBy(col(date_col).alias("calendar_date"))

    is_revenue = is_revenue_order()
    daily_dfs = [
        group_by_date(orders, "order_date").agg(
            total(when(is_revenue, net_amount())).alias("revenue"),
            count_if(is_revenue).alias("orders"),
        ),
        group_by_date(payments, "payment_date").agg(
            count("*").alias("payments"), count_if(is_success()).alias("successes")
        ),
        group_by_date(issues, "issue_date").agg(count("*").alias("issues")),
        targets.selectExpr("metric_date AS calendar_date", "target_revenue"),
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_dfs
    )
    return unioned_df.groupBy("calendar_date").agg(
        *(F.max(name).alias(name) for name in unioned_df.columns[1:])
    )


def _aggregate_measures(grouped_facts: GroupedData) -> DataFrame:
    revenue = sum_money_or_zero("revenue")
    variance = to_money(revenue - F.sum("target_revenue"))
    return grouped_facts.agg(
        revenue.alias("total_revenue"),
        sum_or_zero("orders").alias("order_count"),
        percent(F.sum("successes"), F.sum("payments")).alias("payment_success_rate"),
        variance.alias("revenue_variance"),
        target_status(variance).alias("revenue_status"),
        sum_or_zero("issues").alias("quality_issue_count"),
    )


def measures_between(
    facts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row of measures for the inclusive date range."""
    return _aggregate_measures(
        facts.filter(in_date_range("calendar_date", start, end)).groupBy()
    )


def measures_by_period(
    facts: DataFrame,
    start: date | None = None,
    end: date | None = None,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate measures by ``grain`` and ``period_start`` within the date range. Weeks start on Monday."""
    facts_by_grain = facts.filter(
        in_date_range("calendar_date", start, end)
    ).withColumn("grain", explode(lit(list(grains))))
    return _aggregate_measures(
        facts_by_grain.groupBy(
            "grain", expr("trunc(calendar_date, grain) AS period_start")
        )
    )


def measures_by_day(facts: DataFrame) -> DataFrame:
    """Return measures for every day from the earliest to the latest date in ``facts``."""
    return _aggregate_measures(
        fill_days(facts, "calendar_date").groupBy("calendar_date")
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build the contiguous date dimension shared by all dashboard pages, with the periods each day belongs to."""
    return date_spine(facts, "calendar_date").withColumns(
        {
            "weekday": weekday("calendar_date") + 1,
            "week_start": trunc("calendar_date", "week"),
            "month_start": month_start("calendar_date"),
            "quarter_start": trunc("calendar_date", "quarter"),
            "year": year("calendar_date"),
        }
    )
