"""Queries for revenue breakdowns, changes and anomalies by region, product and customer."""

from pyspark.sql import DataFrame, SparkSession

from reckonry.model import CUSTOMERS, ORDERS
from reckonry.operators import anomalies, audit, history, revenue, sketches
from reckonry.sources.dataset import Dataset


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged orders and revenue by day and customer region."""
    dataset = Dataset(spark, data_dir)
    return revenue.regional_revenue(dataset.staged(ORDERS), dataset.staged(CUSTOMERS))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged orders and revenue by day and product category."""
    return revenue.product_revenue(Dataset(spark, data_dir).staged(ORDERS))


def regional_revenue_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's region as of each order's arrival, counting each order once."""
    dataset = Dataset(spark, data_dir)
    return history.regional_revenue_as_delivered(
        dataset.staged(ORDERS), dataset.staged(CUSTOMERS)
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, segments and categories that drive each day's revenue change."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_change_drivers(dataset.orders, dataset.customers)


def shortfall_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the shortfall on each missed revenue target by region, segment and category."""
    dataset = Dataset(spark, data_dir)
    return revenue.shortfall_breakdown(
        dataset.orders, dataset.customers, dataset.targets
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, orders and buyers over month, region, segment and category."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_cube(dataset.orders, dataset.customers)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price and discount effects."""
    return revenue.compute_revenue_bridge(Dataset(spark, data_dir).orders)


def top_customer_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by revenue gain and top ten by revenue loss."""
    return revenue.top_customer_movers(Dataset(spark, data_dir).orders)


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by customer signup month."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_signup_cohort_revenue(dataset.orders, dataset.customers)


def slice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue drops and spikes per region, segment and category, which the daily total can mask."""
    dataset = Dataset(spark, data_dir)
    return anomalies.slice_anomalies(dataset.orders, dataset.customers)


def robust_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily revenue with a baseline that excludes previously flagged days."""
    dataset = Dataset(spark, data_dir)
    return anomalies.robust_revenue_anomalies(dataset.orders, dataset.customers)


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors in order amounts by trimming each category's extreme unit prices."""
    return anomalies.order_amount_outliers(Dataset(spark, data_dir).orders)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monthly sample of orders with probability proportional to order value."""
    return audit.audit_sample(Dataset(spark, data_dir).orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region and day over a trailing 28-day window."""
    dataset = Dataset(spark, data_dir)
    return sketches.approx_active_customers(dataset.orders, dataset.customers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles per month and category."""
    return sketches.approx_order_value_quantiles(Dataset(spark, data_dir).orders)
