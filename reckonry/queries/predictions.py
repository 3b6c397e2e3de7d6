"""Queries for ML models, trained on earlier ledger dates and evaluated on the most recent ones."""

from pyspark.sql import DataFrame, SparkSession

from reckonry.models import issue_severity, payment_failure, unusual_orders
from reckonry.models import revenue_forecast as forecasting
from reckonry.queries.rehearsal import create_empty_store
from reckonry.sources.dataset import Dataset


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each payment attempt in the last 60 days."""
    dataset = Dataset(spark, data_dir)
    version = payment_failure.train_and_test(
        create_empty_store(spark), dataset.payments, dataset.orders, dataset.customers
    )
    return version.read(payment_failure.PREDICTIONS).select(
        "payment_id", "failed", "failure_probability"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's revenue forecast for the last four weeks, with actuals and a naive baseline."""
    dataset = Dataset(spark, data_dir)
    return forecasting.train_and_test(
        create_empty_store(spark), dataset.orders, dataset.customers
    ).read(forecasting.FORECASTS)


def issue_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted severity of each issue in the last 90 days, with its assigned severity, if any."""
    dataset = Dataset(spark, data_dir)
    version = issue_severity.train_and_test(
        create_empty_store(spark), dataset.orders, dataset.payments, dataset.reviews
    )
    return version.read(issue_severity.PREDICTIONS)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how far their price, discount and payments deviate from their peer group."""
    dataset = Dataset(spark, data_dir)
    return unusual_orders.unusual_order_scores(
        dataset.orders, dataset.payments, dataset.customers
    )
