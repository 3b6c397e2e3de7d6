"""Queries for payments and receivables."""

from pyspark.sql import DataFrame, SparkSession

from reckonry.model import ORDERS, PAYMENTS
from reckonry.operators import issues, payments, receivables
from reckonry.sources.dataset import Dataset


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of staged payments per day and status."""
    return payments.payment_summary(Dataset(spark, data_dir).staged(PAYMENTS))


def payment_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger payments that do not match their order's net value, with the difference."""
    dataset = Dataset(spark, data_dir)
    return issues.find_payment_amount_mismatches(dataset.orders, dataset.payments)


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order against the sum of its successful payments."""
    dataset = Dataset(spark, data_dir)
    return receivables.compute_order_settlement(dataset.orders, dataset.payments)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked but uncollected revenue by age at each month end."""
    dataset = Dataset(spark, data_dir)
    return receivables.receivables_aging(dataset.orders, dataset.payments)


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders and payments with a running balance."""
    dataset = Dataset(spark, data_dir)
    return receivables.build_customer_statements(dataset.orders, dataset.payments)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments that duplicate an earlier charge and overpay their order."""
    dataset = Dataset(spark, data_dir)
    return receivables.find_duplicate_charges(dataset.orders, dataset.payments)


def collection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to payment by customer segment and month."""
    dataset = Dataset(spark, data_dir)
    return receivables.compute_collection_times(
        dataset.orders, dataset.payments, dataset.customers
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and after how many attempts, orders recover from a failed first payment."""
    return payments.payment_retry_recovery(Dataset(spark, data_dir).payments)


def payment_method_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a payment method's success rate drops sharply."""
    return payments.payment_method_outages(Dataset(spark, data_dir).payments)


def orphan_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged payment that has no known order to a candidate unpaid order."""
    dataset = Dataset(spark, data_dir)
    return payments.orphan_payment_matches(
        dataset.staged(ORDERS),
        dataset.staged(PAYMENTS),
        dataset.orders,
        dataset.payments,
    )


def payment_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of raw orders linked by rebooked payments."""
    dataset = Dataset(spark, data_dir)
    return payments.payment_link_groups(dataset.raw(PAYMENTS), dataset.raw(ORDERS))
