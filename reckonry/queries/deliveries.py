"""Staging, data quality and profiling queries for source deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS, TABLES, TARGETS, Table
from reckonry.operators import (
    calendar,
    constraints,
    profiling,
    quality,
    sketches,
    spelling,
    staging,
)
from reckonry.plans import marts, uploads
from reckonry.queries.rehearsal import create_empty_store, one_delivery
from reckonry.runtime.session import map_concurrently
from reckonry.sources.dataset import Dataset


def _stage_from_csv(dataset: Dataset, table: Table) -> DataFrame:
    with one_delivery(dataset, table) as delivery:
        return marts.stage_table(
            create_empty_store(dataset.spark), delivery, table
        ).read(marts.staging_table_name(table))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source customer rows, cast and normalised by the staging job."""
    return _stage_from_csv(Dataset(spark, data_dir), CUSTOMERS)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source order rows, cast and normalised by the staging job."""
    return _stage_from_csv(Dataset(spark, data_dir), ORDERS)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source payment rows, cast, normalised and cleaned of floating-point noise by the staging job."""
    return _stage_from_csv(Dataset(spark, data_dir), PAYMENTS)


def stage_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source target rows, cast by the staging job."""
    return _stage_from_csv(Dataset(spark, data_dir), TARGETS)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable dates and numbers that staging sets to null, with their line, column and raw text."""
    dataset = Dataset(spark, data_dir)
    error_dfs = (
        staging.extract_parse_errors(
            staging.stage_keeping_unreadable(dataset.raw(t), t), t
        )
        for t in TABLES
    )
    return reduce(DataFrame.unionByName, error_dfs)


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded order files of any layout into a single table."""
    return uploads.ingest_uploads(
        create_empty_store(spark), Dataset(spark, data_dir).order_files
    ).read(uploads.RECORDS)


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, unmatched, invalid and negative-value records in the source data."""
    dataset = Dataset(spark, data_dir)
    return quality.quality_issues(
        dataset.staged(ORDERS), dataset.staged(CUSTOMERS), dataset.staged(PAYMENTS)
    )


def duplicate_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids in the source data."""
    return quality.duplicate_order(Dataset(spark, data_dir).staged(ORDERS))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's order count and revenue comes from duplicate source rows."""
    return quality.compute_duplicate_impact(Dataset(spark, data_dir).staged(ORDERS))


def order_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders with no matching customer in any delivery."""
    dataset = Dataset(spark, data_dir)
    return quality.check_orders_without_customer(
        dataset.staged(ORDERS), dataset.staged(CUSTOMERS)
    )


def order_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders with no matching payment in any delivery."""
    dataset = Dataset(spark, data_dir)
    return quality.order_without_payment(
        dataset.staged(ORDERS), dataset.staged(PAYMENTS)
    )


def invalid_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders with an invalid status."""
    return quality.invalid_order_status(Dataset(spark, data_dir).staged(ORDERS))


def invalid_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source payments with an invalid status."""
    return quality.check_payment_status(Dataset(spark, data_dir).staged(PAYMENTS))


def negative_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source orders with a negative amount or discount."""
    return quality.negative_order_value(Dataset(spark, data_dir).staged(ORDERS))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar date from the earliest source order to the latest."""
    return calendar.date_spine(Dataset(spark, data_dir).staged(ORDERS), "order_date")


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar dates with no source orders."""
    return quality.missing_dates(Dataset(spark, data_dir).staged(ORDERS))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source field that the ledger would reject, with the constraint it violates."""
    dataset = Dataset(spark, data_dir)
    return constraints.constraint_violations(
        dataset.raw_tables(), dataset.ledger_tables(CUSTOMERS, ORDERS)
    )


def mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched ids in source rows and reviews that differ from a known id only by case or padding."""
    dataset = Dataset(spark, data_dir)

    def get_known_ids(table: Table) -> DataFrame:
        return (
            dataset.ledger(table)
            .select(table.key)
            .union(dataset.raw(table).select(table.key))
        )

    issue_keys_df = (
        dataset.orders.select("order_id")
        .union(dataset.payments.select("payment_id"))
        .toDF("issue_key")
    )
    key_checks = {
        ORDERS.name: (dataset.raw(ORDERS), "customer_id", get_known_ids(CUSTOMERS)),
        PAYMENTS.name: (dataset.raw(PAYMENTS), "order_id", get_known_ids(ORDERS)),
        "reviews": (dataset.reviews, "issue_key", issue_keys_df),
    }
    mistyped_dfs = map_concurrently(
        spark, lambda args: spelling.find_mistyped_keys(*args), key_checks.values()
    )
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(key_checks, mistyped_dfs, strict=True)
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each source table, with the number of distinct versions of each."""
    dataset = Dataset(spark, data_dir)
    duplicate_dfs = map_concurrently(
        spark,
        lambda table: profiling.profile_duplicate_keys(dataset.raw(table), table),
        TABLES,
    )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct, longest and most frequent values per column and delivery."""
    dataset = Dataset(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (profiling.profile_deliveries(dataset.raw(table), table) for table in TABLES),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's late-arriving rows: those dated on days already closed by an earlier delivery."""
    dataset = Dataset(spark, data_dir)
    orders_df, payments_df = map_concurrently(
        spark,
        lambda t: profiling.count_late_arrivals(dataset.staged(t), t),
        (ORDERS, PAYMENTS),
    )
    return orders_df.unionByName(payments_df)


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter foreign keys in the order and payment feeds, with estimated row counts."""
    dataset = Dataset(spark, data_dir)
    orders_df, payments_df = (
        sketches.approx_dominant_keys(dataset.raw(t), t.parent.key).select(
            lit(t.name).alias("table_name"), "*"
        )
        for t in (ORDERS, PAYMENTS)
    )
    return orders_df.unionByName(payments_df)
