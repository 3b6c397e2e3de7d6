"""Queries for daily KPIs, KPI targets and the dashboard."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reckonry.model import ORDERS, PAYMENTS, TARGETS
from reckonry.operators import anomalies, audit, dashboard, issues, kpis, targets
from reckonry.plans import dashboard as dashboard_job
from reckonry.plans import exports, marts
from reckonry.queries.rehearsal import create_empty_store, one_delivery
from reckonry.sources.dataset import Dataset


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts from CSV and return the row count and total for each of the twelve output tables."""
    with one_delivery(Dataset(spark, data_dir)) as delivery_dir:
        version = marts.rebuild_marts(create_empty_store(spark), delivery_dir)
    totals = (
        audit.row_totals(name, version.read(name), amount)
        for name, amount in marts.MART_AMOUNTS.items()
    )
    return reduce(DataFrame.unionByName, totals)


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-cancelled staged order with its net value."""
    order_values_df = kpis.compute_order_values(Dataset(spark, data_dir).staged(ORDERS))
    return order_values_df.select(
        "line_id", "order_id", "customer_id", "order_date", "net_revenue"
    )


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged payments into attempts, successes, paid amount and paid dates per order ID."""
    return kpis.aggregate_payments_by_order(Dataset(spark, data_dir).staged(PAYMENTS))


def order_payment_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-cancelled staged order with its net value and whether it was paid."""
    dataset = Dataset(spark, data_dir)
    outcomes_df = kpis.compute_order_payment_outcome(
        dataset.staged(ORDERS), dataset.staged(PAYMENTS)
    )
    return outcomes_df.select(
        "line_id",
        "order_id",
        "customer_id",
        "order_date",
        "net_revenue",
        "paid_success",
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily order count, net revenue and share of paid orders from staged data."""
    dataset = Dataset(spark, data_dir)
    return kpis.daily_kpis(dataset.staged(ORDERS), dataset.staged(PAYMENTS))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days with staged orders and their total revenue."""
    return kpis.summarize_kpis(
        kpis.compute_daily_revenue(Dataset(spark, data_dir).staged(ORDERS))
    )


def kpi_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days in the staged data missed their revenue target, and by how much."""
    return targets.kpi_target_comparison(
        daily_kpis(spark, data_dir), Dataset(spark, data_dir).staged(TARGETS)
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's staged revenue with a baseline of the previous seven days that had orders."""
    return anomalies.revenue_anomalies(
        kpis.compute_daily_revenue(Dataset(spark, data_dir).staged(ORDERS))
    )


def daily_kpis_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's daily KPIs, counting each order once per payment attempt."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_daily_kpis_by_attempt(dataset.orders, dataset.payments)


def export_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger's attempt-level daily KPIs to CSV and read them back."""
    draft = create_empty_store(spark).begin()
    exports.export_daily_kpis(draft, daily_kpis_by_attempt(spark, data_dir))
    return exports.read_export(draft.publish(), exports.KPI_EXPORT)


def kpi_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order-level and attempt-level ledger KPIs to show how much retries inflate the latter."""
    dataset = Dataset(spark, data_dir)
    return kpis.compare_kpi_definitions(dataset.orders, dataset.payments)


def derive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily targets 5% above ledger revenue, export them to CSV and read them back."""
    draft = create_empty_store(spark).begin()
    exports.export_targets(draft, Dataset(spark, data_dir).orders)
    return exports.read_derived_targets(draft.publish())


def suspect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with revenue whose target is missing, zero or likely in the wrong unit."""
    dataset = Dataset(spark, data_dir)
    return targets.find_suspect_targets(dataset.orders, dataset.targets)


def shortfall_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics that distinguish business, payment and data problems for each missed revenue target."""
    dataset = Dataset(spark, data_dir)
    return targets.shortfall_evidence(dataset.orders, dataset.payments, dataset.targets)


def shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days below the revenue target."""
    dataset = Dataset(spark, data_dir)
    return targets.find_shortfall_streaks(dataset.orders, dataset.targets)


def shortfall_payment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly correlation between revenue shortfalls and low payment success rates."""
    dataset = Dataset(spark, data_dir)
    return targets.compute_shortfall_payment_correlation(
        dataset.orders, dataset.payments, dataset.targets
    )


def target_attainment_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date revenue and orders with month-to-date targets."""
    dataset = Dataset(spark, data_dir)
    return targets.compute_mtd_target_attainment(dataset.orders, dataset.targets)


def dashboard_measures(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the six dashboard measures per week, month and quarter, optionally within a date range."""
    dataset = Dataset(spark, data_dir)
    orders_df = dataset.orders
    payments_df = dataset.payments
    facts_df = dashboard.daily_facts(
        orders_df,
        payments_df,
        dataset.targets,
        issues.build_issue_facts(orders_df, payments_df, start, end),
    )
    return dashboard.measures_by_period(facts_df, start, end)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the published daily measures."""
    dataset = Dataset(spark, data_dir)
    ledger_tables = dataset.ledger_tables(ORDERS, PAYMENTS, TARGETS)
    return dashboard_job.refresh_dashboard(
        ledger_tables, dataset.reviews, create_empty_store(spark)
    ).read(dashboard_job.MEASURES)
