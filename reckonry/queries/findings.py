"""Queries for ledger data quality issues, investigation findings and manual reviews."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reckonry.model import ORDERS, PAYMENTS, REVIEW_LOG, TARGETS
from reckonry.operators import investigation, issues, reviews
from reckonry.plans import database, exports, ledger, views
from reckonry.plans import investigation as investigation_jobs
from reckonry.plans import reviews as review_jobs
from reckonry.queries.rehearsal import (
    FIXED_NOW,
    open_database,
    delivery_inbox,
    create_empty_store,
    create_ledger_store,
)
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.sources.dataset import Dataset
from reckonry.sources.reports import read_report
from reckonry.sources.store import Version


def _run_investigation(dataset: Dataset, now: datetime = FIXED_NOW) -> Version:
    ledger_tables = dataset.ledger_tables(ORDERS, PAYMENTS, TARGETS)
    output_store = create_empty_store(dataset.spark)
    return investigation_jobs.investigate(ledger_tables, output_store, now)


def quality_issues_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's unpaid orders and mismatched payments with their issue dates."""
    dataset = Dataset(spark, data_dir)
    return issues.find_dated_issues(dataset.orders, dataset.payments)


def export_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ledger issues to CSV and read them back with their sort positions."""
    draft = create_empty_store(spark).begin()
    with temporary_folder(spark, "issues") as scratch_dir:
        exports.export_quality_issues(
            draft, materialize(quality_issues_dated(spark, data_dir), scratch_dir)
        )
    return exports.read_export(draft.publish(), exports.ISSUE_EXPORT, "sort_position")


def query_issue_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ledger tables and views with Spark SQL and query the quality issues view."""
    views.register_views(Dataset(spark, data_dir).ledger_tables())
    return spark.sql(
        f"SELECT issue_type, issue_key FROM {views.VIEW_PREFIX}quality_issues"
    )


def issue_counts(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    types: Collection[str] | None = None,
) -> DataFrame:
    """Return ledger issue counts and amounts at risk per day and type, optionally filtered by date or type."""
    dataset = Dataset(spark, data_dir)
    return issues.issue_counts(
        issues.build_issue_facts(dataset.orders, dataset.payments, start, end, types)
    )


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose status, amounts or dates conflict with each other, their payments or their customer."""
    dataset = Dataset(spark, data_dir)
    return issues.find_inconsistent_orders(
        dataset.orders, dataset.payments, dataset.customers
    )


def investigation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger day with its issue count and any reasons to investigate it."""
    dataset = Dataset(spark, data_dir)
    daily_kpis_df, issues_df = issues.kpis_and_issues(dataset.orders, dataset.payments)
    return investigation.investigation_reasons(
        daily_kpis_df, dataset.targets, issues_df
    )


def recurring_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group findings that share a reason and are at most three days apart into episodes."""
    dataset = Dataset(spark, data_dir)
    daily_kpis_df, issues_df = issues.kpis_and_issues(dataset.orders, dataset.payments)
    return investigation.recurring_findings(daily_kpis_df, dataset.targets, issues_df)


def investigate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with a missed target or an issue, read back from the JSON report."""
    return read_report(_run_investigation(Dataset(spark, data_dir))).findings


def finding_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue for each finding."""
    dataset = Dataset(spark, data_dir)
    return investigation.finding_issues(
        *issues.kpis_and_issues(dataset.orders, dataset.payments)
    )


def investigate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger to a relational database, read it back and return its investigation findings."""
    with open_database(spark) as db, temporary_folder(spark, "snapshot") as scratch_dir:
        database.publish_ledger(Dataset(spark, data_dir).ledger_tables(), db)
        version = investigation_jobs.investigate(
            database.fetch_ledger(db, scratch_dir), create_empty_store(spark), FIXED_NOW
        )
    return read_report(version).findings


def investigation_report(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Return the summary metrics of the saved JSON report."""
    report = read_report(_run_investigation(Dataset(spark, data_dir), now))
    return investigation.report_headline(report.summary, report.findings)


def evidence_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one self-contained evidence record per finding in the saved report."""
    output_store = _run_investigation(Dataset(spark, data_dir)).store
    return investigation_jobs.prepare_evidence(output_store).read(
        investigation_jobs.EVIDENCE
    )


def explain_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's evidence, likely explanation, recommended review and confidence as text."""
    dataset = Dataset(spark, data_dir)
    version = investigation_jobs.explain(
        dataset.ledger_tables(ORDERS, PAYMENTS, TARGETS),
        _run_investigation(dataset).store,
    )
    return version.read(investigation_jobs.EXPLANATIONS)


def load_and_investigate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production pipeline (load all deliveries, export, investigate, prepare evidence) and return findings."""
    dataset = Dataset(spark, data_dir)
    ledger_store = create_ledger_store(dataset)
    output_store = create_empty_store(spark)
    with delivery_inbox(dataset) as inbox_dir:
        version = investigation_jobs.load_and_investigate(
            ledger_store, inbox_dir, output_store, FIXED_NOW
        )
    return read_report(version).findings


def record_reviews(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Append valid submissions from the inbox to the review log and return the updated log."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    ledger.adopt_ledger(store, {}, reviews=dataset.path("investigation_reviews"))
    return review_jobs.record_reviews(store, dataset.review_inbox, now).read(REVIEW_LOG)


def issue_review_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger issue with its latest review, if any."""
    issues_df = quality_issues_dated(spark, data_dir).select(
        "issue_type", "issue_key", "issue_date"
    )
    return reviews.issue_review_status(issues_df, Dataset(spark, data_dir).reviews)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded reviews, newest entry first."""
    return reviews.review_history(Dataset(spark, data_dir).reviews)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of issues awaiting their first review."""
    return reviews.compute_review_backlog(
        quality_issues_dated(spark, data_dir), Dataset(spark, data_dir).reviews
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreviewed issues ranked by amount at risk."""
    dataset = Dataset(spark, data_dir)
    return reviews.build_review_queue(
        issues.build_issue_facts(dataset.orders, dataset.payments), dataset.reviews
    )
