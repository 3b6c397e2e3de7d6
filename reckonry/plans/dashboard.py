"""Refresh the tables behind the dashboard's KPI, data quality and review pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reckonry.model import ORDERS, PAYMENTS, TARGETS, Table
from reckonry.operators.dashboard import (
    daily_facts,
    build_date_dimension,
    measures_by_day,
)
from reckonry.operators.issues import find_dated_issues
from reckonry.operators.reviews import issue_review_status
from reckonry.runtime.session import map_concurrently
from reckonry.sources.store import Store, Version

DATES = "dates"
FACTS = "daily_facts"
MEASURES = "daily_measures"
ISSUES = "quality_issues_dated"
ISSUE_REVIEWS = "issue_reviews"


def refresh_dashboard(
    ledger: Mapping[Table, DataFrame], reviews: DataFrame, output_store: Store
) -> Version:
    """Replace all dashboard tables atomically. ``FACTS`` is additive, so it can be summed over any date range."""
    orders = ledger[ORDERS]
    payments = ledger[PAYMENTS]
    draft = output_store.begin()
    issues = draft.replace(ISSUES, find_dated_issues(orders, payments))
    facts = draft.replace(FACTS, daily_facts(orders, payments, ledger[TARGETS], issues))
    derived_tables = {
        DATES: build_date_dimension(facts),
        MEASURES: measures_by_day(facts),
        ISSUE_REVIEWS: issue_review_status(issues, reviews),
    }
    map_concurrently(
        output_store.spark,
        lambda name: draft.replace(name, derived_tables[name]),
        derived_tables,
    )
    return draft.publish()
