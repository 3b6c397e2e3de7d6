"""CSV exports for spreadsheets and dashboards. Each is published at ``<store>/latest/<export name>``."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame

from reckonry.model import (
    DATE,
    FRACTION,
    LONG,
    MONEY,
    PERCENT,
    TARGETS,
    TEXT,
    build_schema,
)
from reckonry.operators.issues import ISSUE_SORT_COLUMNS, Reconcile, kpis_and_issues
from reckonry.operators.targets import TARGET_FACTOR, TARGET_RATE, derive_targets
from reckonry.runtime.scratch import temporary_folder
from reckonry.runtime.session import run_concurrently
from reckonry.sources.csv_files import read_csv, write_csv
from reckonry.sources.store import Draft, Version

KPI_EXPORT = "daily_kpis.csv"
ISSUE_EXPORT = "quality_issues.csv"
TARGET_DELIVERY = "derived_targets"

_SCHEMAS = {
    KPI_EXPORT: build_schema(
        order_date=DATE,
        order_count=LONG,
        net_revenue=MONEY,
        payment_success_rate=PERCENT,
    ),
    ISSUE_EXPORT: build_schema(
        issue_type=TEXT, issue_date=DATE, entity_type=TEXT, issue_key=TEXT
    ),
}
_TARGET_SCHEMA = build_schema(
    metric_date=DATE,
    target_revenue=MONEY,
    target_payment_success_rate=FRACTION,
    target_order_count=LONG,
)


def export_daily_kpis(draft: Draft, kpis: DataFrame) -> int:
    """Write daily KPIs sorted by date and return the row count."""
    return write_csv(kpis, draft.new_folder(KPI_EXPORT), ["order_date"])


def export_quality_issues(draft: Draft, issues: DataFrame) -> int:
    """Write issues sorted by date and key and return the row count. The sort scans the input twice."""
    return write_csv(issues, draft.new_folder(ISSUE_EXPORT), ISSUE_SORT_COLUMNS)


def export_ledger(
    draft: Draft,
    orders: DataFrame,
    payments: DataFrame,
    reconcile: Reconcile = kpis_and_issues,
) -> tuple[int, int]:
    """Write a ledger's daily KPIs (based on payment attempts) and issues, and return the day and issue counts."""
    spark = draft.store.spark
    with temporary_folder(spark, "export") as scratch_dir:
        kpis, issues = reconcile(orders, payments, scratch_dir)
        day_count, issue_count = run_concurrently(
            spark,
            lambda: export_daily_kpis(draft, kpis),
            lambda: export_quality_issues(draft, issues),
        )
    return day_count, issue_count


def export_targets(
    draft: Draft,
    orders: DataFrame,
    factor: Decimal | Column = TARGET_FACTOR,
    rate: Decimal = TARGET_RATE,
) -> int:
    """Write daily targets derived from ``orders`` to a dedicated delivery folder and return the row count."""
    path = f"{draft.new_folder(TARGET_DELIVERY)}/{TARGETS.file_name}"
    return write_csv(derive_targets(orders, factor, rate), path, [TARGETS.key])


def read_export(
    version: Version, name: str, position_column: str | None = None
) -> DataFrame:
    return read_csv(
        version.store.spark, version.folder(name), _SCHEMAS[name], position_column
    )


def read_derived_targets(version: Version) -> DataFrame:
    return read_csv(
        version.store.spark,
        f"{version.folder(TARGET_DELIVERY)}/{TARGETS.file_name}",
        _TARGET_SCHEMA,
    )
