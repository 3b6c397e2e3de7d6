"""Data mart rebuild: stage the four CSV inputs, including invalid rows, and derive the reporting tables."""

from pyspark.sql import DataFrame

from reckonry.errors import InvalidInput
from reckonry.model import TABLES, Table
from reckonry.operators import anomalies, kpis, payments, quality, revenue, targets
from reckonry.operators.staging import stage_keeping_unreadable, extract_parse_errors
from reckonry.runtime.scratch import temporary_folder
from reckonry.runtime.session import map_concurrently, run_concurrently
from reckonry.sources.csv_files import read_delivered
from reckonry.sources.store import Draft, Store, Version


def staging_table_name(table: Table) -> str:
    return f"stg_{table.public_name}"


def parse_errors_table_name(table: Table) -> str:
    return f"unreadable_{table.public_name}"


# Maps each of the twelve rebuilt tables to the column summed for its control total.
MART_AMOUNTS = {staging_table_name(table): table.amount_column for table in TABLES} | {
    "quality_issues": None,
    "missing_dates": None,
    "daily_kpis": "net_revenue",
    "kpi_target_comparison": "net_revenue",
    "anomalies": "net_revenue",
    "regional_revenue": "revenue",
    "product_revenue": "revenue",
    "payment_summary": "amount",
}


def _stage(draft: Draft, delivery: str, table: Table, strict: bool) -> DataFrame:
    """Stage a table, storing unparseable text alongside the typed values so error reporting needs no second parse."""
    name = staging_table_name(table)
    with temporary_folder(draft.store.spark, "records") as scratch:
        raw_df = read_delivered(draft.store.spark, delivery, table, scratch=scratch)
        staged_df = draft.replace(name, stage_keeping_unreadable(raw_df, table))
    draft.project(name, name, ["line_id", *table.columns])
    parse_errors_df = draft.replace(
        parse_errors_table_name(table), extract_parse_errors(staged_df, table)
    )
    if strict and (error := parse_errors_df.orderBy("line_id", "column_name").first()):
        raise InvalidInput(
            f"{table.file_name}, line {error.line_id}: cannot read {error.column_name} {error.value!r}"
        )
    return draft.read(name)


def stage_table(
    store: Store, delivery: str, table: Table, *, strict: bool = False
) -> Version:
    """Rebuild one staging table and its parse errors table from its CSV in the ``delivery`` directory."""
    draft = store.begin()
    _stage(draft, delivery, table, strict)
    return draft.publish()


def rebuild_marts(store: Store, delivery: str, *, strict: bool = False) -> Version:
    """Rebuild the four staging and eight derived tables from the CSV files in the ``delivery`` directory.

    Quality issues never fail the run. Parse errors are reported with line and column, and fail the run only if
    ``strict`` is set. All tables are published atomically, so the job is safe to rerun or interrupt.
    """
    draft = store.begin()
    customers_df, orders_df, payments_df, targets_df = map_concurrently(
        store.spark, lambda table: _stage(draft, delivery, table, strict), TABLES
    )

    def build_daily_tables() -> None:
        daily_kpis_df = draft.replace(
            "daily_kpis", kpis.daily_kpis(orders_df, payments_df)
        )
        draft.replace(
            "kpi_target_comparison",
            targets.kpi_target_comparison(daily_kpis_df, targets_df),
        )
        draft.replace("anomalies", anomalies.revenue_anomalies(daily_kpis_df))

    run_concurrently(
        store.spark,
        build_daily_tables,
        lambda: draft.replace(
            "quality_issues",
            quality.quality_issues(orders_df, customers_df, payments_df),
        ),
        lambda: draft.replace("missing_dates", quality.missing_dates(orders_df)),
        lambda: draft.replace(
            "regional_revenue", revenue.regional_revenue(orders_df, customers_df)
        ),
        lambda: draft.replace("product_revenue", revenue.product_revenue(orders_df)),
        lambda: draft.replace("payment_summary", payments.payment_summary(payments_df)),
    )
    return draft.publish()
