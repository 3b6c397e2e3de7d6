"""Expose the ledger, its daily KPIs and its issues as temporary views or persistent views in Spark's catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reckonry.model import ORDERS, PAYMENTS, REVIEW_LOG, TABLES, Table
from reckonry.operators.issues import (
    MISMATCH,
    UNPAID,
    find_dated_issues,
    select_issue_keys,
)
from reckonry.operators.kpis import compute_daily_kpis_by_attempt
from reckonry.sources.store import Store, StoredTable, Version

VIEW_PREFIX = "finance_"

# Config key holding the root path of the store that the session's temporary views are bound to.
_TRACKED_STORE_SETTING = "spark.reckonry.followedStore"

# Catalog views are stored as SQL text, so these mirror ``compute_daily_kpis_by_attempt`` and ``find_dated_issues``.
_DERIVED_VIEWS = {
    "daily_kpis": """
        SELECT order_date,
               count_if(status != 'cancelled') AS order_count,
               CAST(sum(IF(status != 'cancelled', order_amount - discount_amount, 0)) AS DECIMAL(18, 2)) AS net_revenue,
               CAST((20000 * count_if(payment_status = 'success') + count(*)) div (2 * count(*)) * 0.01
                    AS DECIMAL(5, 2)) AS payment_success_rate
        FROM {database}.orders LEFT JOIN {database}.payments USING (order_id)
        GROUP BY order_date""",
    "quality_issues_dated": f"""
        SELECT '{UNPAID}' AS issue_type, order_date AS issue_date, 'order' AS entity_type, order_id AS issue_key
        FROM {{database}}.orders ANTI JOIN {{database}}.payments USING (order_id)
        UNION ALL
        SELECT '{MISMATCH}', payment_date, 'payment', payment_id
        FROM {{database}}.orders JOIN {{database}}.payments USING (order_id)
        WHERE payment_amount != order_amount - discount_amount""",
    "quality_issues": "SELECT issue_type, issue_key FROM {database}.quality_issues_dated",
}


def _replace_temporary_views(ledger: Mapping[Table, DataFrame], prefix: str) -> None:
    issues_df = find_dated_issues(ledger[ORDERS], ledger[PAYMENTS])
    views = {table.public_name: df for table, df in ledger.items()} | {
        "daily_kpis": compute_daily_kpis_by_attempt(ledger[ORDERS], ledger[PAYMENTS]),
        "quality_issues_dated": issues_df,
        "quality_issues": select_issue_keys(issues_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)


def register_views(
    ledger: Mapping[Table, DataFrame], prefix: str = VIEW_PREFIX
) -> None:
    """Create or replace temporary views for the four ledger tables, the daily KPIs and the issues."""
    if prefix == VIEW_PREFIX:
        ledger[ORDERS].sparkSession.conf.unset(_TRACKED_STORE_SETTING)
    _replace_temporary_views(ledger, prefix)


def bind_session_views(store: Store) -> None:
    """Bind the session's temporary views to this store so that ``refresh_views`` keeps them up to date."""
    store.spark.conf.set(_TRACKED_STORE_SETTING, store.root)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_select_sql(version: Version, table: StoredTable) -> str:
    """Build the SELECT statement for a stored table. Columns missing from an adopted directory are null."""

    def build_select_list(available_columns: list[str]) -> str:
        types = {field.name: field.dataType.simpleString() for field in table.schema}
        return ", ".join(
            f"CAST({name if name in available_columns else 'NULL'} AS {types[name]}) AS {name}"
            for name in types
        )

    def build_path_query(path: str) -> str:
        is_managed = path.startswith(f"{version.store.root}/")
        available_columns = (
            table.schema.names
            if is_managed
            else version.store.spark.read.parquet(path).columns
        )
        return f"SELECT {build_select_list(available_columns)} FROM parquet.{_quote_identifier(path)}"

    return (
        " UNION ALL ".join(map(build_path_query, table.paths))
        or f"SELECT {build_select_list([])} WHERE false"
    )


def refresh_views(version: Version) -> None:
    """Point bound session views, and any catalog views configured in the version's notes, at this version."""
    spark = version.store.spark
    if spark.conf.get(_TRACKED_STORE_SETTING, None) == version.store.root:
        _replace_temporary_views(
            {table: version.read(table.name) for table in TABLES}, VIEW_PREFIX
        )
    if name := version.notes.get("view_database"):
        database = ".".join(map(_quote_identifier, name.split(".")))
        view_to_table = {table.public_name: table.name for table in TABLES} | {
            REVIEW_LOG: REVIEW_LOG
        }
        views = {
            view: _build_select_sql(version, version.tables[table])
            for view, table in view_to_table.items()
        }
        views |= {
            view: sql.format(database=database) for view, sql in _DERIVED_VIEWS.items()
        }
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for view, sql in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {sql}")
