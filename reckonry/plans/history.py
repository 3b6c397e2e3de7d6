"""Jobs that track history a plain upsert would overwrite: daily revenue restatements and past customer attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reckonry.model import CUSTOMERS, ORDERS
from reckonry.operators.constraints import sound_rows
from reckonry.operators.history import customer_history, revenue_restatements
from reckonry.operators.kpis import compute_daily_revenue
from reckonry.operators.merging import upsert
from reckonry.operators.staging import stage
from reckonry.plans.ledger import begin_ledger_draft, commit_ledger
from reckonry.plans.upserts import upsert_rows
from reckonry.runtime.scratch import materialize_measured, temporary_folder
from reckonry.runtime.session import run_concurrently
from reckonry.sources.store import Store, Version

DAILY_FIGURES = "daily_revenue"
RESTATEMENTS = "restatements"
LATE_ROWS = "late_orders"
CUSTOMER_HISTORY = "customer_history"

_SEEN_LINES = "seen_lines"
_LINE_KEY_COLUMNS = ["delivery_date", "line_id"]


def restate_daily_revenue(store: Store, raw_orders: DataFrame) -> Version:
    """Apply deliveries newer than the watermark (the last applied delivery date) and record the days each restates.

    Daily revenue is computed in full from the stored orders once. Later runs update only the affected days, so
    this job must be the only writer to the store's orders table.

    A valid late-arriving row with a delivery date at or before the watermark could overwrite a newer correction. It is
    quarantined once in ``LATE_ROWS`` with a reason; redeliver it under a new date to apply it.
    """
    draft = begin_ledger_draft(store)
    stored_orders = draft.read(ORDERS.name)
    valid_orders = sound_rows(raw_orders, ORDERS)
    if DAILY_FIGURES not in draft.tables:
        draft.replace(DAILY_FIGURES, compute_daily_revenue(stored_orders))
    if watermark := draft.notes.get("restated_through"):
        is_new = col("delivery_date") > date.fromisoformat(watermark)
        late_orders = (
            valid_orders.filter(~is_new)
            .join(draft.read(_SEEN_LINES), _LINE_KEY_COLUMNS, "left_anti")
            .select(valid_orders.columns)
        )
        late_orders = draft.append(
            LATE_ROWS,
            late_orders.withColumn(
                "reason", lit(f"deliveries up to {watermark} were done")
            ),
        )
        draft.append(_SEEN_LINES, late_orders.select(_LINE_KEY_COLUMNS))
        valid_orders = valid_orders.filter(is_new)

    with temporary_folder(store.spark, "corrections") as scratch_dir:
        corrections, metrics = materialize_measured(
            valid_orders, scratch_dir, delivery=F.max("delivery_date").cast("string")
        )
        order_versions = corrections.withColumn("arrival", struct(*_LINE_KEY_COLUMNS))

        def apply_restatements() -> None:
            daily_revenue = draft.read(DAILY_FIGURES)
            restatements = draft.append(
                RESTATEMENTS,
                revenue_restatements(stored_orders, daily_revenue, corrections),
            )
            updates = restatements.withColumnsRenamed(
                {"orders_after": "order_count", "revenue_after": "net_revenue"}
            )
            draft.replace(
                DAILY_FIGURES,
                upsert(daily_revenue, updates, ["order_date"], "delivery_date"),
            )

        run_concurrently(
            store.spark,
            apply_restatements,
            lambda: upsert_rows(draft, ORDERS, order_versions, "arrival"),
            lambda: draft.append(_SEEN_LINES, corrections.select(_LINE_KEY_COLUMNS)),
        )
    return commit_ledger(draft, restated_through=metrics["delivery"] or watermark)


def rebuild_customer_history(output_store: Store, raw_customers: DataFrame) -> Version:
    """Rebuild the region and segment history from all customer deliveries."""
    draft = output_store.begin()
    draft.replace(CUSTOMER_HISTORY, customer_history(stage(raw_customers, CUSTOMERS)))
    return draft.publish()
