"""Streaming jobs for incoming payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, date_sub, expr, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reckonry.functions.dates import utc_date, utc_midnight
from reckonry.functions.measures import is_success, percent
from reckonry.model import LONG, PAYMENTS
from reckonry.operators.calendar import broadcast_calendar
from reckonry.operators.constraints import (
    as_typed_with_originals,
    get_rejected_raw_rows,
    validate_rows,
)
from reckonry.operators.payments import payment_summary
from reckonry.operators.staging import stage
from reckonry.plans.upserts import adopt_table
from reckonry.runtime.session import run_concurrently
from reckonry.sources.store import Draft, Store
from reckonry.streaming.runner import (
    StreamOptions,
    append_changes,
    start_store_stream,
    start_aggregate_stream,
    with_materialized_batch,
    read_file_stream,
)

SUMMARY = "payment_summary"
HEALTH = "payment_health"
QUARANTINE = "quarantined_payments"

# ``source_line_id`` records each payment's input line. It is null for pre-existing payments.
STORED_PAYMENT_SCHEMA = StructType([*PAYMENTS.schema]).add("source_line_id", LONG)


def start_payment_summary(
    feed: str, store: Store, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that maintains payment counts and amounts by day and status.

    There is no watermark, so late data is never dropped. The state is no larger than the summary itself.
    """
    staged_df = stage(
        read_file_stream(store.spark, feed, PAYMENTS.raw_schema, pace), PAYMENTS
    )
    keys = ["payment_date", "payment_status"]
    return start_aggregate_stream(
        payment_summary(staged_df), store, SUMMARY, keys, "payments", pace
    )


def start_payment_health(
    feed: str,
    targets: DataFrame,
    store: Store,
    pace: StreamOptions = StreamOptions(),
    days: int = 7,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Track each payment method's success rate over sliding windows of ``days`` days against the last day's target.

    The feed contains typed payments. By default, late data is never dropped and the state has one row per method and
    day. A ``max_delay`` such as ``"60 days"`` sets a watermark; windows behind it are finalized and evicted from state.
    """
    payments_df = read_file_stream(store.spark, feed, PAYMENTS.schema, pace).withColumn(
        "paid_at", utc_midnight("payment_date")
    )
    if max_delay:
        payments_df = payments_df.withWatermark("paid_at", max_delay)
    windowed_df = (
        payments_df.groupBy(
            "payment_method", window("paid_at", f"{days} days", "1 day")
        )
        .agg(
            count("*").alias("payments"),
            percent(count_if(is_success()), count("*")).alias("success_rate"),
        )
        .withColumn("last_date", date_sub(utc_date("window.end"), 1))
    )
    health_df = windowed_df.join(
        broadcast_calendar(targets), expr("last_date = metric_date"), "left"
    ).selectExpr(
        "payment_method",
        "last_date",
        "payments",
        "success_rate",
        "coalesce(success_rate < 100 * target_payment_success_rate, false) AS below_target",
    )
    return start_aggregate_stream(
        health_df, store, HEALTH, ["payment_method", "last_date"], "payments", pace
    )


def _upsert_payments(draft: Draft, screened: DataFrame, _scratch: str) -> None:
    valid_df = screened.filter("reason IS NULL").select(
        *PAYMENTS.columns, col("line_id").alias("source_line_id")
    )
    run_concurrently(
        draft.store.spark,
        lambda: append_changes(
            draft, PAYMENTS.name, valid_df, [PAYMENTS.key], "source_line_id"
        ),
        lambda: append_changes(
            draft,
            QUARANTINE,
            get_rejected_raw_rows(screened, PAYMENTS),
            ["line_id"],
            "line_id",
        ),
    )


def start_payment_upserts(
    feed: str,
    store: Store,
    pace: StreamOptions = StreamOptions(),
    opening: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts payments into the stored table and quarantines each invalid row once.

    The row with the highest ``line_id`` per payment is kept regardless of arrival order, so late and duplicate files
    are safe. If ``opening`` is given, a new store is initialized from the Parquet table at that path.
    """
    draft = store.begin()
    if opening and PAYMENTS.name not in draft.tables:
        adopt_table(draft, PAYMENTS, opening, STORED_PAYMENT_SCHEMA)
        draft.publish()
    validated_df = validate_rows(
        read_file_stream(store.spark, feed, PAYMENTS.raw_schema, pace), PAYMENTS
    )
    return start_store_stream(
        as_typed_with_originals(validated_df, PAYMENTS),
        store,
        with_materialized_batch(_upsert_payments),
        pace,
    )
