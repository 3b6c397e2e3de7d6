"""Tests for streaming jobs: intermediate results between micro-batches and state recovery after a restart."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS, TARGETS
from reckonry.sources.store import Draft, Store
from reckonry.streaming import kpis, orders, payments, reconciliation
from reckonry.streaming.runner import StreamOptions, compact_store, read_current
from tests.building import (
    make_arrow_table,
    customer,
    make_raw_rows,
    make_dataframe,
    order,
    payment,
    target,
)
from tests.comparing import assert_same_rows, to_tuples

DAY = date(2030, 1, 1)


class ParquetStreamSource:
    def __init__(self, folder: Path, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.schema = schema
        self.numbers = count()

    def add(self, rows) -> None:
        pq.write_table(
            make_arrow_table(self.schema, rows),
            f"{self.folder}/{next(self.numbers)}.parquet",
        )


@pytest.fixture
def order_feed(tmp_path):
    return ParquetStreamSource(tmp_path / "orders", ORDERS.raw_schema)


@pytest.fixture
def payment_feed(tmp_path):
    return ParquetStreamSource(tmp_path / "payments", PAYMENTS.raw_schema)


def run_with_injected_failure(start_query, monkeypatch, after_publishing: bool) -> None:
    """Run a query and fail its first micro-batch just before or just after it publishes."""
    original_publish = Draft.publish

    def publish_with_failure(draft, **notes):
        if after_publishing:
            original_publish(draft, **notes)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", publish_with_failure)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_rows_are_counted_exactly_once_after_crash(
    store, payment_feed, monkeypatch, after_publishing
):
    def start_query():
        return payments.start_payment_summary(payment_feed.folder, store)

    payment_feed.add(make_raw_rows([payment(), payment(day="n/a", status="")]))
    run_with_injected_failure(start_query, monkeypatch, after_publishing)
    payment_feed.add(
        make_raw_rows(
            [payment(status="SUCCESS "), payment(day=None, status=None, amount="x")]
        )
    )
    start_query().awaitTermination()
    assert_same_rows(
        read_current(store.current(), payments.SUMMARY),
        [(DAY, "success", 2, 200), (None, None, 2, 100)],
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_alerts_are_emitted_exactly_once_after_crash(
    spark, store, order_feed, monkeypatch, after_publishing
):
    def start_query():
        return orders.start_quality_alerts(
            order_feed.folder, make_dataframe(spark, CUSTOMERS, [customer()] * 2), store
        )

    order_feed.add(make_raw_rows([order(amount="-1"), order("O2")]))
    run_with_injected_failure(start_query, monkeypatch, after_publishing)
    start_query().awaitTermination()
    assert to_tuples(
        store.current().read(orders.ALERTS).select("line_id", "issue_type")
    ) == [(1, "negative_order_value")]


def test_running_query_keeps_output_table_up_to_date(store, order_feed):
    query = orders.start_duplicate_orders(
        order_feed.folder, store, StreamOptions(interval="200 milliseconds")
    )
    try:
        for delivery_date in ("2030-01-01", "2039-01-01"):
            order_feed.add(make_raw_rows([order(), order("")], delivery_date))
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(read_current(store.current(), orders.DUPLICATES)) == [
        ("O1", 2, DAY, date(2039, 1, 1))
    ]


@pytest.mark.parametrize(("max_delay", "counted"), [(None, 2), ("30 days", 1)])
def test_late_payment_updates_windows_unless_finalized(
    spark, store, tmp_path, max_delay, counted
):
    feed = ParquetStreamSource(tmp_path / "payments", PAYMENTS.schema)
    targets_df = make_dataframe(spark, TARGETS, [target()])
    for rows in (
        [payment(), payment(day="2030-06-01")],
        [payment(day="2030-06-02")],
        [payment(status="failed")],
    ):
        feed.add(rows)
        payments.start_payment_health(
            feed.folder, targets_df, store, max_delay=max_delay
        ).awaitTermination()
    period_df = read_current(store.current(), payments.HEALTH).filter(
        "last_date = '2030-01-01'"
    )
    assert to_tuples(period_df.select("payments", "below_target")) == [
        (counted, counted == 2)
    ]


def test_payment_upserts_ignore_stale_and_redelivered_records(store, payment_feed):
    newer_rows = make_raw_rows(
        [payment(amount="2"), payment(amount="-3")], first_line=20
    )
    for rows in (
        newer_rows,
        make_raw_rows([payment(amount="1")], first_line=10) + newer_rows,
    ):
        payment_feed.add(rows)
    payments.start_payment_upserts(
        payment_feed.folder, store, StreamOptions(max_files=1)
    ).awaitTermination()
    snapshot = store.current()
    assert snapshot.notes["last_batch_id"] == 1
    assert to_tuples(
        read_current(snapshot, "payments").select("payment_amount", "source_line_id")
    ) == [(2, 20)]
    quarantined_df = read_current(snapshot, payments.QUARANTINE).select(
        "payment_amount", "reason"
    )
    assert to_tuples(quarantined_df) == [("-3", "payment_amount: range")]
    assert set(store.version(1).read("payments").inputFiles()) < set(
        snapshot.read("payments").inputFiles()
    )
    assert_same_rows(
        compact_store(store).read("payments"), read_current(snapshot, "payments")
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_corrections_retract_previous_values_from_kpis(
    request, session, tmp_path, order_feed, payment_feed
):
    store = Store(request.getfixturevalue(session), str(tmp_path / "store"))

    def process_batch(order_rows, payment_rows, first_line):
        order_feed.add(make_raw_rows(order_rows, first_line=first_line))
        payment_feed.add(make_raw_rows(payment_rows, first_line=first_line))
        kpis.start_daily_kpis(
            order_feed.folder, payment_feed.folder, store
        ).awaitTermination()
        return sorted(
            row[:4] for row in to_tuples(store.current().read(kpis.DAILY_KPIS))
        )

    second_day = date(2030, 1, 2)
    third_day = date(2030, 1, 3)
    assert process_batch(
        [order("O1")], [payment("P1", "O1"), payment("P2", "O3")], 10
    ) == [(DAY, 1, 100, 100)]
    corrected_kpis = process_batch(
        [order("O2", "n/a", second_day), order("O3", "5", third_day)],
        [payment("P1", "O2")],
        30,
    )
    assert corrected_kpis == [
        (DAY, 1, 100, 0),
        (second_day, 1, None, 100),
        (third_day, 1, 5, 100),
    ]
    # The cancellation is newer than its order, while the other two rows are older than the stored ones.
    assert (
        process_batch(
            [order("O1", status="cancelled"), order("O2")], [payment("P1", "O1")], 20
        )
        == corrected_kpis[1:]
    )


def test_unpaid_order_is_reported_only_after_grace_period(store, tmp_path):
    order_feed = ParquetStreamSource(tmp_path / "orders", ORDERS.schema)
    payment_feed = ParquetStreamSource(tmp_path / "payments", PAYMENTS.schema)

    def read_issue_keys():
        return sorted(
            row.issue_key
            for row in store.current().read(reconciliation.ISSUES).collect()
        )

    def process_batch(order_rows, payment_rows):
        order_feed.add(order_rows)
        payment_feed.add(payment_rows)
        reconciliation.start_reconciliation(
            order_feed.folder, payment_feed.folder, store
        ).awaitTermination()
        return read_issue_keys()

    assert (
        process_batch(
            [order("IN TIME"), order("TOO LATE")],
            [payment("EARLY", "LAGGING", "1", "2030-01-31")],
        )
        == []
    )
    new_payments = [
        payment("P2", "IN TIME", day="2030-01-31"),
        payment("P3", "TOO LATE", day="2030-02-01"),
    ]
    new_payments.append(payment("P4", "NOWHERE", day="2030-02-01"))
    late_orders = [order("LAGGING", day="2030-01-30"), order("LAST", day="2030-01-30")]
    assert process_batch(late_orders, new_payments) == ["EARLY", "TOO LATE"]
    for _ in range(2):
        reconciliation.close_reconciliation(store)
        assert read_issue_keys() == ["EARLY", "LAST", "TOO LATE"]
    unmatched_df = store.current().read(reconciliation.UNMATCHED_PAYMENTS)
    assert_same_rows(unmatched_df.dropna().select("payment_id"), [("P3",), ("P4",)])


def test_future_dated_payments_do_not_expire_grace_periods(store, tmp_path):
    order_feed = ParquetStreamSource(tmp_path / "orders", ORDERS.schema)
    payment_feed = ParquetStreamSource(tmp_path / "payments", PAYMENTS.schema)
    order_feed.add(
        [order("O1"), order("O2", day="2030-01-20"), order("O3", day="2030-01-20")]
    )
    future_dated_payments = [
        payment(f"T{day}", "O2", day=day)
        for day in ("2030-02-10", "2042-01-01", "2042-01-02")
    ]
    for payment_rows in (
        future_dated_payments,
        [
            payment("SHORT", "O1", "1", "2030-01-02"),
            payment("STRAY", "O9", day="2030-01-02"),
        ],
    ):
        payment_feed.add(payment_rows)
        reconciliation.start_reconciliation(
            order_feed.folder, payment_feed.folder, store
        ).awaitTermination()
    assert to_tuples(
        store.current().read(reconciliation.ISSUES).select("issue_key")
    ) == [("SHORT",)]
    unmatched_df = store.current().read(reconciliation.UNMATCHED_PAYMENTS)
    assert to_tuples(unmatched_df.select("payment_id", "reason")) == [
        ("STRAY", "no order was waiting for it")
    ]
