"""Tests for batch job outputs and the stored state after reruns, rejected input and crashes."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from reckonry.errors import InvalidInput
from reckonry.model import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    REVIEW_INBOX_SCHEMA,
    REVIEW_LOG,
    TABLES,
    TARGETS,
)
from reckonry.operators.constraints import check_ledger_integrity
from reckonry.operators.joins import sift
from reckonry.operators.kpis import compute_daily_revenue
from reckonry.plans import (
    dashboard,
    exports,
    history,
    ledger,
    loading,
    marts,
    quarantine,
)
from reckonry.plans.drill import load_with_simulated_crash
from reckonry.plans.reviews import REJECTED_SUBMISSIONS, record_reviews
from reckonry.runtime.scratch import materialize_measured
from reckonry.sources.csv_files import read_delivered
from reckonry.sources.store import Store
from tests.building import (
    customer,
    make_raw_rows,
    make_dataframe,
    order,
    payment,
    target,
    write_delivery,
)
from tests.comparing import assert_same_rows, read_output_lines, to_tuples

NOW = datetime(2030, 6, 1, tzinfo=UTC)
VALID_ROWS = {
    CUSTOMERS: [customer()],
    ORDERS: [order("O1", "1"), order("O2", "12.34", "2030-01-03"), order("O1", "100")],
    PAYMENTS: [payment("P1", "O2", "12.340000000000005")],
    TARGETS: [target("2030-01-03", "10")],
}


def raw_tables(spark, rows):
    return {
        table: make_dataframe(spark, table.raw_schema, make_raw_rows(table_rows))
        for table, table_rows in rows.items()
    }


def create_typed_tables(spark, rows):
    return {
        table: make_dataframe(spark, table, rows.get(table, ())) for table in TABLES
    }


def get_order_amounts(version):
    return dict(to_tuples(version.read("orders").select("order_id", "order_amount")))


def get_run_statuses(store):
    return to_tuples(
        loading.read_runs(store.current())
        .orderBy("run_id")
        .select("delivery", "status")
    )


def get_data_snapshot(version):
    return {table: version.tables[table.name] for table in TABLES}, version.folders


class TestRebuild:
    def test_clean_data_produces_one_kpi_row_per_day_and_no_issues(
        self, store, tmp_path
    ):
        days = [date(2030, 1, 1) + timedelta(days=offset) for offset in range(10)]
        rows = {
            CUSTOMERS: [customer()],
            ORDERS: [order(f"O{day}", day=day) for day in days],
            PAYMENTS: [payment(f"P{day}", f"O{day}", day=day) for day in days],
            TARGETS: [target(day) for day in days],
        }
        marts.rebuild_marts(store, write_delivery(tmp_path / "earlier", VALID_ROWS))
        rebuilt = marts.rebuild_marts(store, write_delivery(tmp_path / "later", rows))
        assert set(marts.MART_AMOUNTS) <= set(rebuilt.tables)
        assert [
            rebuilt.read(name).count()
            for name in ("stg_orders", "daily_kpis", "quality_issues")
        ] == [10, 10, 0]

    def test_parse_errors_are_reported_and_raise_only_in_strict_mode(
        self, store, tmp_path
    ):
        delivery = write_delivery(
            tmp_path, {ORDERS: [order(), order("O2", "1,204.50", discount="")]}
        )
        staged = marts.stage_table(store, delivery, ORDERS)
        assert to_tuples(staged.read(marts.parse_errors_table_name(ORDERS))) == [
            ("orders", 2, "order_amount", "1,204.50")
        ]
        with pytest.raises(InvalidInput, match="line 2: cannot read order_amount"):
            marts.rebuild_marts(store, delivery, strict=True)
        assert store.current() == staged


class TestControlledLoad:
    def test_valid_delivery_is_upserted_exported_and_logged(self, store, tmp_path):
        delivery = write_delivery(tmp_path / "first", VALID_ROWS)
        run = loading.load_delivery(store, delivery)
        loaded = store.current()
        assert (
            run.run_id,
            run.orders_loaded,
            run.payments_loaded,
            run.issues_exported,
        ) == (1, 2, 1, 1)
        assert read_output_lines(f"{store.root}/latest/daily_kpis.csv") == [
            "order_date,order_count,net_revenue,payment_success_rate",
            "2030-01-01,1,100.00,0.00",
            "2030-01-03,1,12.34,100.00",
        ]
        assert read_output_lines(loaded.folder(exports.ISSUE_EXPORT))[1:] == [
            "order_without_payment,2030-01-01,order,O1"
        ]
        (log_entry,) = loading.read_runs(loaded).collect()
        assert (
            log_entry.status == "success"
            and log_entry.started_at < log_entry.finished_at
        )

        assert loading.load_delivery(store, delivery).run_id == 2
        assert_same_rows(store.current().read("orders"), loaded.read("orders"))

    def test_invalid_row_rejects_delivery_and_leaves_tables_and_exports_unchanged(
        self, store, tmp_path
    ):
        loading.load_delivery(store, write_delivery(tmp_path / "first", VALID_ROWS))
        before = get_data_snapshot(store.current())
        error_cases = {
            "status: allowed_value": {
                ORDERS: [order("O3", status=" Completed "), order("O3")]
            },
            "unknown orders, such as O4": {
                ORDERS: [order("O3")],
                PAYMENTS: [payment("P2", "O4")],
            },
        }
        for i, (message, rows) in enumerate(error_cases.items()):
            with pytest.raises(InvalidInput, match=message):
                loading.load_delivery(store, write_delivery(tmp_path / f"bad{i}", rows))
        assert get_data_snapshot(store.current()) == before
        assert get_run_statuses(store) == [
            ("first", "success"),
            ("bad0", "failed"),
            ("bad1", "failed"),
        ]

    def test_rejected_delivery_is_fully_validated_but_not_fully_materialized(
        self, store, tmp_path, monkeypatch
    ):
        def materialize_spy(*args, **kwargs):
            df, metrics = materialize_measured(*args, **kwargs)
            materialized_counts.append(df.count())
            return df, metrics

        materialized_counts = []
        monkeypatch.setattr(loading, "materialize_measured", materialize_spy)
        # The invalid rows are synthetic test data.
        invalid_rows = {
            ORDERS: [*VALID_ROWS[ORDERS], order("O3", "-1"), order("O4", "many")],
            TARGETS: [target(rate="2")],
        }
        with pytest.raises(InvalidInput) as exc_info:
            loading.load_delivery(
                store, write_delivery(tmp_path / "in", VALID_ROWS | invalid_rows)
            )
        assert str(exc_info.value) == (
            "orders.csv: 2 rows break a field rule, first line 4 (order_amount: range); "
            "daily_kpi_targets.csv: 1 rows break a field rule, first line 1 (target_payment_success_rate: range)"
        )
        assert sorted(materialized_counts) == [0, 1, 1, 2]

    def test_non_broadcast_foreign_key_check_joins_only_referenced_parents(
        self, strained_spark, tmp_path, monkeypatch
    ):
        def sift_spy(df, keys):
            splits = sift(df, keys)
            joined_keys.extend(row[0] for row in splits[0].collect())
            return splits

        joined_keys = []
        store = Store(strained_spark, str(tmp_path / "store"))
        loading.load_delivery(store, write_delivery(tmp_path / "first", VALID_ROWS))
        monkeypatch.setattr(loading, "sift", sift_spy)
        second_delivery = write_delivery(
            tmp_path / "later", {PAYMENTS: [payment("P2", "O1"), payment("P3", "O9")]}
        )
        with pytest.raises(
            InvalidInput, match="1 rows name unknown orders, such as O9"
        ):
            loading.load_delivery(store, second_delivery)
        assert joined_keys == ["O1"]

    def test_crashed_load_publishes_no_data_and_completes_on_restart(
        self, store, tmp_path
    ):
        inbox = tmp_path / "inbox"
        write_delivery(inbox / "1", {ORDERS: [order("O9")]})
        write_delivery(inbox / "2", VALID_ROWS)
        load_with_simulated_crash(store, str(inbox))
        assert {path.name for path in (tmp_path / "the store").iterdir()} & {
            "orders",
            "payments",
        } == {"orders"}
        assert get_order_amounts(store.current()) == {}

        assert set(
            get_order_amounts(recovered := loading.load_deliveries(store, str(inbox)))
        ) == {"O1", "O2"}
        assert get_run_statuses(store) == [
            ("1", "failed"),
            ("2", "running"),
            ("2", "success"),
        ]
        # The rejected delivery is not retried, even though the customer it references now exists.
        assert loading.load_deliveries(store, str(inbox)) == recovered

    def test_simulated_crash_does_not_read_later_deliveries(
        self, store, tmp_path, monkeypatch
    ):
        def read_spy(spark, delivery, table, **options):
            deliveries_read.add(delivery.rpartition("/")[2])
            return read_delivered(spark, delivery, table, **options)

        deliveries_read = set()
        monkeypatch.setattr(loading, "read_delivered", read_spy)
        for name in "12":
            write_delivery(tmp_path / "inbox" / name, VALID_ROWS)
        load_with_simulated_crash(store, str(tmp_path / "inbox"))
        assert deliveries_read == {"1"}

    def test_io_error_blocks_later_deliveries_and_is_retried(
        self, store, tmp_path, monkeypatch
    ):
        def raise_disk_full(*_):
            raise OSError("disk full")

        inbox = tmp_path / "inbox"
        write_delivery(inbox / "1", VALID_ROWS)
        write_delivery(inbox / "2", {ORDERS: [order("O1", "7")]})
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(exports, "export_daily_kpis", raise_disk_full)
            loading.load_deliveries(store, str(inbox))
        assert get_order_amounts(store.current()) == {} and not store.current().folders
        assert get_order_amounts(loading.load_deliveries(store, str(inbox)))["O1"] == 7
        assert get_run_statuses(store) == [
            ("1", "failed"),
            ("1", "success"),
            ("2", "success"),
        ]


def test_amount_with_unquoted_comma_is_malformed_not_truncated(spark, store, tmp_path):
    # The malformed record is synthetic test data.
    delivery = write_delivery(
        tmp_path / "in", VALID_ROWS | {PAYMENTS: [(*payment(amount="1"), "204.50")]}
    )
    malformed_line = "P1,O1,2030-01-01,card,success,1,204.50"
    with pytest.raises(
        InvalidInput, match=r"payments.csv: .* line 1 \(record: malformed\)"
    ):
        loading.load_delivery(store, delivery)

    raw = {table: read_delivered(spark, delivery, table) for table in TABLES}
    loaded = quarantine.load_with_quarantine(store, raw, "january")
    assert (
        loaded.read("payments").isEmpty()
        and loaded.read("orders").columns == ORDERS.columns
    )
    assert to_tuples(
        loaded.read(quarantine.quarantine_table_name(PAYMENTS)).select("malformed")
    ) == [(malformed_line,)]

    staged = marts.stage_table(store, delivery, PAYMENTS)
    assert to_tuples(
        staged.read("stg_payments").select("line_id", "payment_amount")
    ) == [(1, None)]
    assert to_tuples(staged.read(marts.parse_errors_table_name(PAYMENTS))) == [
        ("payments", 1, "record", malformed_line)
    ]


def test_seed_rows_do_not_overwrite_existing_rows_and_views_are_refreshed(spark, store):
    assert [row.rows_after for row in ledger.initialize_ledger(store).collect()] == [
        0,
        0,
        0,
        0,
    ]
    ledger.initialize_ledger(store, raw_tables(spark, VALID_ROWS))
    rerun_summary = ledger.initialize_ledger(
        store, raw_tables(spark, {ORDERS: [order("O2", "5"), order("O3", buyer="C9")]})
    )
    assert [row.rows_added for row in rerun_summary.collect()] == [0, 0, 0, 0]
    assert get_order_amounts(store.current())["O1"] == 1
    assert to_tuples(spark.sql("SELECT * FROM finance_quality_issues")) == [
        ("order_without_payment", "O1")
    ]
    kpis_with_targets = spark.sql(
        "SELECT * FROM finance_daily_kpis JOIN finance_daily_kpi_targets ON order_date = metric_date"
    )
    assert kpis_with_targets.count() == 1
    assert store.current().read(REVIEW_LOG).count() == 0


def test_load_refreshes_views_and_persistent_views_work_across_sessions(
    spark, store, tmp_path
):
    ledger.initialize_ledger(store, database="books")
    assert spark.newSession().table("books.quality_issues").isEmpty()
    overrides = {
        PAYMENTS: [
            *VALID_ROWS[PAYMENTS],
            payment("P2", "O2", "1", status="failed"),
            payment("P3", "O2", "12.34"),
        ]
    }
    loading.load_delivery(
        store, write_delivery(tmp_path / "first", VALID_ROWS | overrides)
    )
    other_session = spark.newSession()
    for view in (
        "orders",
        "daily_kpi_targets",
        "daily_kpis",
        "quality_issues_dated",
        "quality_issues",
    ):
        persistent_view = other_session.table(f"books.{view}")
        temp_view = spark.table(f"finance_{view}")
        assert persistent_view.dtypes == temp_view.dtypes and not temp_view.isEmpty()
        assert_same_rows(persistent_view, temp_view)


def test_quarantine_cascades_to_child_rows_and_is_idempotent(spark, store):
    raw = raw_tables(
        spark,
        {
            CUSTOMERS: [customer("C1"), customer("C2", signup="soon")],
            ORDERS: [order("O1"), order("O2", " 1e2 ", buyer="C2")],
            PAYMENTS: [payment("P1"), payment("P2", "O2")],
        },
    )
    for _ in range(2):
        loaded = quarantine.load_with_quarantine(store, raw, "january")
    quarantined_orders = loaded.read(quarantine.quarantine_table_name(ORDERS)).select(
        "order_amount", "reason", "batch"
    )
    assert to_tuples(quarantined_orders) == [
        (" 1e2 ", "customer_id: foreign_key", "january")
    ]
    assert to_tuples(
        loaded.read(quarantine.quarantine_table_name(PAYMENTS)).select("payment_id")
    ) == [("P2",)]
    assert (
        check_ledger_integrity(ledger.read_ledger(loaded))
        .filter("faulty_rows > 0")
        .isEmpty()
    )

    next_version = quarantine.load_with_quarantine(
        store, {CUSTOMERS: raw[CUSTOMERS]}, "february"
    )
    assert_same_rows(
        next_version.read(quarantine.quarantine_table_name(CUSTOMERS)).select("batch"),
        [("january",), ("february",)],
    )


def test_upsert_table_is_idempotent_and_allows_subsequent_loads(spark, store, tmp_path):
    (raw,) = raw_tables(spark, {ORDERS: [order("O1"), order("O1", "-1")]}).values()
    changes = []
    for _ in range(2):
        merged = quarantine.upsert_table(store, ORDERS, raw, "january")
        changes += to_tuples(
            quarantine.read_with_changes(merged, ORDERS).select(
                "order_amount", "change_type"
            )
        )
    assert changes == [(100, "inserted"), (100, "unchanged")]
    assert to_tuples(
        merged.read(quarantine.quarantine_table_name(ORDERS)).select("reason")
    ) == [("order_amount: range",)]
    assert (
        loading.load_delivery(
            store, write_delivery(tmp_path / "next", VALID_ROWS)
        ).orders_loaded
        == 2
    )


def test_incremental_restatement_matches_full_recomputation(spark, store):
    first_batch = make_raw_rows([order("O1"), order("O2", "10")], "2030-02-01")
    second_batch = make_raw_rows(
        [order("O1", day="2030-01-05"), order("O2", "10")], "2030-03-01", 10
    )
    late_rows = make_raw_rows([order("O3")], "2030-02-01", 5)
    for rows in (
        first_batch,
        first_batch + second_batch + late_rows,
        first_batch + second_batch + late_rows,
    ):
        restated = history.restate_daily_revenue(
            store, make_dataframe(spark, ORDERS.raw_schema, rows)
        )
    assert_same_rows(
        restated.read(history.RESTATEMENTS),
        [
            (date(2030, 2, 1), date(2030, 1, 1), 0, 2, 0, 110),
            (date(2030, 3, 1), date(2030, 1, 1), 2, 1, 110, 10),
            (date(2030, 3, 1), date(2030, 1, 5), 0, 1, 0, 100),
        ],
    )
    assert_same_rows(
        restated.read(history.DAILY_FIGURES),
        compute_daily_revenue(restated.read("orders")),
    )
    skipped_rows = restated.read(history.LATE_ROWS).select("order_id", "reason")
    assert to_tuples(skipped_rows) == [("O3", "deliveries up to 2030-02-01 were done")]


def test_submissions_are_deduplicated_and_rejection_reasons_are_recorded(spark, store):
    # The review decisions are synthetic test data.
    valid = (7, "O1", "high", "desk_1", "", None, None)
    invalid = (8, None, "High", "desk_1", "escalated", None, None)
    record_reviews(
        store, make_dataframe(spark, REVIEW_INBOX_SCHEMA, [valid, valid, invalid]), NOW
    )
    next_day = NOW + timedelta(days=1)
    version = record_reviews(
        store,
        make_dataframe(spark, REVIEW_INBOX_SCHEMA, [valid, invalid, (3, *valid[1:])]),
        next_day,
    )
    review_log = version.read(REVIEW_LOG).select(
        "review_id", "submission_id", "reviewed_at"
    )
    assert_same_rows(review_log, [(1, 7, NOW), (2, 3, next_day)])
    reasons = version.read(REJECTED_SUBMISSIONS).select("submission_id", "reason")
    assert to_tuples(reasons) == [(8, "issue_key: not_null; severity: allowed_value")]


def test_dashboard_refresh_publishes_tables_with_shared_date_dimension(spark, store):
    tables = create_typed_tables(
        spark, {ORDERS: [order()], TARGETS: [target("2030-01-08")]}
    )
    refreshed = dashboard.refresh_dashboard(
        tables, ledger.begin_ledger_draft(store).read(REVIEW_LOG), store
    )
    expected_dates = [(date(2030, 1, day),) for day in range(1, 9)]
    assert_same_rows(
        refreshed.read(dashboard.DATES).select("calendar_date"), expected_dates
    )
    assert_same_rows(
        refreshed.read(dashboard.MEASURES).select("calendar_date"), expected_dates
    )
    assert to_tuples(
        refreshed.read(dashboard.ISSUE_REVIEWS).select("issue_key", "review_count")
    ) == [("O1", 0)]


def test_derived_targets_are_exported_in_delivery_format(spark, store):
    draft = store.begin()
    assert (
        exports.export_targets(
            draft,
            make_dataframe(spark, ORDERS, [order(), order("O2", day="2030-01-03")]),
        )
        == 3
    )
    exported_targets = read_delivered(
        spark, draft.publish().folder(exports.TARGET_DELIVERY), TARGETS
    )
    assert sorted(to_tuples(exported_targets))[:2] == [
        (1, "2030-01-01", "105.00", "0.8000", "1", None),
        (2, "2030-01-02", "0.00", "0.8000", "0", None),
    ]
