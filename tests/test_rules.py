"""Tests for business rules, using handwritten rows and manually calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from reckonry.model import (
    CUSTOMERS,
    DATE,
    MONEY,
    ORDERS,
    PAYMENTS,
    TARGETS,
    build_schema,
)
from reckonry.operators import (
    anomalies,
    constraints,
    dashboard,
    issues,
    kpis,
    merging,
    quality,
    receivables,
    revenue,
)
from reckonry.operators.staging import stage
from reckonry.operators.targets import derive_targets, kpi_target_comparison
from tests.building import (
    customer,
    make_raw_rows,
    make_dataframe,
    order,
    payment,
    target,
)
from tests.comparing import assert_same_rows, to_tuples

DAY = date(2030, 1, 1)


def staged(spark, table, rows):
    return stage(make_dataframe(spark, table.raw_schema, make_raw_rows(rows)), table)


def test_retried_payment_counts_once_by_order_and_twice_by_attempt(spark):
    orders = make_dataframe(spark, ORDERS, [order(discount="10")])
    payments = make_dataframe(
        spark, PAYMENTS, [payment("P1", status="failed"), payment("P2")]
    )
    assert to_tuples(kpis.daily_kpis(orders, payments)) == [(DAY, 1, 90, 100)]
    assert to_tuples(kpis.compute_daily_kpis_by_attempt(orders, payments)) == [
        (DAY, 2, 180, 50)
    ]


def test_day_with_only_cancelled_orders(spark):
    orders = make_dataframe(spark, ORDERS, [order(status="cancelled")])
    payments = make_dataframe(spark, PAYMENTS, [payment()])
    assert to_tuples(kpis.daily_kpis(orders, payments)) == []
    assert to_tuples(kpis.compute_daily_kpis_by_attempt(orders, payments)) == [
        (DAY, 0, 0, 100)
    ]
    assert to_tuples(quality.missing_dates(orders)) == []


def test_daily_revenue_can_exceed_order_amount_precision(spark):
    orders = make_dataframe(
        spark, ORDERS, [order("O1", "6000000000"), order("O2", "6000000000")]
    )
    assert (
        kpis.compute_daily_kpis_by_attempt(orders, make_dataframe(spark, PAYMENTS, []))
        .first()
        .net_revenue
        == 12_000_000_000
    )


def test_revenue_and_status_check_include_unknown_status_but_exclude_null(spark):
    orders = staged(
        spark, ORDERS, [order("O1", status=None), order("O2", "7", status=" Refunded")]
    )
    assert to_tuples(kpis.compute_daily_revenue(orders)) == [(DAY, 1, 7)]
    assert to_tuples(quality.invalid_order_status(orders)) == [
        ("invalid_order_status", "O2")
    ]


def test_duplicates_are_reported_once_but_all_count_toward_revenue(spark):
    orders = staged(spark, ORDERS, [order(amount="50")] * 2)
    customers = staged(spark, CUSTOMERS, [customer()] * 3)
    quality_issues = quality.quality_issues(
        orders, customers, staged(spark, PAYMENTS, [payment()])
    )
    assert to_tuples(quality_issues) == [("duplicate_order", "O1")]
    assert to_tuples(revenue.product_revenue(orders)) == [(DAY, "tools", 1, 100)]
    assert to_tuples(revenue.regional_revenue(orders, customers)) == [
        (DAY, "north", 1, 300)
    ]


def test_day_without_target_defaults_to_on_target(spark):
    daily_revenue = kpis.compute_daily_revenue(make_dataframe(spark, ORDERS, [order()]))
    comparison = kpi_target_comparison(
        daily_revenue, make_dataframe(spark, TARGETS, [target("2030-01-02")])
    )
    assert to_tuples(
        comparison.select("order_date", "revenue_variance", "revenue_status")
    ) == [(DAY, None, "on_target")]


@pytest.mark.parametrize(
    ("amount", "verdict"),
    [
        ("79.99", "revenue_drop"),
        ("80", "normal"),
        ("150", "normal"),
        ("150.01", "revenue_spike"),
        (None, "normal"),
    ],
)
def test_anomaly_thresholds_are_exclusive_and_baseline_spans_date_gaps(
    spark, amount, verdict
):
    daily_revenue = make_dataframe(
        spark,
        build_schema(order_date=DATE, net_revenue=MONEY),
        [("2030-01-01", "100"), ("2030-03-01", amount)],
    )
    actual = anomalies.revenue_anomalies(daily_revenue).select(
        "previous_7_day_avg", "anomaly_type"
    )
    assert_same_rows(actual, [(None, "insufficient_history"), (100.0, verdict)])


def test_spike_causes_false_drop_only_with_non_robust_baseline(spark):
    amounts = ["100", "900", "100"]
    orders = make_dataframe(
        spark,
        ORDERS,
        [
            order(f"O{n}", amount, f"2030-01-0{n}")
            for n, amount in enumerate(amounts, 1)
        ],
    )
    standard = anomalies.revenue_anomalies(kpis.compute_daily_revenue(orders))
    robust = anomalies.robust_revenue_anomalies(
        orders, make_dataframe(spark, CUSTOMERS, [customer()])
    )
    assert (
        standard.filter("order_date = '2030-01-03'").first().anomaly_type
        == "revenue_drop"
    )
    assert robust.filter("order_date = '2030-01-03'").first().anomaly_type == "normal"


def test_iterative_trimming_keeps_price_at_threshold_and_detects_masked_outliers(spark):
    boundary_rows = [
        order(f"A{n}", "900" if n == 0 else "10", category="on limit")
        for n in range(10)
    ]
    same_price_rows = [
        order(f"B{n}", str(Decimal("0.10") * n), category="equal", units=n)
        for n in range(1, 40)
    ]
    masked_rows = [
        order(f"C{n}", {0: "9000000", 1: "4"}.get(n, "10"), category="masked")
        for n in range(30)
    ]
    outliers = anomalies.order_amount_outliers(
        make_dataframe(spark, ORDERS, boundary_rows + same_price_rows + masked_rows)
    )
    assert_same_rows(
        outliers.select("order_id", "removal_round", "side"),
        [("C0", 1, "high"), ("C1", 2, "low")],
    )


def test_instalments_are_mismatches_but_settle_order_and_are_not_duplicates(spark):
    orders = make_dataframe(spark, ORDERS, [order("O1"), order("O2")])
    instalments = [payment(f"P{n}", "O1", "50") for n in (1, 2)] + [
        payment(f"P{n}", "O2", "50") for n in (9, 10, 11)
    ]
    payments = make_dataframe(spark, PAYMENTS, instalments)
    assert issues.find_dated_issues(orders, payments).count() == 5
    settlements = receivables.compute_order_settlement(orders, payments).select(
        "order_id", "settlement"
    )
    assert_same_rows(settlements, [("O1", "settled"), ("O2", "overpaid")])
    assert to_tuples(receivables.find_duplicate_charges(orders, payments)) == [
        ("P9", "O2", 50, "P11", 0)
    ]


def test_detects_each_order_inconsistency_type(spark):
    orders = [
        order("FINE"),
        order("OPEN", status="pending"),
        order("UNPAID"),
        order("PAID", status="pending"),
    ]
    orders += [
        order("REFUND", status="cancelled"),
        order("GIFT", discount="101"),
        order("EARLY", day="2030-01-02"),
    ]
    orders += [order("STRANGER", status="pending", day="2029-11-30")]
    payments = [
        payment(order_id, order_id) for order_id in ("FINE", "PAID", "REFUND", "EARLY")
    ]
    tables = (
        make_dataframe(spark, ORDERS, orders),
        make_dataframe(spark, PAYMENTS, payments),
        make_dataframe(spark, CUSTOMERS, [customer()]),
    )
    actual = issues.find_inconsistent_orders(*tables).select(
        "order_id", "inconsistency"
    )
    expected_ids = ("UNPAID", "PAID", "REFUND", "GIFT", "EARLY", "STRANGER")
    assert_same_rows(actual, zip(expected_ids, issues.INCONSISTENCIES, strict=True))


def test_target_factor_can_vary_by_day(spark):
    orders = make_dataframe(
        spark, ORDERS, [order("O1", "0.10"), order("O2", day="2030-01-03")]
    )
    targets = derive_targets(
        orders, factor=expr("if(day(metric_date) = 1, 1.05, 2)")
    ).orderBy("metric_date")
    assert to_tuples(targets.select("target_revenue", "target_order_count")) == [
        (Decimal("0.11"), 1),
        (0, 0),
        (200, 1),
    ]


def test_measures_and_issue_counts_use_date_column_of_each_table(spark):
    orders = make_dataframe(spark, ORDERS, [order("O1"), order("O2", "30")])
    payments = make_dataframe(spark, PAYMENTS, [payment(amount="90", day="2030-02-01")])
    issue_facts = issues.build_issue_facts(orders, payments)
    facts = dashboard.daily_facts(
        orders,
        payments,
        make_dataframe(spark, TARGETS, [target(revenue="200")]),
        issue_facts,
    )
    assert to_tuples(dashboard.measures_between(facts, end=DAY)) == [
        (130, 2, None, -70, "below_target", 1)
    ]
    assert to_tuples(dashboard.measures_between(facts, date(2030, 1, 2))) == [
        (0, 0, 100, None, "on_target", 1)
    ]
    first_day_issues = issues.build_issue_facts(orders, payments, end=DAY)
    assert to_tuples(issues.issue_counts(first_day_issues)) == [
        (DAY, issues.UNPAID, 1, 30)
    ]
    mismatches = issues.build_issue_facts(orders, payments, types=[issues.MISMATCH])
    assert to_tuples(issues.issue_counts(mismatches)) == [
        (date(2030, 2, 1), issues.MISMATCH, 1, 10)
    ]


def test_reports_only_first_violation_per_field(spark):
    raw = make_dataframe(
        spark,
        ORDERS.raw_schema,
        make_raw_rows([order("", "-0.005", "2030-02", "x" * 21, "-0.004", units=0)]),
    )
    expected = "order_id: not_null; order_date: type; quantity: range; order_amount: range; status: length"
    assert constraints.faulty_rows(raw, ORDERS).first().reason == expected


def test_integrity_check_finds_duplicate_keys_nulls_and_orphans(spark):
    tables = {
        CUSTOMERS: make_dataframe(
            spark, CUSTOMERS, [customer(), customer(region=None)]
        ),
        ORDERS: make_dataframe(spark, ORDERS, [order(), order("O2", buyer="C2")]),
    }
    assert_same_rows(
        constraints.check_ledger_integrity(tables).filter("faulty_rows > 0"),
        [
            ("customers", "customer_id", "primary_key", 2),
            ("customers", "region", "field_rules", 1),
            ("orders", "customer_id", "foreign_key", 1),
        ],
    )


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark):
    existing = make_dataframe(spark, ORDERS, [order("O1"), order("O2")])
    rows = [order("O2", "1"), order("O3", "2"), order("O2", "3")]
    batch = constraints.sound_rows(
        make_dataframe(spark, ORDERS.raw_schema, make_raw_rows(rows)), ORDERS
    )
    merged = merging.upsert(existing, batch, ["order_id"], "line_id")
    assert_same_rows(
        merged.select("order_id", "order_amount"), [("O1", 100), ("O2", 3), ("O3", 2)]
    )
    assert_same_rows(merging.upsert(merged, batch, ["order_id"], "line_id"), merged)


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    df = spark.sql("SELECT CAST(NULL AS INT) AS given")
    assert to_tuples(merging.apply_defaults(df, {"given": 1, "omitted": 2})) == [
        (None, 2)
    ]
