"""Result checks for named queries, based on reference SQL, brute-force implementations or error bounds."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
from reckonry.queries.catalog import build_reference_sql
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_sql, to_tuples


def check_controlled_load(result, data_dir):
    assert_same_rows(
        result.drop_columns("error_message"), brute_force.controlled_load(data_dir)
    )
    assert all(
        bool(run["error_message"]) == (run["status"] == "failed")
        for run in result.to_pylist()
    )


def check_evidence_packets(result, data_dir):
    findings = {
        row.pop("finding_date"): row
        for row in run_reference_sql("investigate_days", data_dir).to_pylist()
    }
    assert len(result) == len(findings)
    for day, severity, issue_count, approval_required, evidence in to_tuples(result):
        finding = findings[day]
        assert approval_required and severity == finding["severity"]
        assert issue_count == len(finding["quality_issue_keys"])
        assert json.loads(evidence, parse_float=Decimal) == finding | {
            "date": day.isoformat()
        }


def check_ledger_integrity(result, data_dir):
    violations = {
        (table, column, check): count
        for table, column, check, count in to_tuples(result)
    }
    orders = brute_force.read_rows(data_dir, "ledger_orders")
    customer_ids = {
        row["customer_id"]
        for row in brute_force.read_rows(data_dir, "ledger_customers")
    }
    assert len(violations) == 28
    assert violations["orders", "customer_id", "foreign_key"] == sum(
        row["customer_id"] not in customer_ids for row in orders
    )
    assert violations["orders", "quantity", "field_rules"] == sum(
        row["quantity"] < 1 for row in orders
    )
    assert violations["orders", "order_id", "primary_key"] == 0


def check_approx_active_customers(result, data_dir):
    sales = brute_force.sales_by_region(data_dir)
    last_day = max(
        (
            sale["order_date"].toordinal()
            for region_sales in sales.values()
            for sale in region_sales
        ),
        default=0,
    )
    customers_by_window = defaultdict(list)
    for region, orders in sales.items():
        for sale in orders:
            for day in range(
                order_day := sale["order_date"].toordinal(),
                min(order_day + 27, last_day) + 1,
            ):
                customers_by_window[region, day].append(sale["customer_id"])
    assert len(result) == len(customers_by_window)
    for region, day, orders, estimate in to_tuples(result):
        customer_ids = customers_by_window[region, day.toordinal()]
        assert orders == len(customer_ids)
        assert abs(estimate - len(set(customer_ids))) <= max(
            2, 0.05 * len(set(customer_ids))
        )


def check_approx_order_value_quantiles(result, data_dir):
    net_amounts = defaultdict(list)
    for sale in run_reference_sql("sales", data_dir).sort_by("net").to_pylist():
        net_amounts[sale["month_start"], sale["product_category"]].append(sale["net"])
    assert len(result) == len(net_amounts)
    for month, category, order_count, *estimates in to_tuples(result):
        values = net_amounts[month, category]
        assert order_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * order_count)
            max_rank = math.ceil((quantile + 0.005) * order_count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, order_count) - 1]
            )


def check_approx_dominant_keys(result, data_dir):
    for table, column in (("orders", "customer_id"), ("payments", "order_id")):
        counts = Counter(
            row[column]
            for row in brute_force.read_rows(data_dir, f"raw_{table}")
            if row[column]
        )
        estimates = {
            key: (estimate, total)
            for name, key, estimate, total in to_tuples(result)
            if name == table
        }
        row_count = counts.total()
        assert {
            key for key, count in counts.items() if count >= 0.002 * row_count
        } <= estimates.keys()
        for key, (estimate, total) in estimates.items():
            assert total == row_count
            assert counts[key] >= 0.001 * total >= abs(estimate - counts[key])


def check_payment_failure_model(result, data_dir):
    payments = brute_force.read_rows(data_dir, "ledger_payments")
    last_day = max((row["payment_date"] for row in payments), default=None)
    holdout_rows = [
        (row["payment_id"], row["payment_status"] == "failed")
        for row in payments
        if row["payment_status"] != "pending"
        and (last_day - row["payment_date"]).days < 60
    ]
    assert_same_rows(result.select(["payment_id", "failed"]), holdout_rows)
    assert all(
        0 <= probability <= 1
        for probability in result["failure_probability"].to_pylist()
    )


def check_issue_severity_model(result, data_dir):
    issues = run_reference_sql("issue_review_status", data_dir).to_pylist()
    last_day = max((row["issue_date"] for row in issues), default=None)
    holdout_rows = [
        (row["issue_type"], row["issue_key"], row["severity"])
        for row in issues
        if (last_day - row["issue_date"]).days < 90
    ]
    assert_same_rows(result.drop_columns("predicted_severity"), holdout_rows)
    assert set(result["predicted_severity"].to_pylist()) <= {"low", "medium", "high"}


def check_revenue_forecast(result, data_dir):
    last_day = max(
        (row["order_date"] for row in brute_force.read_rows(data_dir, "ledger_orders")),
        default=None,
    )
    expected = []
    for region, sales in brute_force.sales_by_region(data_dir).items():
        revenue_by_lag = defaultdict(Decimal)
        for sale in sales:
            revenue_by_lag[
                (last_day - sale["order_date"]).days
            ] += brute_force.net_order_value(sale)
        if max(revenue_by_lag) >= 28:
            date_by_lag = {
                lag: last_day.fromordinal(last_day.toordinal() - lag)
                for lag in range(28)
            }
            expected += [
                (region, day, revenue_by_lag[lag], revenue_by_lag[28 + lag % 7])
                for lag, day in date_by_lag.items()
            ]
    assert_same_rows(result.drop_columns("forecast_revenue"), expected)
    assert all(
        0 <= forecast < math.inf for forecast in result["forecast_revenue"].to_pylist()
    )


def check_unusual_order_scores(result, data_dir):
    ranked = result.sort_by("score_rank")
    assert_same_rows(
        ranked.select(["order_id"]),
        run_reference_sql("valued_orders", data_dir).select(["order_id"]),
    )
    assert ranked["score_rank"].to_pylist() == list(range(1, len(ranked) + 1))
    assert ranked["score"].to_pylist() == sorted(
        ranked["score"].to_pylist(), reverse=True
    )
