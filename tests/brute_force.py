"""Row-by-row reference implementations of queries that SQL cannot express. Each takes a dataset directory."""

import csv
import io
import math
import statistics
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq

from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS, TABLES
from reckonry.operators.issues import MISMATCH, UNPAID
from reckonry.queries.catalog import build_reference_sql
from tests.building import make_arrow_table
from tests.comparing import connect_duckdb, run_reference_sql, to_tuples


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def net_order_value(order: dict):
    return order["order_amount"] - order["discount_amount"]


def sales_by_region(data_dir: str) -> dict[str, list[dict]]:
    region_by_customer = {
        row["customer_id"]: row["region"]
        for row in read_rows(data_dir, "ledger_customers")
    }
    sales = defaultdict(list)
    for order in read_rows(data_dir, "ledger_orders"):
        if (
            order["status"] != "cancelled"
            and order["customer_id"] in region_by_customer
        ):
            sales[region_by_customer[order["customer_id"]]].append(order)
    return sales


def read_order_files(data_dir: str) -> list[tuple]:
    rows = []
    for file in read_rows(data_dir, "order_files"):
        buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        records = [record for record in csv.reader(buffer) if record]
        for record_number, record in enumerate(records[1:], 1):
            values = {"discount_amount": "0"} | dict(
                zip(records[0], record, strict=False)
            )
            if len(record) == len(records[0]) and set(ORDERS.columns) <= set(values):
                rows.append(
                    (
                        file["file_name"],
                        record_number,
                        *(values[name] or None for name in ORDERS.columns),
                    )
                )
    return rows


def _find_issues(store: dict) -> set[tuple[str, str]]:
    amounts_due = {key: net_order_value(row) for key, row in store[ORDERS].items()}
    payments = store[PAYMENTS].values()
    unpaid = amounts_due.keys() - {row["order_id"] for row in payments}
    mismatches = [
        row
        for row in payments
        if row["order_id"] in amounts_due
        and row["payment_amount"] != amounts_due[row["order_id"]]
    ]
    return {(UNPAID, key) for key in unpaid} | {
        (MISMATCH, row["payment_id"]) for row in mismatches
    }


def _load_sequentially(data_dir: str) -> tuple[list[tuple], dict, dict]:
    """Return the runs (without error messages), each table's final rows by key, and the issues after each load."""
    store = {
        table: {
            row[table.key]: row for row in read_rows(data_dir, f"ledger_{table.name}")
        }
        for table in TABLES
    }
    incoming = {
        table: run_reference_sql(f"typed_{table.name}", data_dir)
        .sort_by("line_id")
        .to_pylist()
        for table in TABLES
    }
    invalid_delivery_dates = set(
        run_reference_sql("field_faults", data_dir)["delivery_date"].to_pylist()
    )
    runs, issues = [], {None: _find_issues(store)}
    for run_id, day in enumerate(
        sorted({row["delivery_date"] for rows in incoming.values() for row in rows}), 1
    ):
        staged = {table: dict(rows) for table, rows in store.items()}
        is_valid = day not in invalid_delivery_dates
        for table in TABLES:
            for row in (row for row in incoming[table] if row["delivery_date"] == day):
                is_valid &= (
                    table.parent is None
                    or row[table.parent.key] in staged[table.parent]
                )
                staged[table][row[table.key]] = row
        if not is_valid:
            runs.append((run_id, day, "failed", 0, 0, 0))
            continue
        store, issues[day] = staged, _find_issues(staged)
        runs.append(
            (
                run_id,
                day,
                "success",
                len(store[ORDERS]),
                len(store[PAYMENTS]),
                len(issues[day]),
            )
        )
    return runs, store, issues


def issue_lifecycle(data_dir: str) -> list[tuple]:
    """Return each issue's open and close dates. By construction, those still open match the loaded ledger's issues."""
    rows, open_issues = [], {}
    for day, issues in _load_sequentially(data_dir)[2].items():
        rows += [
            (*issue, open_issues[issue], day) for issue in open_issues.keys() - issues
        ]
        open_issues = {issue: open_issues.get(issue, day) for issue in issues}
    return rows + [
        (*issue, opened_date, None) for issue, opened_date in open_issues.items()
    ]


def controlled_load(data_dir: str) -> list[tuple]:
    return _load_sequentially(data_dir)[0]


def resume_interrupted_load(data_dir: str) -> list[tuple]:
    monthly_amounts = defaultdict(list)
    for table, rows in _load_sequentially(data_dir)[1].items():
        for row in rows.values():
            monthly_amounts[table, row[table.date_column].replace(day=1)].append(
                row.get(table.amount_column)
            )
    return [
        (table.name, month, len(amounts), None if table is CUSTOMERS else sum(amounts))
        for (table, month), amounts in monthly_amounts.items()
    ]


def load_and_investigate(data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        for table, rows in _load_sequentially(data_dir)[1].items():
            loaded_table = make_arrow_table(
                table.schema,
                ([row[name] for name in table.columns] for row in rows.values()),
            )
            connection.register(f"ledger_{table.name}", loaded_table)
        return to_tuples(
            pa.table(connection.sql(build_reference_sql("investigate_days")))
        )


def payment_link_groups(data_dir: str) -> list[tuple]:
    known_order_ids = {row["order_id"] for row in read_rows(data_dir, "raw_orders")}
    payments_by_order = defaultdict(set)
    orders_by_payment = defaultdict(set)
    for row in read_rows(data_dir, "raw_payments"):
        if row["payment_id"] and row["order_id"] and row["order_id"] in known_order_ids:
            payments_by_order[row["order_id"]].add(row["payment_id"])
            orders_by_payment[row["payment_id"]].add(row["order_id"])
    rows, unvisited = [], set(payments_by_order)
    while unvisited:
        component, reachable = set(), {unvisited.pop()}
        while reachable != component:
            component = reachable
            payments = set().union(*(payments_by_order[order] for order in component))
            reachable = set().union(
                *(orders_by_payment[payment] for payment in payments)
            )
        unvisited -= component
        rows += [
            (order, min(component), len(component), len(payments))
            for order in component
            if len(component) > 1
        ]
    return rows


def robust_revenue_anomalies(data_dir: str) -> list[tuple]:
    rows = []
    for region, sales in sales_by_region(data_dir).items():
        classified_days = []
        for day in sorted({sale["order_date"] for sale in sales}):
            revenue = sum(
                net_order_value(sale) for sale in sales if sale["order_date"] == day
            )
            baseline = [
                Fraction(row[2])
                for row in classified_days[-7:]
                if not row[4].startswith("revenue_")
            ]
            if not baseline:
                classified_days.append(
                    (region, day, revenue, None, "insufficient_history")
                )
                continue
            mean = statistics.mean(baseline)
            is_drop = revenue < mean * 4 / 5
            is_spike = revenue > mean * 3 / 2
            label = (
                "revenue_drop" if is_drop else "revenue_spike" if is_spike else "normal"
            )
            classified_days.append((region, day, revenue, float(mean), label))
        rows += classified_days
    return rows


def order_amount_outliers(data_dir: str) -> list[tuple]:
    log_prices_by_category = defaultdict(dict)
    for order in read_rows(data_dir, "ledger_orders"):
        if order["order_amount"] > 0 and order["quantity"] > 0:
            log_price = Fraction(math.log(order["order_amount"] / order["quantity"]))
            log_prices_by_category[order["product_category"]][
                order["order_id"], order["order_amount"]
            ] = log_price
    rows = []
    for category, remaining in log_prices_by_category.items():
        for iteration in range(1, len(remaining) + 1):
            mean, variance = statistics.mean(remaining.values()), statistics.pvariance(
                remaining.values()
            )
            outliers = [
                key
                for key, log_price in remaining.items()
                if (log_price - mean) ** 2 > 9 * variance
            ]
            for order_id, amount in outliers:
                rows.append(
                    (
                        order_id,
                        category,
                        amount,
                        iteration,
                        "high" if remaining[order_id, amount] > mean else "low",
                    )
                )
                del remaining[order_id, amount]
            if not outliers:
                break
    return rows
