"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import re
from datetime import date
from functools import partial

import pytest

from reckonry.model import ORDERS
from reckonry.operators.constraints import (
    faulty_rows,
    as_typed_with_originals,
    validate_rows,
    sound_rows,
)
from reckonry.operators.issues import MISMATCH, UNPAID
from reckonry.operators.staging import stage_keeping_unreadable
from reckonry.queries.catalog import all_queries
from reckonry.sources.csv_files import read_delivered
from tests.comparing import assert_same_rows

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(strained_spark, sample_data, capsys):
    def explain(name: str, **kwargs) -> str:
        all_queries()[name](
            strained_spark, str(sample_data / "sf0.001"), **kwargs
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "kpi_target_comparison",
        "quality_issues",
        "constraint_violations",
        "regional_revenue_as_delivered",
        "revenue_change_drivers",
        "receivables_aging",
        "dashboard_measures",
        "orphan_payment_matches",
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["daily_kpis", "quality_issues_dated", "regional_revenue", "issue_review_status"],
)
def test_broadcast_is_not_forced_for_unbounded_tables(plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_scans_prune_unused_columns(plan_of):
    assert re.findall("ReadSchema: (.*)", plan_of("missing_dates")) == [
        "struct<order_date:string>"
    ]
    assert "ReadSchema: struct<order_id:string,payment_status:string>" in plan_of(
        "daily_kpis"
    )


def test_status_filter_is_pushed_down(plan_of):
    assert "Not(EqualTo(status,cancelled))" in plan_of("revenue_cube")


@pytest.mark.parametrize(
    ("issue_type", "day"), [(UNPAID, "order_date"), (MISMATCH, "payment_date")]
)
def test_date_filter_is_pushed_down_to_issue_date_source(plan_of, issue_type, day):
    plan = plan_of("issue_counts", start=date(2024, 3, 1), types=[issue_type])
    assert re.findall(r"GreaterThanOrEqual\((\w+),2024-03-01\)", plan) == [day]
    assert plan.count("ReadSchema") == 2


@pytest.mark.parametrize("types", [None, [UNPAID], []])
def test_date_and_type_filters_return_matching_subset_of_issues(
    strained_spark, sample_data, types
):
    query_issue_counts = partial(
        all_queries()["issue_counts"], strained_spark, str(sample_data / "sf0.01")
    )
    start, end = date(2024, 3, 1), date(2024, 4, 30)
    expected_types = [UNPAID, MISMATCH] if types is None else types
    expected = [
        tuple(row)
        for row in query_issue_counts().collect()
        if start <= row.issue_date <= end and row.issue_type in expected_types
    ]
    assert_same_rows(query_issue_counts(start, end, types), expected)


def test_top_movers_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_customer_movers"))


def screened_rows(raw, table):
    return as_typed_with_originals(validate_rows(raw, table), table)


@pytest.mark.parametrize(
    "check", [sound_rows, faulty_rows, screened_rows, stage_keeping_unreadable]
)
def test_row_validation_codegen_stays_below_jit_size_limit(
    spark, tmp_path, capsys, check
):
    (tmp_path / ORDERS.file_name).write_text(",".join(["line_id", *ORDERS.columns]))
    check(read_delivered(spark, str(tmp_path), ORDERS), ORDERS).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
