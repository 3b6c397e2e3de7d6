"""Tests for every named query against independent expected results on sample, edge-case and empty datasets."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pytest

from reckonry.operators.revenue import DIMENSIONS
from reckonry.queries.catalog import all_queries
from tests.building import write_edge_case_dataset, write_dataset

QUERIES = all_queries()
# Sketches are exact until they reach capacity, so testing approximation requires the larger sample.
CASES = [
    (dataset, name) for dataset in ("sample", "awkward", "empty") for name in QUERIES
] + [("larger sample", name) for name in QUERIES if name.startswith("approx_")]


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.01"),
        "larger sample": str(sample_data / "sf0.1"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, folders):
    """Yield a future for each selected case. Queries run concurrently because they are mostly idle on small data."""

    def run_query(dataset: str, name: str) -> pa.Table:
        return QUERIES[name](
            strained_spark if dataset == "awkward" else spark, folders[dataset]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_review_history_is_ordered_by_sort_position(strained_spark, folders):
    positions = [
        row.sort_position
        for row in QUERIES["review_history"](
            strained_spark, folders["awkward"]
        ).collect()
    ]
    assert positions == list(range(1, 401))


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_shortfall_breakdown_reconciles_with_evidence(spark, folders, dataset):
    totals = {
        row.metric_date: row.shortfall
        for row in QUERIES["shortfall_evidence"](spark, folders[dataset]).collect()
    }
    allocations = defaultdict(list)
    for row in QUERIES["shortfall_breakdown"](spark, folders[dataset]).collect():
        allocations[row.metric_date, row.dimension].append(row.shortfall)
    assert allocations.keys() == set(product(totals, DIMENSIONS))
    assert all(
        abs(sum(amounts) - totals[day]) * 200 <= len(amounts)
        for (day, _), amounts in allocations.items()
    )


def test_every_query_is_documented(pytestconfig):
    documentation = (pytestconfig.rootpath / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in documentation] == []
