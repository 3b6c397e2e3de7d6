"""Tests that issue_lifecycle ranks only keys with multiple versions."""

from datetime import date

from reckonry.model import ORDERS, PAYMENTS
from reckonry.operators import history
from reckonry.operators.constraints import sound_rows
from reckonry.operators.issues import MISMATCH, UNPAID
from reckonry.operators.merging import latest
from tests.building import make_raw_rows, make_dataframe, order, payment
from tests.comparing import assert_same_rows


def test_single_version_keys_are_not_ranked(spark, monkeypatch):
    ranked_counts, day = [], date(2030, 2, 1)
    monkeypatch.setattr(
        history,
        "latest",
        lambda df, keys: ranked_counts.append(df.count()) or latest(df, keys),
    )
    new_rows = {
        ORDERS: [order("O1", "90"), *(order(f"N{n}") for n in range(30))],
        PAYMENTS: [payment(f"Q{n}", f"N{n}") for n in range(1, 30)],
    }
    corrections = (
        sound_rows(make_dataframe(spark, table.raw_schema, make_raw_rows(rows)), table)
        for table, rows in new_rows.items()
    )
    actual = history.issue_lifecycle(
        make_dataframe(spark, ORDERS, [order()]),
        make_dataframe(spark, PAYMENTS, [payment()]),
        *corrections,
    )
    assert_same_rows(actual, [(MISMATCH, "P1", day, None), (UNPAID, "N0", day, None)])
    assert ranked_counts == [1, 0]
