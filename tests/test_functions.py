from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from reckonry.functions.dates import utc_date, utc_midnight, in_date_range
from reckonry.functions.measures import percent, rounded_ratio
from reckonry.functions.parsing import label, parse
from reckonry.model import (
    AMOUNT,
    DATE,
    FRACTION,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIME,
    build_schema,
)
from tests.building import make_dataframe
from tests.comparing import to_tuples

CENT = Decimal("0.01")

PARSING_CASES = {
    DATE: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-03",
                "2025-3-01",
                "0000-01-01",
                "2025-03-01T00",
                "2025-03-01\n",
                "",
            ]
        ),
    },
    INT: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                "2.0",
                "1e2",
                "\t1",
                "\N{ARABIC-INDIC DIGIT FIVE}",
                "- 1",
                "+",
            ]
        ),
    },
    AMOUNT: {
        "21.529999999999998": Decimal("21.53"),
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "0.004" + "9" * 60: Decimal(0),
        "0" * 60 + "5.": Decimal(5),
        " .5E+1 ": Decimal(5),
        "5e-3": CENT,
        "0e99": Decimal(0),
        "1e-99999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            [
                "9999999999.995",
                "1e99999999",
                "NaN",
                "Infinity",
                "1,204.50",
                "1d",
                "0x10",
                ".",
                "1e",
            ]
        ),
    },
    FRACTION: {
        "1.25": Decimal("1.25"),
        "0.00005": Decimal("0.0001"),
        "80": None,
        "80%": None,
    },
    TEXT: {" A ": " A ", "": None},
}


def evaluate_expression(spark, expression, texts) -> dict:
    df = make_dataframe(spark, build_schema(text=TEXT), [(text,) for text in texts])
    return dict(to_tuples(df.select("text", expression(col("text")))))


@pytest.mark.parametrize("dtype", PARSING_CASES, ids=lambda dtype: dtype.simpleString())
def test_parses_text_strictly(spark, dtype):
    assert (
        evaluate_expression(
            spark, lambda text: parse(text, dtype), PARSING_CASES[dtype]
        )
        == PARSING_CASES[dtype]
    )


def test_label_trims_spaces_and_lowercases_but_preserves_tabs(spark):
    expected = {
        " \xa0ÎLE Brumé\xa0 ": "île brumé",
        "Card\t": "card\t",
        "  ": "",
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, label, expected) == expected


def test_percent_rounds_half_up_exactly_for_small_denominators(spark):
    pairs = spark.range(1, 201).select(
        explode(sequence(lit(0), "id")).alias("part"), "id"
    )
    for numerator, denominator, rate in to_tuples(
        pairs.withColumn("rate", percent(col("part"), col("id")))
    ):
        assert rate == (Decimal(100 * numerator) / denominator).quantize(
            CENT, ROUND_HALF_UP
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.decimals(-(10**15), 10**15, places=2), st.integers(-8, 10**6)),
        min_size=30,
    )
)
def test_ratios_are_rounded_half_away_from_zero(spark, pairs):
    df = make_dataframe(
        spark,
        build_schema(amount=MONEY, units=LONG),
        [*pairs, ("-0.01", 2), ("0.01", -2), ("1", 0)],
    )
    for amount, units, ratio in to_tuples(
        df.withColumn("ratio", rounded_ratio(col("amount"), col("units")))
    ):
        assert ratio == (
            (amount / units).quantize(CENT, ROUND_HALF_UP) if units else None
        )


def test_utc_dates_ignore_session_time_zone(strained_spark):
    timestamps = [
        datetime(2030, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    df = make_dataframe(
        strained_spark, build_schema(at=TIME), [(ts,) for ts in timestamps]
    )
    actual = to_tuples(df.select(utc_date("at"), utc_midnight(utc_date("at"))))
    assert actual == [(ts.date(), ts.replace(hour=0, minute=0)) for ts in timestamps]


def test_date_range_bounds_are_inclusive_and_optional(spark):
    dates = make_dataframe(
        spark,
        build_schema(day=DATE),
        [("0205-01-01",), ("2030-01-01",), ("2030-01-02",)],
    )
    assert (
        dates.filter(in_date_range("day", date(205, 1, 1), date(2030, 1, 1))).count()
        == 2
    )
    assert dates.filter(in_date_range("day", date(2030, 1, 2), None)).count() == 1
