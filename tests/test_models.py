"""Tests for model accuracy on the held-out period and for data leakage from that period."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reckonry.model import AMOUNT, CUSTOMERS, ORDERS, PAYMENTS, REVIEW_LOG_SCHEMA
from reckonry.models import issue_severity, payment_failure, revenue_forecast
from reckonry.models.unusual_orders import unusual_order_scores
from reckonry.sources.dataset import Dataset
from tests.building import customer, make_dataframe, order, payment
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def data(spark, sample_data):
    return Dataset(spark, str(sample_data / "sf0.01"))


def test_failure_model_meets_auc_and_calibration_thresholds_without_label_leakage(
    store, data
):
    version = payment_failure.train_and_test(
        store, data.payments, data.orders, data.customers
    )
    predictions = version.read(payment_failure.PREDICTIONS)
    metrics = version.read(payment_failure.QUALITY).first()
    scored = predictions.toArrow().to_pandas()
    failures = scored.failed.sum()
    successes = (~scored.failed).sum()
    rank_sum = scored.failure_probability.rank()[scored.failed].sum()
    auc = (rank_sum - failures * (failures + 1) / 2) / (failures * successes)
    assert auc >= 0.65 and metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert abs(scored.failure_probability.mean() - scored.failed.mean()) <= 0.04

    is_last_day = col("payment_date") == scored.payment_date.max()
    flipped_status = when(
        is_last_day & (col("payment_status") == "success"), "failed"
    ).otherwise(col("payment_status"))
    payments = data.payments.withColumn("payment_status", flipped_status)
    orders = data.orders.withColumn("status", lit("?"))
    rerun_predictions = payment_failure.train_and_test(
        store, payments, orders, data.customers
    ).read(payment_failure.PREDICTIONS)
    assert_same_rows(rerun_predictions.drop("failed"), predictions.drop("failed"))


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.5), (["success"], 0.0), (["failed"], 1.0)]
)
def test_failure_probability_with_empty_or_single_class_training_data(
    spark, store, history, expected
):
    rows = [payment("OLD", status=status) for status in history]
    rows.append(payment("NEW", "O9", day="2030-12-01", method="new"))
    tables = (
        make_dataframe(spark, PAYMENTS, rows),
        make_dataframe(spark, ORDERS, [order()]),
        make_dataframe(spark, CUSTOMERS, []),
    )
    predictions = payment_failure.train_and_test(store, *tables).read(
        payment_failure.PREDICTIONS
    )
    assert to_tuples(predictions.select("payment_id", "failure_probability")) == [
        ("NEW", expected)
    ]


def test_severity_model_beats_majority_baseline_without_label_leakage(store, data):
    version = issue_severity.train_and_test(
        store, data.orders, data.payments, data.reviews
    )
    predictions = version.read(issue_severity.PREDICTIONS)
    metrics = version.read(issue_severity.QUALITY).first()
    is_correct = [
        row.reviewed_severity == row.predicted_severity
        for row in predictions.dropna().collect()
    ]
    assert len(is_correct) >= 50 and metrics.accuracy == pytest.approx(
        sum(is_correct) / len(is_correct)
    )
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.10

    training_reviews = data.reviews.join(predictions, "issue_key", "left_anti")
    rerun_version = issue_severity.train_and_test(
        store, data.orders, data.payments, training_reviews
    )
    rerun_predictions = rerun_version.read(issue_severity.PREDICTIONS)
    assert_same_rows(
        rerun_predictions.drop("reviewed_severity"),
        predictions.drop("reviewed_severity"),
    )


def test_severity_defaults_to_medium_without_training_data(spark, store):
    tables = (
        make_dataframe(spark, ORDERS, [order()]),
        make_dataframe(spark, PAYMENTS, []),
        make_dataframe(spark, REVIEW_LOG_SCHEMA, []),
    )
    predictions = issue_severity.train_and_test(store, *tables).read(
        issue_severity.PREDICTIONS
    )
    assert to_tuples(predictions) == [("order_without_payment", "O1", None, "medium")]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, store, sample_data, scale):
    dataset = Dataset(spark, str(sample_data / scale))
    version = revenue_forecast.train_and_test(store, dataset.orders, dataset.customers)
    metrics = version.read(revenue_forecast.QUALITY).first()
    assert metrics.forecast_error < metrics.naive_error


def test_held_out_amounts_do_not_affect_forecasts(store, data):
    forecasts = revenue_forecast.train_and_test(
        store, data.orders, data.customers
    ).read(revenue_forecast.FORECASTS)
    is_held_out = col("order_date") >= forecasts.agg(F.min("forecast_date")).first()[0]
    inflated_amount = (col("order_amount") * when(is_held_out, 9).otherwise(1)).cast(
        AMOUNT
    )
    rerun_version = revenue_forecast.train_and_test(
        store, data.orders.withColumn("order_amount", inflated_amount), data.customers
    )
    assert_same_rows(
        rerun_version.read(revenue_forecast.FORECASTS).drop("actual_revenue"),
        forecasts.drop("actual_revenue"),
    )


def test_revenue_older_than_one_year_has_small_nonzero_weight(spark):
    origin = date(2030, 6, 1)

    def forecast_total(old_revenue: int) -> float:
        revenue_by_age = {age: 10**6 + age * 7919 % 10**5 for age in range(500)} | {
            450: old_revenue
        }
        rows = [
            ("North", origin - timedelta(days=age), revenue)
            for age, revenue in revenue_by_age.items()
        ]
        daily_revenue = spark.createDataFrame(
            rows, "region string, day date, revenue long"
        )
        return (
            revenue_forecast.forecast(daily_revenue, origin)
            .agg(F.sum("forecast_revenue"))
            .first()[0]
        )

    assert 1 < forecast_total(10**9) / forecast_total(0) < 1.001


def test_injected_anomalies_rank_above_regular_high_value_orders(spark):
    normal_orders = [
        order(f"O{n}", str(90 + n % 21), buyer=f"C{n % 9}") for n in range(600)
    ]
    high_value_orders = [order(f"H{n}", "900", buyer="BIG") for n in range(20)]
    anomalies = [
        order("TYPO", "900"),
        order("FREE", discount="100"),
        order("LOOP"),
        order("THRICE"),
    ]
    attempts = [
        payment(f"P{row[0]}", row[0], row[5])
        for row in normal_orders + high_value_orders
    ]
    attempts += [
        payment("P1", "TYPO", "900"),
        payment("P2", "FREE", "0"),
        payment("P3", "THRICE", "300"),
    ]
    attempts += [payment(f"L{n}", "LOOP", status="failed") for n in range(40)]
    tables = make_dataframe(
        spark, ORDERS, normal_orders + high_value_orders + anomalies
    ), make_dataframe(spark, PAYMENTS, attempts)
    scores = unusual_order_scores(
        *tables, make_dataframe(spark, CUSTOMERS, [customer("unused")])
    )
    assert dict(
        to_tuples(scores.where("score_rank <= 4").select("order_id", "main_signal"))
    ) == {
        "TYPO": "unit_price",
        "FREE": "discount",
        "LOOP": "payment_attempts",
        "THRICE": "overpayment",
    }
