"""Predict payment failures, so that the actual daily failure rate can be compared with the expected rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_sub,
    floor,
    get,
    log1p,
    lower,
    sort_array,
    when,
)

from reckonry.models.classifier import Classifier
from reckonry.operators.joins import lookup_join
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.sources.store import Store, Version

PREDICTIONS = "failure_predictions"
QUALITY = "failure_model_quality"

CLASSIFIER = Classifier(
    name="failure_model",
    target="payment_status",
    classes=("success", "failed"),
    features=(
        "payment_method",
        "region",
        "segment",
        "product_category",
        "amount_band",
        "failed_days_band",
    ),
)

# Bucket thresholds for the number of earlier days on which the order had a failed payment.
_FAILURE_BUCKETS = (1, 2, 4, 8, 16)
# Number of probability bins for the ROC curve. Binning bounds the size of the table that has to be sorted.
_ROC_STEPS = 10_000


def attempt_features(
    payments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build features known before each payment. To avoid target leakage, none uses its own status or the order's."""
    failures = (
        payments.filter("payment_status = 'failed'")
        .groupBy("order_id")
        .agg(
            F.slice(
                sort_array(collect_set("payment_date")), 1, max(_FAILURE_BUCKETS)
            ).alias("failure_days")
        )
    )
    enriched_orders = lookup_join(
        orders.select("order_id", "customer_id", "product_category"),
        customers,
        "customer_id",
        "left",
    ).join(failures, "order_id", "left")
    threshold_checks = (
        get("failure_days", days - 1) < col("payment_date") for days in _FAILURE_BUCKETS
    )
    return lookup_join(payments, enriched_orders, "order_id", "left").select(
        "payment_id",
        "payment_date",
        "payment_status",
        *(
            lower(name).alias(name)
            for name in ("payment_method", "region", "segment", "product_category")
        ),
        F.round(2 * log1p(F.abs("payment_amount"))).alias("amount_band"),
        sum(when(is_reached, 1).otherwise(0) for is_reached in threshold_checks).alias(
            "failed_days_band"
        ),
    )


def predict_failures(version: Version, attempts: DataFrame) -> DataFrame:
    """Return the actual outcome and the saved model's failure probability for each row of ``attempt_features``."""
    return CLASSIFIER.score(version, attempts).selectExpr(
        "payment_id",
        "payment_date",
        "payment_status = 'failed' AS failed",
        "probabilities[1] AS failure_probability",
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the mean predicted probability and the actual failure rate."""
    bins = predictions.groupBy(
        floor(col("failure_probability") * _ROC_STEPS).alias("step")
    ).agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("successes"),
        F.sum("failure_probability").alias("expected"),
    )
    successes_below = (
        F.sum("successes").over(Window.orderBy("step")) - col("successes") / 2
    )
    return bins.withColumn("outranked", successes_below).selectExpr(
        "coalesce(sum(failures + successes), 0) AS payments",
        "try_divide(sum(failures * outranked), double(sum(failures)) * sum(successes)) AS area_under_roc",
        "try_divide(sum(expected), sum(failures + successes)) AS mean_probability",
        "try_divide(sum(failures), sum(failures + successes)) AS failed_share",
    )


def train_and_test(
    output_store: Store,
    payments: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    holdout_days: int = 60,
) -> Version:
    """Train on attempts before the last ``holdout_days``, save the model, and evaluate it on the holdout."""
    cutoff = payments.select(date_sub(F.max("payment_date"), holdout_days)).scalar()
    labelled = attempt_features(
        payments.filter(col("payment_status").isin(*CLASSIFIER.classes)),
        orders,
        customers,
    )
    draft = output_store.begin()
    with temporary_folder(output_store.spark, "attempts") as scratch:
        attempts = materialize(
            labelled.withColumn("is_held_out", col("payment_date") > cutoff), scratch
        )
        CLASSIFIER.train(draft, attempts.filter("NOT is_held_out"))
        predictions = draft.replace(
            PREDICTIONS, predict_failures(draft, attempts.filter("is_held_out"))
        )
    draft.replace(QUALITY, prediction_quality(predictions))
    return draft.publish()
