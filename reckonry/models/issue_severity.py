"""Predict the severity reviewers will assign to new issues. Predictions rank the queue but never count as reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, element_at, expr, lit, log1p, mode

from reckonry.models.classifier import Classifier
from reckonry.operators.issues import build_issue_facts
from reckonry.operators.reviews import issue_review_status
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.sources.store import Store, Version

PREDICTIONS = "severity_predictions"
QUALITY = "severity_model_quality"

# Ties resolve to the first class, so ``medium`` is predicted when there is no training data.
CLASSIFIER = Classifier(
    name="severity_model",
    target="reviewed_severity",
    classes=("medium", "low", "high"),
    features=(
        "issue_type",
        "stake_band",
        "is_overpayment",
        "order_status",
        "payment_status",
    ),
    hash_buckets=1024,
)


def issue_features(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build order and payment features for each issue, labelled with the severity of its latest review, if any."""
    issues = issue_review_status(build_issue_facts(orders, payments), reviews)
    return issues.withColumn("stake_band", F.round(log1p("amount_at_stake"), 1)).select(
        "issue_key",
        "issue_date",
        *CLASSIFIER.features,
        col("severity").alias("reviewed_severity")
    )


def predict_severities(version: Version, issues: DataFrame) -> DataFrame:
    """Predict the most likely severity for each row of ``issue_features`` using the saved model."""
    argmax_position = expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    predicted = element_at(lit(list(CLASSIFIER.classes)), argmax_position).alias(
        "predicted_severity"
    )
    return CLASSIFIER.score(version, issues).select(
        "issue_type", "issue_key", "reviewed_severity", predicted
    )


def prediction_quality(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row comparing accuracy on reviewed issues with a majority-class baseline from the training set."""
    majority_class = training.select(
        mode("reviewed_severity", deterministic=True)
    ).scalar()
    return (
        predictions.dropna(subset="reviewed_severity")
        .withColumn("commonest", majority_class)
        .selectExpr(
            "count(*) AS reviewed_issues",
            "avg(double(predicted_severity = reviewed_severity)) AS accuracy",
            "avg(double(commonest = reviewed_severity)) AS baseline_accuracy",
        )
    )


def train_and_test(
    output_store: Store,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    holdout_days: int = 90,
) -> Version:
    """Train on reviewed issues before the last ``holdout_days``, save the model, and evaluate it on the holdout."""
    draft = output_store.begin()
    with temporary_folder(output_store.spark, "issues") as scratch:
        issues = materialize(issue_features(orders, payments, reviews), scratch)
        cutoff = issues.select(date_sub(F.max("issue_date"), holdout_days)).first()[0]
        is_held_out = col("issue_date") > lit(cutoff)
        training = issues.filter(~is_held_out).dropna(subset="reviewed_severity")
        CLASSIFIER.train(draft, training)
        predictions = draft.replace(
            PREDICTIONS, predict_severities(draft, issues.filter(is_held_out))
        )
        draft.replace(QUALITY, prediction_quality(predictions, training))
    return draft.publish()
