"""Manual issue reviews: submission validation, review status and backlog tracking."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    struct,
)

from reckonry.functions.dates import utc_date
from reckonry.functions.parsing import null_if_empty
from reckonry.model import REVIEW_FIELDS, REVIEW_LOG_SCHEMA
from reckonry.operators.calendar import fill_days
from reckonry.operators.constraints import describe_violations
from reckonry.operators.ordering import with_global_row_number
from reckonry.runtime.scratch import materialize

_REVIEW_DETAIL_COLUMNS = (
    "review_id",
    "severity",
    "reviewer",
    "decision",
    "reviewer_notes",
    "reviewed_at",
)


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions and add a rejection ``reason``, which is null if valid. Empty strings are allowed."""
    return submissions.dropDuplicates(["submission_id"]).withColumn(
        "reason", null_if_empty(describe_violations(REVIEW_FIELDS))
    )


def build_new_reviews(
    review_log: DataFrame, submissions: DataFrame, now: datetime
) -> DataFrame:
    """Return valid submissions not yet in the log, with sequential IDs following its highest ``review_id``."""
    logged_ids = review_log.select("submission_id").dropna()
    new_submissions = submissions.filter("reason IS NULL").join(
        logged_ids, "submission_id", "left_anti"
    )
    max_review_id = review_log.select(coalesce(F.max("review_id"), lit(0))).scalar()
    new_reviews = with_global_row_number(
        new_submissions, ["submission_id"], "position"
    ).withColumns(
        {
            "review_id": max_review_id + col("position"),
            "reviewed_at": coalesce("reviewed_at", lit(now)),
        }
    )
    return new_reviews.select(REVIEW_LOG_SCHEMA.names)


def review_history(reviews: DataFrame) -> DataFrame:
    """Return all reviews in descending ``review_id`` order, with their ``sort_position``."""
    return with_global_row_number(
        reviews.select(*_REVIEW_DETAIL_COLUMNS), [desc("review_id")], "sort_position"
    ).orderBy("sort_position")


def issue_review_status(issues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each issue's ``review_count`` and latest review by ``review_id``. Unreviewed issues are retained."""
    review_summary = reviews.groupBy("issue_key").agg(
        count("*").alias("review_count"),
        max_by(struct(*_REVIEW_DETAIL_COLUMNS), "review_id").alias("last"),
    )
    return issues.join(review_summary, "issue_key", "left").select(
        *issues.columns,
        coalesce("review_count", lit(0)).alias("review_count"),
        "last.*"
    )


def compute_review_backlog(issues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count opened issues, first reviews and the cumulative unreviewed backlog per calendar day."""
    first_reviews = reviews.groupBy("issue_key").agg(
        utc_date(F.min("reviewed_at")).alias("first_review")
    )
    event_dates = issues.join(first_reviews, "issue_key", "left").selectExpr(
        "issue_date AS opened",
        "if(first_review < issue_date, issue_date, first_review) AS reviewed",
    )
    events = ["opened", "reviewed"]
    daily_counts = (
        event_dates.unpivot([], events, "event", "calendar_date")
        .groupBy("calendar_date")
        .agg(*(count_if(col("event") == event).alias(event) for event in events))
    )
    backlog = F.sum(expr("opened - reviewed")).over(Window.orderBy("calendar_date"))
    return (
        fill_days(daily_counts, "calendar_date")
        .fillna(0, events)
        .withColumn("backlog", backlog)
    )


def build_review_queue(issue_facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return unreviewed ``build_issue_facts`` rows with a ``queue_position``: highest amount first, then oldest."""
    unreviewed = issue_facts.join(
        reviews.select("issue_key").distinct(), "issue_key", "left_anti"
    )
    queue = unreviewed.select(
        "issue_type", "issue_key", "issue_date", "amount_at_stake"
    )
    priority_order = [desc("amount_at_stake"), "issue_date", "issue_key", "issue_type"]
    return with_global_row_number(materialize(queue), priority_order, "queue_position")
