"""Record manual review decisions in the append-only review log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from reckonry.model import REVIEW_LOG
from reckonry.operators.merging import upsert
from reckonry.operators.reviews import build_new_reviews, validate_submissions
from reckonry.plans.ledger import begin_ledger_draft, commit_ledger
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.runtime.session import run_concurrently
from reckonry.sources.store import Store, Version

REJECTED_SUBMISSIONS = "rejected_submissions"


def record_reviews(
    store: Store, submissions_df: DataFrame, now: datetime | None = None
) -> Version:
    """Append valid submissions to the review log and upsert invalid ones into ``REJECTED_SUBMISSIONS``.

    Missing timestamps default to ``now``. The log tracks submission ids, so reprocessing an input is idempotent.
    """
    draft = begin_ledger_draft(store)
    log_df, now = draft.read(REVIEW_LOG), now or datetime.now(UTC)
    with temporary_folder(store.spark, "submissions") as scratch:
        validated_df = materialize(validate_submissions(submissions_df), scratch)
        rejected_df = validated_df.filter("reason IS NOT NULL")
        draft.ensure(REJECTED_SUBMISSIONS, rejected_df.schema)
        all_rejected_df = upsert(
            draft.read(REJECTED_SUBMISSIONS), rejected_df, ["submission_id"]
        )
        run_concurrently(
            store.spark,
            lambda: draft.append(
                REVIEW_LOG, build_new_reviews(log_df, validated_df, now)
            ),
            lambda: draft.replace(REJECTED_SUBMISSIONS, all_rejected_df),
        )
    return commit_ledger(draft)
