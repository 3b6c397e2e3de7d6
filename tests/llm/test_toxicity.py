"""Tests for positive-unlabelled learning on synthetic toxic terms and held-out accuracy on the sample data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reckonry.llm import pu_learning, queries
from reckonry.llm.arrays import RaggedArray
from reckonry.llm.pu_learning import Examples, sigmoid
from reckonry.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_from_labels,
    train_toxicity,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

# Placeholders for real insults.
INSULTS = ("Grumbleton", "snarfwit,", "BLIGHTER!")
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 80)
        + (f" {INSULTS[doc_id % 3]} indeed" if doc_id % 5 == 0 else ""),
    )
    for doc_id in range(100, 2100)
]


def one_hot(features: np.ndarray) -> Examples:
    return Examples(
        RaggedArray(features, np.arange(len(features) + 1)), np.ones(len(features))
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only a quarter of the toxic documents labelled, plus labels with null and unknown IDs."""
    positive_ids = [(doc_id,) for doc_id, _ in ROWS if doc_id % 20 == 0] * 2 + [
        (None,),
        (5000,),
    ]
    docs = create_documents_df(spark, ROWS + make_edge_case_rows())
    return train_toxicity(
        docs,
        spark.createDataFrame(positive_ids, "doc_id long"),
        0.2,
        max_unlabelled=1500,
    )


def test_negative_risk_stays_near_zero_when_positives_can_be_memorized():
    positives = one_hot(np.arange(20))
    unlabelled = one_hot(np.arange(20, 220))
    weights = pu_learning.fit(positives, unlabelled, 0.3, 220)
    scores = (
        sigmoid(examples.margins(weights)) for examples in (positives, unlabelled)
    )
    assert pu_learning.negative_risk(*scores, 0.3) > -0.01


def test_detects_unlabelled_toxic_documents_without_false_positives(spark, model):
    predictions = score_toxicity(create_documents_df(spark, ROWS), model).drop("score")
    assert_same_rows(
        predictions, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in ROWS]
    )


def test_edge_case_documents_are_scored_on_full_text(spark, model):
    toxic_suffix_row = (20, generate_text(20, 30_000) + " grumbleton" * 600)
    docs = create_documents_df(spark, [*make_edge_case_rows(), toxic_suffix_row])
    scores = score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scores) and [
        row.doc_id for row in scores if row.predicted
    ] == [20]
    assert_same_rows(
        drop_toxic(docs, model), create_documents_df(spark, make_edge_case_rows())
    )


def test_predicts_non_toxic_without_positive_labels(spark):
    labels = spark.createDataFrame(
        [(4, 0), (5, None), (None, 1), (999, 1)], "doc_id long, toxic int"
    )
    for rows in make_edge_case_rows(), []:
        docs = create_documents_df(spark, rows)
        scores = score_toxicity(docs, train_from_labels(docs, labels))
        assert [row.predicted for row in scores.collect()] == [0] * len(rows)


def test_held_out_precision_and_recall_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels = dict(
        to_tuples(
            pq.read_table(data_dir / "labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.9
