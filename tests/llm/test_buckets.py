"""Test bucketed record grouping against exact counts."""

from collections import Counter

import numpy as np

from reckonry.llm import buckets
from tests.llm.corpus import create_documents_df


def test_counts_shared_keys_and_splits_hot_key_across_buckets(spark, monkeypatch):
    def extract_records(batch):
        rows = batch.to_pylist()
        return np.array(
            [(int(word), row["doc_id"]) for row in rows for word in row["text"].split()]
        ).T

    def compute_group_sizes(records, group_starts):
        return [np.diff(group_starts, append=records.shape[1])]

    monkeypatch.setattr(buckets, "_BUCKET_RECORDS", 100)
    docs = create_documents_df(
        spark, [(doc_id, f"-1 {doc_id // 2} {doc_id + 1000}") for doc_id in range(600)]
    )
    docs = docs.select("doc_id", "text")
    result = buckets.find_shared_key_records(
        docs,
        extract_records,
        compute_group_sizes,
        (["key", "doc_id"], ["size"]),
        per_word=1,
    ).collect()
    assert sorted(tuple(row) for row in result if row.key != -1) == [
        (n // 2, n, 2, False) for n in range(600)
    ]
    hot_key_rows = [row for row in result if row.is_hot]
    assert Counter((row.key, row.doc_id) for row in hot_key_rows) == {
        (-1, doc_id): 1 for doc_id in range(600)
    }
    assert max(row.size for row in hot_key_rows) < 150
