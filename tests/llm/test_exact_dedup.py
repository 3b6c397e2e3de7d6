"""Test the Patricia trie against a dict, and exact deduplication against a plain Python group-by."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reckonry.llm import queries
from reckonry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from reckonry.llm.patricia import PatriciaTrie
from reckonry.llm.tasks import hot_key_salt
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    Rows,
    fold,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

KEYS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 20]), max_size=5
).map(b"".join)


def compute_expected_duplicates(
    rows: Rows, fold_case: bool, keep_largest: bool
) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[fold(text) if fold_case else text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        canonical_id = (max if keep_largest else min)(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest, canonical_index = hashlib.sha256(text.encode()).hexdigest(), ids.index(
            canonical_id
        )
        expected += [
            (doc_id, canonical_id, len(ids), i == canonical_index, digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(KEYS, st.integers(0, 9), st.booleans()), min_size=1))
def test_trie_key_is_fully_in_memory_or_fully_spilled(insertions):
    trie = PatriciaTrie()
    inserted = defaultdict(list)
    spilled = defaultdict(list)
    for key, doc_id, should_spill in insertions:
        inserted[key].append(doc_id)
        if not trie.insert(key, doc_id):
            spilled[key].append(doc_id)
        for spilled_key, node in trie.spill() if should_spill else ():
            spilled[spilled_key] += [entry[0] for entry in node.entries]
    in_memory = dict(trie.terminals())
    assert in_memory and not in_memory.keys() & spilled.keys()
    assert (
        spilled
        | {key: [entry[0] for entry in node.entries] for key, node in in_memory.items()}
        == inserted
    )
    assert all(node.owner == min(inserted[key]) for key, node in in_memory.items())


@pytest.mark.parametrize(("fold_case", "keep_largest"), [(False, False), (True, True)])
def test_finds_duplicates_in_edge_case_rows(spark, fold_case, keep_largest):
    rows = make_edge_case_rows() + [(20, "É"), (21, "é"), (22, "é")]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), fold_case=fold_case, keep_largest=keep_largest
    )
    assert_same_rows(
        result_df.drop("text_hash"),
        compute_expected_duplicates(rows, fold_case, keep_largest),
    )


def test_spilling_and_hot_keys_do_not_affect_results(strained_spark):
    rows = [(doc_id, generate_text(doc_id % 150, 40)) for doc_id in range(400)] + [
        (400, generate_text(1, 9000))
    ]
    rows += [
        (doc_id, "Hot TEXT" if doc_id % 2 else "hot text")
        for doc_id in range(1000, 1600)
    ]
    rows += [(None, "hot text"), (1599, "hot text"), (None, "hot text")]
    result_df = find_exact_duplicates(
        create_documents_df(strained_spark, rows),
        fold_case=True,
        keep_largest=True,
        memory_bytes=20_000,
    )
    assert_same_rows(
        result_df.drop("text_hash"), compute_expected_duplicates(rows, True, True)
    )


def test_only_hot_keys_are_salted(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, "hot" if doc_id % 2 else str(doc_id)) for doc_id in range(2000)],
        clashing=False,
    )
    salt = hot_key_salt(docs_df, lambda df: df, "text", "doc_id")
    salted_df = docs_df.select("text", salt.alias("slice")).dropna().distinct()
    assert {row.text for row in salted_df.collect()} == {
        "hot"
    } and salted_df.count() >= 4


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        set(make_edge_case_rows()) - {(2, ""), (None, None), (None, "one")},
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    with connect_duckdb(corpus_dir) as connection:
        expected = pa.table(
            connection.sql(queries.load_reference_sql("exact_duplicates"))
        )
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
