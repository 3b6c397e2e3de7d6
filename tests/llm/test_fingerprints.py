"""Test diffs decoded from fingerprints against exact set differences of paragraphs."""

import pytest
import xxhash
from pyspark.sql.functions import lit

from reckonry.llm.fingerprints import (
    FINGERPRINT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python,
)

# The seed used by Spark's xxhash64.
SEED = 42


def hash_lines(text: str | None) -> set[int]:
    lines = filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), SEED), signed=True)
        for line in lines
    }


def assert_change_matches_diff(
    change, old_text: str | None, new_text: str | None
) -> None:
    before = hash_lines(old_text)
    after = hash_lines(new_text)
    assert (sorted(change.removed), sorted(change.added)) == (
        sorted(before - after),
        sorted(after - before),
    )
    assert change.likeness == pytest.approx(
        len(before & after) / len(before | after) if before | after else 1
    )


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    long_text = generate_text(1, 36_000)
    text_pairs = [
        (old, new)
        for (_, old), (_, new) in zip(
            make_edge_case_rows(), make_edge_case_rows()[1:], strict=False
        )
    ]
    text_pairs += [
        (long_text, long_text),
        (long_text, long_text[:5000] + "edited" + long_text[5000:]),
        ("a\r\n\n b\na", "b\na"),
        ("a", "b"),
    ]
    text_pairs += [
        (
            generate_text(seed, 12 * seed),
            generate_text(seed, 6 * seed) + generate_text(-seed, 30 + seed),
        )
        for seed in range(1, 60)
    ]
    return [
        (None if i % 7 == 0 else i // 2, *pair, *pair)
        for i, pair in enumerate(text_pairs)
    ]


@pytest.fixture(scope="module")
def compared(spark, pairs):
    docs_df = spark.createDataFrame(
        pairs, "doc_id long, text string, other string, before string, after string"
    )
    return compare_versions(
        docs_df.select("*", *(lit(0).alias(name) for name in CONFLICTING_COLUMNS)),
        ["other"],
    )


def test_recovers_all_diffs_using_larger_sketches_when_needed(compared, pairs):
    rows = compared.collect()
    assert [row.doc_id for row in rows] == [pair[0] for pair in pairs]
    for row in rows:
        assert_change_matches_diff(row.other, row.before, row.after)
        assert (row.fingerprint == row.other.fingerprint) == (
            hash_lines(row.before) == hash_lines(row.after)
        )
        assert len(row.fingerprint) < 1024
        assert row.other.width <= 4 * max(
            FINGERPRINT_WIDTH, len(row.other.removed) + len(row.other.added)
        )
    assert max(row.other.width for row in rows) > 1000
    assert not uses_python(compared)


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    text = generate_text(2, 6000)
    texts = [text, text.replace("\n", "\nnew\n", 1), None]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect()
    ]
    stored_df = spark.createDataFrame(
        [(fingerprints[0], other) for other in (*fingerprints, None)],
        "old string, new string",
    )
    unchanged, edited, emptied, missing = (
        row.change for row in compare_fingerprints(stored_df, "old", "new").collect()
    )
    assert_change_matches_diff(unchanged, text, text)
    assert_change_matches_diff(edited, text, texts[1])
    assert (emptied.removed, emptied.added, emptied.likeness, missing) == (
        None,
        None,
        None,
        None,
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
    assert compare_versions(create_documents_df(spark, []), ["key"]).collect() == []
