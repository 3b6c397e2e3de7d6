"""Test compact windows against brute-force minima, and passage detection against a full word n-gram index."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import col, when

from reckonry.llm import passage_variants, queries
from reckonry.llm.arrays import RaggedArray, lengths_to_offsets
from reckonry.llm.compact_windows import compact_windows
from reckonry.llm.passages import PassageSearch, find_repeated_passages, remove_passages
from reckonry.llm.words import text_shingles
from reckonry.operators.joins import lookup_join
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    Rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)


def assert_sound_and_complete(passages: list[Row], rows: Rows) -> None:
    """Assert that reported similarities are correct and that a passage covers every repeat of an earlier 50-gram."""
    texts, reported = dict(rows), set()
    for passage in passages:
        text, source = (
            texts[passage.doc_id],
            texts[passage.source_doc_id][passage.source_start : passage.source_end],
        )
        shingles, source_shingles = (
            get_shingles(part, 5)
            for part in (text[passage.char_start : passage.char_end], source)
        )
        assert (
            0.8
            <= passage.similarity
            == pytest.approx(
                len(shingles & source_shingles) / len(shingles | source_shingles)
            )
        )
        assert (passage.source_doc_id, passage.source_end) < (
            passage.doc_id,
            passage.char_start,
        )
        assert (
            passage.within_document == (passage.source_doc_id == passage.doc_id)
            and len(split_words(source)) >= 50
        )
        word_start, word_end = (
            len(split_words(text[:offset]))
            for offset in (passage.char_start, passage.char_end)
        )
        assert 50 <= passage.n_words == word_end - word_start
        reported |= {
            (passage.doc_id, start) for start in range(word_start, word_end - 49)
        }
    first_seen = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - 49):
            if first_seen.setdefault(
                hash(tuple(words[start : start + 50])), (doc_id, start)
            ) <= (doc_id, start - 50):
                assert (doc_id, start) in reported


def around(seed: int, passage: str) -> str:
    return f"{generate_text(seed, 30 + seed % 40)} before{seed} {passage} after{seed} {generate_text(seed + 10**6, seed % 60)}"


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=3),
    st.integers(2, 6),
)
def test_each_eligible_span_maps_to_exactly_one_window_with_its_min_hash(
    texts, min_length
):
    hashes = RaggedArray(
        np.array(sum(texts, []), np.uint64) << 40,
        lengths_to_offsets(list(map(len, texts))),
    )
    starts, centres, ends = compact_windows(hashes, min_length)
    for doc_start, doc_end in zip(hashes.offsets, hashes.offsets[1:], strict=False):
        for start in range(doc_start, doc_end):
            for end in range(start + min_length, doc_end + 1):
                (centre,) = centres[
                    (starts <= start)
                    & (start <= centres)
                    & (centres < end)
                    & (end <= ends)
                ]
                assert hashes.values[centre] == hashes.values[start:end].min()


@pytest.fixture(scope="module")
def planted() -> Rows:
    original = generate_text(3, 200).split()
    edited = [
        *original[:45],
        "changed",
        *original[46:90],
        "inserted",
        *original[90:135],
        *original[136:180],
    ]
    rows = [
        (100, around(100, " ".join(original))),
        (101, around(101, " ".join(edited).upper().replace("É", "é"))),
    ]
    rows += [
        (doc_id, around(doc_id, generate_text(4, 40))) for doc_id in range(110, 120)
    ]
    rows += [
        (doc_id, around(doc_id, generate_text(5, 60))) for doc_id in range(1000, 1300)
    ]
    rows += [
        (130, "again " * 70),
        (131, around(131, " ".join(generate_text(11, 60_000).split()[-55:]))),
    ]
    # For each of these passages, an earlier document contains all but one word and so shares most of its signatures.
    for doc_id in range(200, 260, 3):
        passage = generate_text(doc_id + 10**7, 50)
        rows += [(doc_id, around(doc_id, passage.partition(" ")[2]))]
        rows += [
            (copy_id, around(copy_id, passage)) for copy_id in (doc_id + 1, doc_id + 2)
        ]
    return rows + make_edge_case_rows()


@pytest.fixture(scope="module")
def found(strained_spark, planted):
    return find_repeated_passages(create_documents_df(strained_spark, planted))


def test_detects_injected_passages_without_false_positives(found, planted):
    passages = found.collect()
    assert_sound_and_complete(passages, planted)
    expected_doc_ids = {12, 101, 130, 131, *range(1001, 1300), *range(202, 260, 3)}
    assert {passage.doc_id for passage in passages} == expected_doc_ids
    assert len(passages) < 1.2 * len(expected_doc_ids)
    assert [passage.n_words for passage in passages if passage.doc_id == 101] == [180]


def test_removal_preserves_first_occurrence_and_other_text(
    strained_spark, found, planted
):
    docs_df = create_documents_df(strained_spark, planted)
    deduped_df = remove_passages(docs_df, found)
    assert deduped_df.columns == docs_df.columns
    expected_hot_rows = [
        (doc_id, text.replace(generate_text(5, 60), "") if doc_id > 1000 else text)
        for doc_id, text in planted[12:312]
    ]
    assert_same_rows(
        deduped_df.filter("doc_id BETWEEN 1000 AND 1300").select("doc_id", "text"),
        expected_hot_rows,
    )
    control_filter = "doc_id IS NULL OR doc_id < 101"
    expected_text = when(col("doc_id") == 12, "again " * 50 + " ").otherwise(
        col("text")
    )
    assert_same_rows(
        deduped_df.filter(control_filter),
        docs_df.filter(control_filter).withColumn("text", expected_text),
    )


def make_variant_chain(seed: int, num_variants: int) -> list[str]:
    """Generate synthetic variants of a 60-word passage, each differing from the previous one by a single word."""
    words = generate_text(seed, 60).split()
    variants = []
    for step in range(num_variants):
        variants.append(" ".join(words))
        words[5 + (seed + 19 * step) % 50] = f"edit{seed}x{step}"
    return variants


def test_detects_variant_when_less_similar_candidate_comes_first(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(passage_variants, "_BLOCK", 2)
    variants = {
        base_id + step: text
        for base_id in range(0, 200, 10)
        for step, text in enumerate(make_variant_chain(base_id + 10**8, 8))
    }
    rows = [(doc_id, around(doc_id, text)) for doc_id, text in variants.items()]
    docs_df = create_documents_df(strained_spark, rows)
    passages_df = find_repeated_passages(docs_df)
    assert_sound_and_complete(passages_df.collect(), rows)
    expected = [
        (doc_id, text.replace(variants[doc_id], "") if doc_id % 10 else text)
        for doc_id, text in rows
    ]
    assert_same_rows(
        remove_passages(docs_df, passages_df).select("doc_id", "text"), expected
    )


def test_within_document_dedup_keeps_only_first_occurrence(spark):
    passage = generate_text(21, 50)
    short_passage = generate_text(22, 49)
    parts_by_doc = {
        1: [passage] * 3,
        2: make_variant_chain(10**8, 3),
        3: [short_passage] * 2,
    }
    rows = [
        (doc_id, " ".join(map(around, range(100 * doc_id, 999), parts)))
        for doc_id, parts in parts_by_doc.items()
    ]
    docs_df = create_documents_df(
        spark, rows := [*rows, (4, "echo " * 99), (5, "again " * 100)]
    )
    passages_df = find_repeated_passages(docs_df)
    assert_sound_and_complete(passages_df.collect(), rows)
    expected = [
        (1, 50, True),
        (1, 50, True),
        (2, 60, True),
        (2, 60, True),
        (5, 50, True),
    ]
    assert_same_rows(
        passages_df.select("doc_id", "n_words", "within_document"), expected
    )
    expected_text = " ".join(map(around, range(100, 103), [passage, "", ""]))
    assert_same_rows(
        remove_passages(docs_df, passages_df).filter("doc_id = 1").select("text"),
        [(expected_text,)],
    )


def test_rejects_invalid_search_config():
    with pytest.raises(ValueError, match="possible"):
        PassageSearch(hashes=2, agreeing=3)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_detects_all_verbatim_repeats_in_sample_corpus(spark, corpus_dir, corpus_rows):
    assert_sound_and_complete(
        queries.repeated_passages(spark, corpus_dir).collect(), corpus_rows
    )


def test_skips_verification_for_overlaps_just_below_min_passage_length(monkeypatch):
    calls = []
    verify = passage_variants.verified_passages
    monkeypatch.setattr(
        passage_variants,
        "verified_passages",
        lambda *args: calls.append(args) or verify(*args),
    )
    passage = generate_text(10**7, 60)
    texts = [
        *(around(doc_id, " ".join(passage.split()[:48])) for doc_id in range(40)),
        around(40, passage),
    ]
    sources = [
        (doc_id, 0, text, text_shingles(text, 5)) for doc_id, text in enumerate(texts)
    ]
    query = (
        99,
        0,
        0,
        query_text := around(99, passage),
        [],
        text_shingles(query_text, 5),
    )
    matches = list(passage_variants._match_block([query], sources, PassageSearch()))
    assert [row[3:5] for row in matches] == [(60, 40)] and len(calls) == 1


def test_span_is_looked_up_once_per_distinct_shingle(
    strained_spark, tmp_path, monkeypatch
):
    def lookup_join_spy(df, *args, **kwargs):
        join_inputs.append(df)
        return lookup_join(df, *args, **kwargs)

    join_inputs = []
    monkeypatch.setattr(passage_variants, "lookup_join", lookup_join_spy)
    # These repetitive texts are synthetic test data.
    excerpt_expr = "repeat('tick tock ', 100 + int(id)) AS excerpt"
    spans_df = strained_spark.range(5).selectExpr(
        "id stretch", "id doc_id", "id text_hash", "0L char_start", excerpt_expr
    )
    columns = (
        "doc_id",
        "char_start",
        "char_end",
        "n_words",
        "source_doc_id",
        "source_start",
        "source_end",
    )
    empty_df = spans_df.limit(0).selectExpr(
        *(f"0L AS {name}" for name in columns), "0D AS similarity", "text_hash"
    )
    result_df = passage_variants.find_variant_passages(
        spans_df, empty_df, PassageSearch(), str(tmp_path)
    )
    expected = [(doc_id, 200 + 2 * doc_id, 0) for doc_id in range(1, 5)]
    assert_same_rows(result_df.select("doc_id", "n_words", "source_doc_id"), expected)
    assert join_inputs[0].count() <= 5 * 2
    assert "Join" not in str(join_inputs[0]._jdf.queryExecution().optimizedPlan())
