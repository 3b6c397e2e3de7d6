"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reckonry.llm import jaccard_join, queries
from reckonry.llm.arrays import RaggedArray, lengths_to_offsets
from reckonry.llm.jaccard_join import jaccard_components
from reckonry.llm.set_pairs import filter_similar_pairs
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    Rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    numerator, denominator = threshold.as_integer_ratio()
    if not left or min(len(left), len(right)) * denominator < numerator * max(
        len(left), len(right)
    ):
        return False
    return (overlap := len(left & right)) * denominator >= numerator * (
        len(left) + len(right) - overlap
    )


def brute_force_jaccard_join(rows: Rows, width: int, threshold: str) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    exact_threshold = Fraction(threshold)
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], exact_threshold
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicates() -> Rows:
    """Generate clusters near the threshold, a long chain of small edits, and many near-duplicates of one text."""
    rng, texts = random.Random(0), []
    for cluster in range(25):
        text = generate_text(cluster, 8 + 12 * cluster, vocabulary=30)
        texts += [
            apply_random_edits(text, rng.randrange(2 + cluster // 3), rng)
            for _ in range(6)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [apply_random_edits(generate_text(99, 150), 3, rng) for _ in range(120)]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts, strict=True))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 150),
    st.lists(st.frozensets(st.integers(0, 160), max_size=12), min_size=2, max_size=6),
    st.sampled_from(["0.1", "0.5", "0.8", "0.9", "1"]),
)
def test_pair_filters_have_no_false_negatives(size, changes, threshold):
    sets = [frozenset(range(size)) ^ change or frozenset([0]) for change in changes]
    members = RaggedArray(
        np.concatenate(list(map(sorted, sets))),
        lengths_to_offsets(list(map(len, sets))),
    )
    actual = filter_similar_pairs(
        members, *np.triu_indices(len(sets), 1), Fraction(threshold)
    )
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (x, y)
        for x, y in pairs
        if meets_jaccard_threshold(sets[x], sets[y], Fraction(threshold))
    ]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize(
    ("width", "threshold", "counter_bits"), [(3, "0.9", 16), (5, "0.8", 2)]
)
def test_near_duplicates_and_edge_cases_match_brute_force(
    strained_spark, monkeypatch, width, threshold, counter_bits
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 16)
    boundary_text = " ".join(map(str, range(9 + width)))
    rows = (
        make_edge_case_rows()
        + make_near_duplicates()
        + [
            (50, boundary_text),
            (51, boundary_text[2:]),
            (52, boundary_text[4:]),
            (53, generate_text(11, 59_000)),
        ]
    )
    result_df = jaccard_components(
        create_documents_df(strained_spark, rows), width, float(threshold), counter_bits
    )
    expected = brute_force_jaccard_join(rows, width, threshold)
    assert_same_rows(result_df.drop("is_first", "text_hash"), expected)
    canonical_ids = [
        row.doc_id for row in result_df.filter("is_first AND doc_id > 10").collect()
    ]
    assert sorted(canonical_ids) == sorted(
        {min_id for _, _, min_id, _ in expected if min_id and min_id > 10}
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(create_documents_df(spark, []), threshold=0)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus_rows):
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir),
        brute_force_jaccard_join(corpus_rows, 3, "0.9"),
    )
