"""Test document splitting, the genetic bin-packing search, and sequence packing invariants."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from reckonry.llm import queries
from reckonry.llm.bin_evolution import Island
from reckonry.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from reckonry.llm.queries import TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    Rows,
    token_ids_to_bytes,
    create_documents_df,
    make_edge_case_rows,
    token_ids,
)


def validate_and_group_sequences(
    rows: list[Row], capacity: int
) -> dict[int, list[Row]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def compute_expected_pieces(rows: Rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = token_ids(text, 0)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids_to_bytes(ids[start:end]),
                )
            )
    return pieces


def generate_triplet_sizes(num_bins: int) -> list[int]:
    """Generate ``num_bins`` triplets of sizes that each sum to 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    medium = rng.integers(250, (1000 - large) // 2)
    return np.concatenate((large, medium, 1000 - large - medium)).tolist()


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_assigns_each_item_once_within_capacity(sizes, seed):
    island = Island(np.array(sizes), 50, np.random.default_rng(seed))
    child = island.crossover(island.founder(0.5), island.founder(0.5))
    assert sorted(set(child.tolist())) == list(range(child.max() + 1))
    assert island.fills(child).max() <= 50 and island.fills(child).sum() == sum(sizes)
    assert island.fewest_bins() <= min(child.max(), island.founder(0).max()) + 1


def test_genetic_search_beats_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(60)
    greedy_bin_count = (
        Island(np.array(sizes), 1000, np.random.default_rng(0)).founder(0).max() + 1
    )
    packed_df = pack_pieces(
        spark.createDataFrame(zip(sizes), "length long"),
        1000,
        PackingConfig(births=150),
    )
    assert (
        len(validate_and_group_sequences(packed_df.collect(), 1000))
        <= 62
        < greedy_bin_count
    )


def test_edge_case_rows_are_split_packed_and_assembled(strained_spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(strained_spark, make_edge_case_rows()),
        TOKENIZER,
        end_id=0,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, 64, PackingConfig(shard_pieces=8))
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        compute_expected_pieces(make_edge_case_rows(), 64),
    )
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in rows),
            [row.doc_id for row in rows],
            [row.length for row in rows],
        )
        for sequence_id, rows in validate_and_group_sequences(
            packed_df.collect(), 64
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_extra_columns_are_preserved_despite_internal_name_collisions(spark):
    rows = [(length, "s", "r", "stale", "b") for length in (None, 0, 5, 5, 5, 10, 4)]
    pieces_df = spark.createDataFrame(
        rows, "length int, shard string, row string, offset string, bin string"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [
        "length",
        "shard",
        "row",
        "bin",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    assert len(validate_and_group_sequences(packed_df.collect(), 10)) == 3


def test_payload_columns_are_not_sorted_or_sent_to_python(strained_spark, capsys):
    pieces_df = strained_spark.createDataFrame(
        [(3, b"abc"), (7, b"defghij")], "length long, ids binary"
    )
    pack_pieces(pieces_df, 10).explain("formatted")
    operator_inputs = re.findall(
        r"^\(\d+\) (?:Sort|\w+InArrow)\n((?:.+\n)+)",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert operator_inputs and not re.search(r"\b(row|ids)#", "".join(operator_inputs))


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="fits no sequence"):
        pack_pieces(spark.createDataFrame([(11,)], "length long"), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, corpus_dir, corpus_rows):
    packed_df = queries.packed_sequences(spark, corpus_dir)
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in compute_expected_pieces(corpus_rows, 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        len(validate_and_group_sequences(packed_df.collect(), 2048))
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )
